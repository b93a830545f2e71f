"""The class model: classes, attributes, inheritance and table schemas parsed from Ecore XML files."""

from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    from_xml,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from embank.conventions import MAX_INHERITANCE_HOPS
from embank.functions.binding import with_struct_fields
from embank.sources.scratch import stage

# Maps each class name to the column names of its table.
Schemas = dict[str, list[str]]

_NOT_ELEMENTS = r"(?s)<!--.*?-->|<!\[CDATA\[.*?]]>|<\?.*?\?>"
_INNERMOST_CLASSIFIER = (
    r"""<eClassifiers(?=[\s/>])(?:[^>"'/]++|"[^"]*+"|'[^']*+')*+"""
    r"(?:/>|>(?:[^<]++|<(?!/?eClassifiers[\s/>]))*+</eClassifiers\s*>)"
)
_CLASSIFIER_SCHEMA = (
    "_name string, _abstract string, _eSuperTypes string, "
    "eStructuralFeatures array<struct<_name: string, `_xsi:type`: string, _eType: string, _containment: string>>"
)
_FRAGMENT_MARK = "#//"


def _target_name(reference: Column) -> Column:
    """Extract the lower-cased classifier name from a reference like ``core.ecore#//Element``, or null if it has none."""
    return when(
        reference.contains(_FRAGMENT_MARK),
        lower(substring_index(reference, _FRAGMENT_MARK, -1)),
    )


def _describe_feature(feature: Column) -> Column:
    kind = (
        when(feature["_containment"] == "true", "containment")
        .when(feature["_xsi:type"].endswith("EReference"), "reference")
        .otherwise("attribute")
    )
    return struct(
        lower(feature["_name"]).alias("attribute"),
        kind.alias("feature_kind"),
        coalesce(_target_name(feature["_eType"]), lit("")).alias("type_name"),
    )


def _classifier_elements(xml: Column) -> Column:
    """Extract the XML of every ``eClassifiers`` element, with nested classifiers removed from their parents."""

    def extract_innermost(acc: Column, _: Column) -> Column:
        innermost = regexp_extract_all(acc["rest"], lit(_INNERMOST_CLASSIFIER), 0)
        remaining_xml = regexp_replace(acc["rest"], _INNERMOST_CLASSIFIER, "")
        return struct(
            remaining_xml.alias("rest"), concat(acc["found"], innermost).alias("found")
        )

    cleaned_xml = regexp_replace(xml, _NOT_ELEMENTS, "")
    elements = array().cast("array<string>")
    depths = sequence(lit(0), regexp_count(xml, lit("</eClassifiers")))
    return aggregate(
        depths,
        struct(cleaned_xml.alias("rest"), elements.alias("found")),
        extract_innermost,
    )["found"]


def read_declarations(files: DataFrame) -> DataFrame:
    """Parse ``files(file_name, xml_text)`` into one row per named ``eClassifiers`` element, at any nesting depth."""
    elements = _classifier_elements(col("xml_text"))
    parsed = with_struct_fields(
        files.select("file_name", explode(elements).alias("element")),
        from_xml("element", _CLASSIFIER_SCHEMA, {"ignoreSurroundingSpaces": "false"}),
    )
    supertypes = F.filter(
        transform(split("_eSuperTypes", r"\s+"), _target_name), lambda name: name != ""
    )
    features = transform(
        F.filter("eStructuralFeatures", lambda feature: feature["_name"] != ""),
        _describe_feature,
    )
    return parsed.filter(col("_name") != "").select(
        "file_name",
        lower("_name").alias("cls"),
        col("_abstract").eqNullSafe("true").alias("is_abstract"),
        coalesce(supertypes, array()).alias("supertypes"),
        coalesce(features, array()).alias("features"),
    )


def _sorted_union(arrays: Column | str) -> Column:
    """Aggregate a group's arrays into one sorted array of distinct elements."""
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("cls", "ancestor").agg(F.min("hops").alias("hops"))


class ClassModel:
    """The classes declared in ``files(file_name, xml_text)``. Names are lower-cased and duplicates are merged."""

    def __init__(self, files: DataFrame, max_hops: int = MAX_INHERITANCE_HOPS):
        self.max_hops = max_hops
        self._parsed = read_declarations(files)

    def classes(self) -> DataFrame:
        """Return the distinct class names as ``cls``."""
        return self._declarations.select("cls").distinct()

    def classifiers(self) -> DataFrame:
        """Return each class with its source files, direct supertypes and number of directly declared features."""
        return self._declarations.groupBy("cls").agg(
            array_join(sort_array(collect_set("file_name")), ",").alias("files"),
            bool_or("is_abstract").alias("is_abstract"),
            array_join(_sorted_union("supertypes"), ",").alias("supertypes"),
            size(_sorted_union("features.attribute")).alias("n_features"),
        )

    def attributes(self) -> DataFrame:
        """Return ``(cls, attribute, feature_kind, type_name)`` for directly declared attributes.

        Repeated declarations are deduplicated by keeping the minimum ``(feature_kind, type_name)``.
        """
        min_declaration = F.min(struct("feature_kind", "type_name")).alias("least")
        return (
            self._features("cls")
            .groupBy("cls", "attribute")
            .agg(min_declaration)
            .select("cls", "attribute", "least.*")
        )

    def supertypes(self) -> DataFrame:
        """Return the inheritance edges as ``(cls, supertype)``."""
        return self._declarations.select(
            "cls", explode("supertypes").alias("supertype")
        ).distinct()

    def ancestors(self) -> DataFrame:
        """Return the transitive closure of inheritance as ``(cls, ancestor, hops, is_defined)``, using shortest paths.

        Each iteration self-joins the known paths, which doubles the depth covered.
        """
        paths = stage(
            self.supertypes().toDF("cls", "ancestor").withColumn("hops", lit(1))
        )
        depth = 1
        while not paths.filter(col("hops") == depth).isEmpty():
            joined = paths.toDF("cls", "via", "before").join(
                paths.toDF("via", "ancestor", "after"), "via"
            )
            extended_paths = joined.select(
                "cls", "ancestor", (col("before") + col("after")).alias("hops")
            )
            paths = stage(_keep_shortest_paths(paths.unionByName(extended_paths)))
            depth *= 2
        defined_classes = self.classes().select(
            col("cls").alias("ancestor"), lit(True).alias("is_defined")
        )
        return (
            paths.filter(col("cls") != col("ancestor"))
            .join(defined_classes, "ancestor", "left")
            .select(
                "cls",
                "ancestor",
                "hops",
                col("is_defined").isNotNull().alias("is_defined"),
            )
        )

    def inherited_attributes(self) -> DataFrame:
        """Resolve each class's own and inherited attributes to their nearest declaration within ``max_hops``."""
        nearest = F.min(
            struct(
                "hops",
                col("ancestor").alias("declared_by"),
                "feature_kind",
                "type_name",
            )
        )
        return (
            self._lineage()
            .join(self._features("ancestor"), "ancestor")
            .groupBy("cls", "attribute")
            .agg(nearest.alias("nearest"))
            .select("cls", "attribute", "nearest.*")
            .select(
                "cls", "attribute", "declared_by", "hops", "feature_kind", "type_name"
            )
        )

    def class_columns(self, classes: Iterable[str] | None = None) -> DataFrame:
        """Return ``(cls, columns)`` for ``classes`` (default: all): ``_id``, then own and inherited attributes, sorted."""
        lineage = self._lineage()
        if classes is not None:
            lineage = lineage.filter(
                col("cls").isin([name.lower() for name in classes])
            )
        declared = self._declarations.select(
            col("cls").alias("ancestor"), col("features.attribute").alias("names")
        )
        key_columns = array(lit("_id"))
        columns = concat(key_columns, array_except(_sorted_union("names"), key_columns))
        return (
            lineage.join(declared, "ancestor")
            .groupBy("cls")
            .agg(columns.alias("columns"))
        )

    def schemas(self) -> Schemas:
        """Return the same column lists as :meth:`class_columns`, as a dict on the driver.

        Every load needs them before it can be planned. Collecting the declarations once and resolving inheritance
        locally avoids a chain of joins in each job.
        """
        supertypes = defaultdict(set)
        attributes = defaultdict(set)
        for name, parents, own_attributes in self._parsed.select(
            "cls", "supertypes", "features.attribute"
        ).collect():
            supertypes[name].update(parents)
            attributes[name].update(own_attributes)
        schemas = {}
        for name in sorted(attributes):
            lineage = {name}
            for _ in range(self.max_hops):
                lineage = lineage.union(*(supertypes[ancestor] for ancestor in lineage))
            all_attributes = set().union(
                *(attributes[ancestor] for ancestor in lineage)
            )
            schemas[name] = ["_id", *sorted(all_attributes - {"_id"})]
        return schemas

    @cached_property
    def _declarations(self) -> DataFrame:
        return stage(self._parsed)

    def _features(self, class_alias: str) -> DataFrame:
        return self._declarations.select(
            col("cls").alias(class_alias), inline("features")
        )

    def _lineage(self) -> DataFrame:
        """Return ``(cls, ancestor, hops)`` within ``max_hops``, including each class as its own ancestor at 0 hops."""
        parents = self._declarations.select(col("cls").alias("ancestor"), "supertypes")
        paths = self._declarations.select(
            "cls", col("cls").alias("ancestor"), lit(0).alias("hops")
        )
        paths = paths.repartition("cls")
        self_and_parents = posexplode(
            concat(array("ancestor"), coalesce("supertypes", array()))
        )
        hops = (col("hops") + least("choice", lit(1))).alias("hops")
        for _ in range(self.max_hops):
            candidates = paths.join(parents, "ancestor", "left").select(
                "*", self_and_parents.alias("choice", "next")
            )
            paths = _keep_shortest_paths(
                candidates.select("cls", col("next").alias("ancestor"), hops)
            )
        return paths


def spatial_classes(schemas: Schemas) -> list[str]:
    """Return the classes with a ``geometry`` column. Layers and child views are built only for these."""
    return sorted(name for name, columns in schemas.items() if "geometry" in columns)
