"""Data quality checks for data that is dropped or unusable during loading and view building."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    map_keys,
    min_by,
    regexp_extract,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from embank.conventions import ENVELOPE_KEYS, LOOKUP_CLASS_PREFIX
from embank.functions import wkt
from embank.functions.binding import typed_literal, let, with_columns_evaluated_once
from embank.functions.json_text import (
    parse_object_array,
    parse_string_array,
    parse_object_members,
    get_string_member,
)
from embank.functions.text import ascii_lower
from embank.operators import shapes
from embank.operators.children import CHILD_KEY
from embank.operators.model import ClassModel, Schemas
from embank.operators.records import (
    LOADED,
    TABLE_KEY,
    unpivot_cells,
    deduplicate_by_id,
    parse_documents,
    record_candidates,
    route,
)
from embank.operators.skew import join_salted
from embank.sources.scratch import stage


class InvalidValueError(ValueError):
    """Raised in strict mode when a value cannot be used to build a view."""


def classify_documents(documents: DataFrame, classes: Iterable[str]) -> DataFrame:
    """Return distinct documents with ``cls``, ``status`` and ``n_copies``. Only skipped documents retain ``doc``."""
    routed = route(documents, classes).withColumn(
        "doc", when(col("status") != LOADED, col("doc"))
    )
    return routed.groupBy(*documents.columns, "cls", "status").agg(
        count("*").alias("n_copies")
    )


def records_and_outcomes(documents: DataFrame, schemas: Schemas) -> DataFrame:
    """Build the records and each distinct document's load outcome in a single parse, without a shuffle.

    ``documents`` must come from :func:`~embank.operators.records.assign_and_partition_tenants`, whose partitioning is
    preserved. Each row has either the ``cls`` and ``cells`` of a record, or an ``outcome`` with its ``n_copies``.
    """
    parsed = parse_documents(documents, schemas)
    record_flags = when(col("status") == LOADED, lit([True, False])).otherwise(
        lit([False])
    )
    is_record = col("is_record")
    group_cols = ("tenant", "share")
    outcome = when(
        ~is_record, struct("source_db", "doc_id", "cls", "status", "doc")
    ).alias("outcome")
    grouped = parsed.withColumn("is_record", explode(record_flags)).groupBy(
        ascii_lower(col("doc_id")), *group_cols, outcome
    )
    record = min_by(when(is_record, struct("cls", "cells")), "doc_id").alias("record")
    return grouped.agg(record, F.sum("n_copies").alias("n_copies")).select(
        "tenant", "record.*", "outcome", "n_copies"
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count documents and duplicates per tenant, class, status and source. A null class becomes the empty string."""
    grouped = outcomes.groupBy(
        "tenant", coalesce("cls", lit("")).alias("cls"), "status", "source_db"
    )
    return grouped.agg(
        count("*").alias("n_docs"), F.sum(col("n_copies") - 1).alias("n_repeats")
    )


def _array_error_reason(elements: Column, inner_keys: Column) -> Column:
    def contains_only_objects(array: Column) -> Column:
        return forall(array, lambda element: element.isNotNull()).eqNullSafe(True)

    def has_invalid_inner_array(element: Column) -> Column:
        return exists(
            inner_keys,
            lambda key: element[key].isNotNull()
            & ~contains_only_objects(parse_object_array(element[key])),
        )

    return (
        when(elements.isNull(), "not_array")
        .when(~contains_only_objects(elements), "bad_element")
        .when(exists(elements, has_invalid_inner_array), "bad_inner_array")
    )


def invalid_values(records: DataFrame, child_columns: DataFrame) -> DataFrame:
    """Return ``(tenant, cls, _id, column_name, reason, value)`` for cells of spatial records that views cannot use.

    ``child_columns`` lists the columns expected to hold arrays of objects, and the ``inner_keys`` of each that are
    expected to hold nested arrays of objects.
    """
    name = col("column_name")
    value = col("value")
    inner_keys = col("inner_keys")
    reason = (
        when((name == "geometry") & wkt.parse_geometry(value).isNull(), "bad_geometry")
        .when(
            name.isin("positiondebut", "positionfin") & wkt.parse_point(value).isNull(),
            "bad_position",
        )
        .when(
            inner_keys.isNotNull(),
            let(
                parse_object_array(value),
                lambda elements: _array_error_reason(elements, inner_keys),
            ),
        )
    )
    cells = unpivot_cells(records).join(stage(child_columns), list(CHILD_KEY), "left")
    validated = with_columns_evaluated_once(
        cells.filter(name.isin(*shapes.COLUMNS) | inner_keys.isNotNull()), reason=reason
    )
    return validated.filter(isnotnull("reason")).select(
        "tenant", "cls", "_id", "column_name", "reason", "value"
    )


def require_valid(errors: DataFrame) -> None:
    """Raise :class:`InvalidValueError` for one offending record if :func:`invalid_values` returned any rows."""
    error = errors.drop("value").first()
    if error:
        raise InvalidValueError(
            f"{error.reason} in {error.cls}.{error.column_name} of record {error['_id']!r}, tenant {error.tenant!r}"
        )


def count_undeclared_keys(
    documents: DataFrame, schemas: Schemas, model: ClassModel
) -> DataFrame:
    """Count the keys dropped during loading, flagging those dropped only because of the inheritance depth limit."""
    keys_by_class = {
        name: [*columns, *ENVELOPE_KEYS] for name, columns in schemas.items()
    }
    expected_keys = typed_literal(keys_by_class, "map<string,array<string>>")
    undeclared_keys = array_except(
        transform(map_keys("members"), ascii_lower), expected_keys[col("cls")]
    ).alias("keys")
    counts = (
        deduplicate_by_id(record_candidates(route(documents, schemas), undeclared_keys))
        .select(*TABLE_KEY, explode("keys").alias("key_name"))
        .groupBy(*TABLE_KEY, "key_name")
        .agg(count("*").alias("n_records"))
    )
    declared = model.attributes().select(
        col("cls").alias("ancestor"), col("attribute").alias("key_name")
    )
    beyond_depth = (
        model.ancestors()
        .filter(col("hops") > model.max_hops)
        .join(declared, "ancestor")
    )
    flags = beyond_depth.select(
        "cls", "key_name", lit(True).alias("beyond_depth")
    ).distinct()
    flagged = counts.join(flags, ["cls", "key_name"], "left")
    return flagged.select(
        *counts.columns, isnotnull("beyond_depth").alias("beyond_depth")
    )


def reference_columns(model: ClassModel) -> DataFrame:
    """Return ``(cls, column_name, type_name)`` for columns that reference other records, excluding lookup entries."""
    is_reference = (col("feature_kind") == "reference") & ~col("type_name").startswith(
        LOOKUP_CLASS_PREFIX.lower()
    )
    references = model.inherited_attributes().filter(is_reference)
    return stage(
        references.select("cls", col("attribute").alias("column_name"), "type_name")
    )


def find_dangling_references(
    records: DataFrame, references: DataFrame, ancestors: DataFrame
) -> DataFrame:
    """Find references whose target is missing from the tenant or has the wrong class. ``records`` is read twice."""
    value = col("value")
    target_id = explode(
        coalesce(array_distinct(parse_string_array(value)), F.array(value))
    ).alias("target_id")
    foreign_keys = stage(
        unpivot_cells(records)
        .join(references, ["cls", "column_name"])
        .select("*", target_id)
        .drop("value")
    )
    targets = records.select(
        "tenant", col("_id").alias("target_id"), col("cls").alias("target_cls")
    )
    subtypes = stage(
        ancestors.select(
            col("cls").alias("target_cls"), col("ancestor").alias("type_name")
        )
    )
    problem = (
        when(isnull("target_cls"), "missing").otherwise("wrong_class").alias("problem")
    )
    return (
        join_salted(foreign_keys, targets, ["tenant", "target_id"], "_id", how="left")
        .filter(~col("target_cls").eqNullSafe(col("type_name")))
        .join(subtypes, ["target_cls", "type_name"], "left_anti")
        .select("tenant", "cls", "_id", "column_name", "target_id", problem)
    )


def revision(doc: Column, members: Column) -> Column:
    """Extract the numeric prefix of a document's ``_rev``, defaulting to 0. Return null if ``members`` is null."""
    digits = regexp_extract(
        get_string_member(doc, members, "_rev"), r"\A([0-9]{1,9})-", 1
    )
    return when(members.isNotNull(), coalesce(digits.try_cast("int"), lit(0)))


def find_cross_source_duplicates(documents: DataFrame) -> DataFrame:
    """Find ids present in multiple sources, with their version count and the source of the latest revision."""
    doc = col("doc")
    revision_number = let(
        parse_object_members(doc), lambda members: revision(doc, members)
    )
    parsed = with_columns_evaluated_once(documents, revision=revision_number).filter(
        isnotnull("revision")
    )
    # Compare hashes instead of the full text, so only a few bytes per document are shuffled.
    digests = parsed.select(
        "doc_id", "source_db", "revision", unhex(sha2(doc, 256)).alias("digest")
    ).distinct()
    doc_stats = digests.groupBy("doc_id").agg(
        count("*").alias("n_sources"),
        count_distinct("digest").alias("n_versions"),
        F.max("revision").alias("max_revision"),
        min_by("source_db", struct(-col("revision"), "source_db")).alias(
            "newest_source"
        ),
    )
    return doc_stats.filter(col("n_sources") > 1)
