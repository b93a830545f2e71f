"""Export layers as line-delimited GeoJSON for map clients that have no access to the warehouse."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    map_filter,
    nullif,
    regexp_extract,
    struct,
    to_json,
)

from embank.functions.wkt import ewkt_to_geojson
from embank.session import run_concurrently
from embank.sources.folders import folder_name_expr, folder_name, glob_relative_paths
from embank.sources.scratch import (
    StagedPartitions,
    collect_distinct_keys,
    create_metadata_df,
)

_FEATURE_SCHEMA = (
    "tenant string, layer string, id string, "
    "geometry struct<type: string, coordinates: string>, properties map<string, string>"
)


def _to_json_members(value: Column) -> Column:
    """Serialise a struct or map to JSON without the enclosing braces, or to null if it is empty."""
    return nullif(regexp_extract(to_json(value), r"(?s)\A\{(.*)\}\z", 1), lit(""))


def _build_feature_json() -> Column:
    cells = col("cells")
    layer = col("view_name").alias("layer")
    header = struct(
        lit("Feature").alias("type"), cells["_id"].alias("id"), "tenant", layer
    )
    attributes = map_filter(
        cells, lambda name, value: value.isNotNull() & ~name.isin("_id", "geom", "gid")
    )
    properties = concat_ws(
        ",", concat(lit('"gid":'), cells["gid"]), _to_json_members(attributes)
    )
    geometry = ewkt_to_geojson(cells["geom"])
    return format_string(
        '{%s,"geometry":%s,"properties":{%s}}',
        _to_json_members(header),
        geometry,
        properties,
    )


class FeatureExport:
    """GeoJSON feature files in ``<root>/tenant=<tenant>/layer=<layer>/``. Paths are stable across exports."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def replace(self, layer_rows: DataFrame, tenants: Iterable[str]) -> None:
        """Overwrite the entire export of the given tenants with ``layer_rows(tenant, view_name, cells)``."""
        tenant_partitions = [
            {"tenant": tenant, "part": part} for part, tenant in enumerate(set(tenants))
        ]
        rows_with_part = layer_rows.join(
            create_metadata_df(
                self._spark, tenant_partitions, "tenant string, part int"
            ),
            "tenant",
        )
        lines = rows_with_part.select(
            "part",
            _build_feature_json().alias("line"),
            folder_name_expr(col("view_name")).alias("layer"),
        )
        staged = StagedPartitions(lines.hint("rebalance", "part"))
        non_empty_partitions = collect_distinct_keys(staged.all(), "part")

        def write_tenant(tenant: str, part: int) -> None:
            tenant_df = (
                staged.part(part)
                if (part,) in non_empty_partitions
                else lines.drop("part").limit(0)
            )
            writer = (
                tenant_df.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("layer")
            )
            writer.text(f"{self._root}/tenant={folder_name(tenant)}")

        run_concurrently(
            self._spark,
            *(partial(write_tenant, **entry) for entry in tenant_partitions),
        )

    def read(self) -> DataFrame:
        """Read all features as ``(tenant, layer, id, geometry, properties)``, with coordinates as JSON text."""
        folders = [
            f"{self._root}/{folder}"
            for folder in glob_relative_paths(self._spark, self._root, "tenant=*")
        ]
        return self._spark.read.schema(_FEATURE_SCHEMA).json(
            folders, recursiveFileLookup=True, mode="FAILFAST"
        )
