"""Data quality queries on value distributions and on data dropped during loading and view building."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from embank.operators import children, hierarchy, layers, lookups, quality, sketches
from embank.operators.layers import VIEW_KEY
from embank.operators.records import assign_tenants
from embank.plans.publish import quarantine_values
from embank.plans.run import Run
from embank.queries.children import decode_child_values
from embank.queries.layers import decode_layer_values
from embank.queries.snapshot import Snapshot
from embank.session import run_concurrently
from embank.sources.scratch import stage


def hierarchy_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects dropped from layers because they do not resolve to a levee system, with the broken reference."""
    snapshot = Snapshot(spark, data_dir)
    linked = hierarchy.link_objects(
        stage(snapshot.wide(snapshot.asset_classes, hierarchy.COLUMNS)),
        snapshot.spatial,
    )
    return hierarchy.find_orphans(linked).select(
        "tenant", "cls", "_id", "broken_link", "missing_id"
    )


def reconcile_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each spatial table's records by placement: mapped to a layer, or the reason for exclusion."""
    snapshot = Snapshot(spark, data_dir)
    placements = stage(
        layers.with_placement(
            snapshot.wide(snapshot.asset_classes, [*hierarchy.COLUMNS, "geometry"])
        )
    )
    flagged = layers.flag_orphan_placements(placements, snapshot.spatial)
    return flagged.groupBy("tenant", "cls", "placement").agg(
        count("*").alias("n_records")
    )


def quarantine_invalid_values(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine and return values that would break view building. If ``strict``, fail on the first invalid value."""
    snapshot, run = Snapshot(spark, data_dir), Run()
    warehouse = snapshot.new_warehouse()
    records = stage(snapshot.records(snapshot.spatial))
    quarantine_values(
        warehouse,
        records,
        children.get_child_columns(children.build_child_rows(records)),
        run,
        strict,
    )
    return warehouse.invalid_values.read(run.id).drop("run_id")


def unresolved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coded values that decode to null and are therefore missing from the views."""
    snapshot = Snapshot(spark, data_dir)
    layer_values, child_values = run_concurrently(
        spark,
        lambda: decode_layer_values(snapshot),
        lambda: decode_child_values(snapshot),
    )
    columns = [*VIEW_KEY, "output_name", "raw_value", "tableref", "label"]
    return lookups.count_undecodable_values(
        layer_values.select(*columns).union(child_values.select(*columns)),
        snapshot.coding.codes,
    )


def undeclared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document keys that are dropped on load because they are not in the class table's schema."""
    snapshot = Snapshot(spark, data_dir)
    return quality.count_undeclared_keys(
        assign_tenants(snapshot.documents, snapshot.registry),
        snapshot.schemas,
        snapshot.model,
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model-declared references whose target record is missing or has the wrong class."""
    snapshot = Snapshot(spark, data_dir)
    references = quality.reference_columns(snapshot.model)
    columns = [row.column_name for row in references.collect()]
    records, ancestors = run_concurrently(
        spark,
        lambda: stage(snapshot.records(columns=columns)),
        snapshot.model.ancestors,
    )
    return quality.find_dangling_references(records, references, ancestors)


def cross_source_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents duplicated across sources, and report whether the copies differ and which is the latest."""
    return quality.find_cross_source_duplicates(Snapshot(spark, data_dir).documents)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each class column to distinguish keys from codes and constants."""
    return sketches.estimate_distinct_counts(Snapshot(spark, data_dir).records())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent values in each class column, such as defaults and heavily referenced sections."""
    return sketches.estimate_frequent_values(Snapshot(spark, data_dir).records())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length and area quantiles per class, for map legends and for detecting digitising errors."""
    snapshot = Snapshot(spark, data_dir)
    return sketches.estimate_measure_quantiles(
        snapshot.wide(snapshot.spatial, ["geometry"])
    )
