"""Queries that apply the change feed in batch, or compare the data before and after it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, size, when

from embank.operators import changes, layers
from embank.operators.records import (
    RECORD_KEY,
    TABLE_KEY,
    assign_tenants,
    cell,
    tenant_sources,
)
from embank.plans.layer_refresh import store_layers, update_layers
from embank.plans.load import load_tenants
from embank.plans.merge import merge_changes
from embank.plans.run import Run
from embank.queries.snapshot import Snapshot
from embank.sources.scratch import scratch_folder, stage


def next_night_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, reload tenants whose source has changed, and return per-table row counts before and after."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.loaded_warehouse()
    counts_before = stage(
        warehouse.tables.summary().select(
            *TABLE_KEY, col("n_rows").alias("rows_before")
        )
    )
    changed_tenants = stage(
        tenant_sources(snapshot.registry).join(
            snapshot.changes.select("source_db").distinct(), "source_db"
        )
    )
    load_tenants(
        warehouse,
        changes.current_documents(snapshot.documents, snapshot.changes),
        changed_tenants,
        snapshot.schemas,
        Run(),
    )
    counts = (
        warehouse.tables.summary()
        .join(counts_before, list(TABLE_KEY), "left")
        .fillna({"rows_before": 0})
    )
    return counts.select(*TABLE_KEY, "rows_before", col("n_rows").alias("rows_after"))


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, merge the change feed into the stored tables, and return the action per remaining record."""
    snapshot = Snapshot(spark, data_dir)
    join_keys = list(RECORD_KEY)
    warehouse = snapshot.loaded_warehouse()
    existing_keys = stage(
        warehouse.records(columns=()).select(*join_keys, lit(True).alias("existed"))
    )
    applied_changes = merge_changes(
        warehouse, snapshot.changes, snapshot.registry, snapshot.schemas, Run()
    )
    merged = warehouse.records().select(
        "tenant", "cls", "_id", cell("designation"), size("cells").alias("n_values")
    )
    action = (
        when(isnull("seq"), "kept")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    joined = merged.join(
        applied_changes.join(existing_keys, join_keys, "left"), join_keys, "left"
    )
    return joined.select(
        *merged.columns, action.alias("action"), col("seq").alias("last_seq")
    )


def changed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cell-level diff between records loaded from the export and from the current documents."""
    snapshot = Snapshot(spark, data_dir)
    old_docs = stage(
        changes.touched_documents(
            snapshot.documents, changes.touched_ids(snapshot.changes)
        )
    )
    new_docs = changes.current_documents(old_docs, snapshot.changes)
    versions = (
        changes.comparable_records(
            assign_tenants(df, snapshot.registry), snapshot.schemas
        )
        for df in (old_docs, new_docs)
    )
    return changes.differing_cells(*versions)


def incremental_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export's layers, refresh them incrementally from the change feed, and return the applied changes."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    old_assets = stage(snapshot.wide(snapshot.asset_classes, layers.COLUMNS))
    store_layers(warehouse, old_assets, snapshot.spatial, Run())

    changed_ids = changes.touched_ids(snapshot.changes)
    changed_keys = assign_tenants(changed_ids, snapshot.registry)
    current_docs = changes.current_documents(
        changes.touched_documents(snapshot.documents, changed_ids), snapshot.changes
    )
    unchanged = old_assets.join(changed_keys, list(RECORD_KEY), "left_anti")
    new_assets = stage(
        unchanged.unionByName(
            snapshot.wide(snapshot.asset_classes, layers.COLUMNS, current_docs)
        )
    )
    return update_layers(
        warehouse, old_assets, new_assets, changed_keys, snapshot.spatial, Run()
    )


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the document version history that nightly reloads discard, and return the version metadata."""
    snapshot = Snapshot(spark, data_dir)
    location = f"{scratch_folder(spark, 'history')}/versions"
    changes.version_history(snapshot.documents, snapshot.changes).write.parquet(
        location
    )
    return spark.read.parquet(location).drop("doc")
