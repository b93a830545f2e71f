"""Queries that replay a full input table through a streaming job, restarting the job between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from embank.operators import children, hierarchy
from embank.operators.records import TABLE_KEY
from embank.queries.children import load_child_rows
from embank.queries.snapshot import Snapshot
from embank.sources import exports
from embank.sources.scratch import scratch_folder, stage
from embank.sources.tables import SCHEMAS
from embank.streaming import feeds
from embank.streaming.loading import start_loading
from embank.streaming.sinks import StreamConfig, replay


def _replay_changes(snapshot: Snapshot, job: feeds.FeedJob) -> DataFrame:
    input_dir = scratch_folder(snapshot.spark, "inbox")
    config = StreamConfig(scratch_folder(snapshot.spark, "progress"))
    stream = snapshot.spark.readStream.schema(SCHEMAS["doc_changes"]).parquet(input_dir)
    replay(
        snapshot.changes,
        lambda df: df.write.mode("append").parquet(input_dir),
        lambda: job.start(stream, config),
    )
    return job.read()


def stream_load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export files into the class tables, loading each document exactly once, and summarise the tables."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    input_dir = scratch_folder(spark, "inbox")
    config = StreamConfig(scratch_folder(spark, "progress"))
    documents = exports.parse_documents(
        exports.stream_lines(spark, input_dir, snapshot.registry), keyed=True
    )
    replay(
        snapshot.documents,
        lambda df: exports.write_exports(df, input_dir, keyed=True, compressed=True),
        lambda: start_loading(
            documents, warehouse, snapshot.registry, snapshot.schemas, config
        ),
    )
    records_by_table = warehouse.records().groupBy(*TABLE_KEY)
    return records_by_table.agg(
        count("*").alias("n_records"),
        F.sum(size("cells")).alias("n_values"),
        F.min("_id").alias("min_id"),
        F.max("_id").alias("max_id"),
    )


def stream_upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert documents from the change feed and return the latest state of each."""
    snapshot = Snapshot(spark, data_dir)
    return _replay_changes(
        snapshot,
        feeds.LatestDocuments(
            spark, scratch_folder(spark, "documents"), snapshot.schemas
        ),
    )


def stream_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per source and hour, including those that arrive days late."""
    return _replay_changes(
        Snapshot(spark, data_dir),
        feeds.EditActivity(spark, scratch_folder(spark, "activity")),
    )


def stream_defect_point_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert streaming defect edits to renderable map points, enriched and decoded using the last nightly load."""
    snapshot = Snapshot(spark, data_dir)
    assets = stage(snapshot.wide(hierarchy.CLASSES, hierarchy.COLUMNS))
    job = feeds.DefectPoints(
        spark,
        scratch_folder(spark, "points"),
        snapshot.registry,
        snapshot.schemas,
        assets,
        snapshot.coding,
    )
    return _replay_changes(snapshot, job)


def stream_urgency_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every edit that raises a defect's urgency to a high level."""
    snapshot = Snapshot(spark, data_dir)
    job = feeds.UrgencyAlerts(
        spark,
        scratch_folder(spark, "alerts"),
        snapshot.registry,
        snapshot.schemas,
        snapshot.documents,
    )
    return _replay_changes(snapshot, job)


def stream_new_child_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect child keys in the change feed that are missing from the published views, to identify views to rebuild."""
    snapshot = Snapshot(spark, data_dir)
    known_keys = children.profile_child_keys(load_child_rows(snapshot))
    job = feeds.NewChildKeys(
        spark,
        scratch_folder(spark, "keys"),
        snapshot.registry,
        snapshot.schemas,
        known_keys,
    )
    return _replay_changes(snapshot, job)
