"""Tables maintained incrementally from the live change feed.

Edits from tablets arrive days late, so these jobs use no watermarks and never drop late rows. Each job produces the
same table regardless of how the changes are ordered, batched or duplicated.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_keys,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from embank.conventions import DEFECT, POINT, URGENT_LEVEL
from embank.functions.text import ascii_lower
from embank.operators import children, defects, hierarchy, layers, lookups, shapes
from embank.operators.changes import (
    CHANGE_KEY,
    DOCUMENT_KEY,
    change_records,
    is_deletion,
)
from embank.operators.model import Schemas, spatial_classes
from embank.operators.ordering import sort_and_slice, with_running_aggregate
from embank.operators.records import (
    LOADED,
    assign_tenants,
    declared_cells,
    prune_schemas,
    route,
    pivot_cells,
)
from embank.operators.views import Lookups
from embank.sources.scratch import scratch_folder, stage
from embank.sources.upsert_table import ROWS_PER_BUCKET, UpsertTable
from embank.streaming.sinks import StreamConfig


class FeedJob(Protocol):
    """A stored table and the streaming query that maintains it."""

    def start(self, changes: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a streaming query that applies ``changes`` to the table."""

    def read(self) -> DataFrame:
        """Read the current contents of the table."""


class LatestDocuments(FeedJob):
    """The latest state of each changed document. Deletes leave a tombstone so that a late edit cannot undo them."""

    _SCHEMA = "source_db string, doc_id string, last_seq bigint, is_deleted boolean, cls string, status string, doc string"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Schemas,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        self._table = UpsertTable(
            spark, root, self._SCHEMA, DOCUMENT_KEY, "last_seq", rows_per_bucket
        )
        self._schemas = schemas

    def start(self, changes: DataFrame, config: StreamConfig) -> StreamingQuery:
        states = route(changes, self._schemas).select(
            *DOCUMENT_KEY,
            col("seq").alias("last_seq"),
            is_deletion().alias("is_deleted"),
            *(
                when(~is_deletion(), col(name)).alias(name)
                for name in ("cls", "status", "doc")
            ),
        )
        return config.start(states, self._table.upsert)

    def read(self) -> DataFrame:
        return self._table.read()


class EditActivity(FeedJob):
    """Counts of changes, deletions and distinct documents per source and UTC hour."""

    _SCHEMA = "source_db string, hour_start timestamp, n_changes bigint, n_deletes bigint, n_docs bigint"
    _KEY = ("source_db", "hour_start")

    def __init__(self, spark: SparkSession, root: str):
        self._table = UpsertTable(
            spark, root, self._SCHEMA, self._KEY, precedence="n_changes"
        )

    def start(self, changes: DataFrame, config: StreamConfig) -> StreamingQuery:
        seconds = unix_seconds("changed_at")
        hour_start = timestamp_seconds(seconds - pmod(seconds, 3600))
        hourly_changes = changes.dropna(subset="changed_at").withColumn(
            "hour_start", hour_start
        )
        # Streaming does not support distinct aggregations, so deduplicate changes and documents before counting.
        distinct_changes = hourly_changes.select(
            *self._KEY, "seq", "deleted"
        ).dropDuplicates(list(CHANGE_KEY))
        distinct_documents = hourly_changes.select(
            *self._KEY, "doc_id"
        ).dropDuplicates()
        deduplicated = distinct_changes.unionByName(
            distinct_documents, allowMissingColumns=True
        )
        counts = deduplicated.groupBy(*self._KEY).agg(
            count("seq").alias("n_changes"),
            count_if("deleted").alias("n_deletes"),
            count("doc_id").alias("n_docs"),
        )
        return config.start(counts, self._table.upsert, mode="update")

    def read(self) -> DataFrame:
        return self._table.read()


class NewChildKeys(FeedJob):
    """Child keys found in the change feed but not in ``known_keys(tenant, cls, column_name, key_name)``.

    Only occurrences of unknown keys are kept in the state store.
    """

    _SCHEMA = "tenant string, cls string, column_name string, key_name string, first_seq bigint, n_changes bigint"
    _KEY = (*children.CHILD_KEY, "key_name")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: DataFrame,
        schemas: Schemas,
        known_keys: DataFrame,
    ):
        self._table = UpsertTable(
            spark, root, self._SCHEMA, self._KEY, precedence="n_changes"
        )
        self._registry = registry
        self._schemas = schemas
        self._known = stage(known_keys.select(*self._KEY))

    def start(self, changes: DataFrame, config: StreamConfig) -> StreamingQuery:
        records = change_records(
            assign_tenants(changes, self._registry),
            self._schemas,
            spatial_classes(self._schemas),
        )
        counts = (
            children.explode_child_elements(records)
            .select(
                *children.CHILD_KEY, "seq", explode(map_keys("cells")).alias("key_name")
            )
            .join(self._known, list(self._KEY), "left_anti")
            .dropDuplicates()
            .groupBy(*self._KEY)
            .agg(F.min("seq").alias("first_seq"), count("*").alias("n_changes"))
        )
        return config.start(counts, self._table.upsert, mode="update")

    def read(self) -> DataFrame:
        return self._table.read()


class DefectPoints(FeedJob):
    """A map point for each edit of a point defect, its designation qualified by the nightly ``assets`` hierarchy."""

    _SCHEMA = "tenant string, seq bigint, _id string, designation string, typedesordre string, geom string"
    _TYPE_COLUMN = "typedesordreid"
    _COLUMNS = ("designation", "linearid", _TYPE_COLUMN, *shapes.COLUMNS)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: DataFrame,
        schemas: Schemas,
        assets: DataFrame,
        lookup: Lookups,
    ):
        self._spark = spark
        self._root = root
        self._registry = registry
        self._schemas = schemas
        self._chains = stage(
            hierarchy.build_complete_chains(assets).withColumnRenamed(
                "section_id", "linearid"
            )
        )
        coded_attributes = lookups.get_coded_attributes(lookup.mapping)
        self._type_lookups = stage(
            coded_attributes.filter(col("column_name") == self._TYPE_COLUMN)
        )
        self._labels = lookups.layer_labels(lookup.codes)

    def start(self, changes: DataFrame, config: StreamConfig) -> StreamingQuery:
        records = change_records(
            assign_tenants(changes, self._registry),
            self._schemas,
            [DEFECT],
            self._COLUMNS,
        )
        features = layers.draw(pivot_cells(records, self._COLUMNS), [POINT]).filter(
            isnotnull("view_name")
        )
        joined = features.join(self._chains, ["tenant", "linearid"]).join(
            self._type_lookups, "cls", "left"
        )
        decoded = lookups.with_label(
            joined,
            "typedesordre",
            col(self._TYPE_COLUMN),
            col("tableref"),
            self._labels,
        )
        designation = hierarchy.qualified_designation().alias("designation")
        points = decoded.select(
            "tenant", "seq", "_id", designation, "typedesordre", layers.geom_text()
        )
        return config.writer(points.dropDuplicates(["tenant", "seq"])).start(
            self._root, format="parquet"
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._SCHEMA).parquet(self._root)


class UrgencyAlerts(FeedJob):
    """An alert ``(tenant, seq, _id, old_urgency, new_urgency)`` for every change that raises urgency to a high level.

    The table stores each change's urgency with that of the previous version. A late change can only increase a row's
    ``previous_seq``, so that column is the upsert precedence. Replacing a row may add, update or retract an alert.
    """

    _VERSION = "tenant string, doc_id string, seq bigint, new_urgency int"
    _SCHEMA = f"{_VERSION}, previous_seq bigint, old_urgency int, is_alert boolean"
    _DOCUMENT = ("tenant", "doc_id")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registry: DataFrame,
        schemas: Schemas,
        exported_docs: DataFrame,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        self._table = UpsertTable(
            spark,
            root,
            self._SCHEMA,
            [*self._DOCUMENT, "seq"],
            "previous_seq",
            rows_per_bucket,
        )
        self._registry = registry
        self._schemas = schemas
        # Treat each exported document as a version with a null seq, which sorts before all changes.
        baseline_changes = exported_docs.withColumns(
            {"seq": lit(None).cast("long"), "deleted": lit(False)}
        )
        baseline_path = scratch_folder(spark, "exported")
        self._exported = UpsertTable(
            spark, baseline_path, self._VERSION, self._DOCUMENT, "seq", rows_per_bucket
        )
        self._exported.upsert(
            self._urgencies(baseline_changes).dropna(subset="new_urgency")
        )

    def start(self, changes: DataFrame, config: StreamConfig) -> StreamingQuery:
        return config.start(self._urgencies(changes), self._relink)

    def read(self) -> DataFrame:
        alerts = self._table.read().filter("is_alert")
        return alerts.select(
            "tenant",
            "seq",
            ascii_lower(col("doc_id")).alias("_id"),
            "old_urgency",
            "new_urgency",
        )

    def _urgencies(self, changes: DataFrame) -> DataFrame:
        """Return ``(tenant, doc_id, seq, new_urgency)``. The urgency is null unless the version is a rated defect."""
        is_defect = ~is_deletion() & (col("status") == LOADED) & (col("cls") == DEFECT)
        observations = declared_cells(
            prune_schemas(self._schemas, [DEFECT], ["observations"])
        )["observations"]
        routed = route(assign_tenants(changes, self._registry), self._schemas)
        versions = routed.select(
            *self._DOCUMENT, "seq", when(is_defect, observations).alias("observations")
        )
        return defects.with_rating(versions).select(
            *self._DOCUMENT, "seq", col("urgency").alias("new_urgency")
        )

    def _relink(self, batch: DataFrame) -> None:
        """Re-sort the version history of each document in the batch and upsert each change with its predecessor."""
        incoming = stage(batch.distinct())
        document_keys = incoming.select(*self._DOCUMENT)
        existing = self._table.matching(document_keys).select(*incoming.columns)
        versions = (
            incoming.unionByName(existing)
            .unionByName(self._exported.matching(document_keys))
            .distinct()
        )
        ordered = sort_and_slice(versions, self._DOCUMENT, ["seq"])
        lagged = with_running_aggregate(
            ordered, self._DOCUMENT, "previous", "max", struct("seq", "new_urgency")
        )
        old = col("previous.new_urgency")
        new = col("new_urgency")
        is_alert = ((new >= URGENT_LEVEL) & (old.isNull() | (old < new))).eqNullSafe(
            True
        )
        alert_columns = {
            "previous_seq": col("previous.seq"),
            "old_urgency": old,
            "is_alert": is_alert,
        }
        self._table.upsert(lagged.dropna(subset="seq").withColumns(alert_columns))
