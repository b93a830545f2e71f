"""A keyed Parquet table for streaming upserts."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    log2,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from embank.functions.binding import typed_literal
from embank.operators.ordering import first_per_key
from embank.session import run_concurrently
from embank.sources.folders import (
    folder_name_expr,
    glob_relative_paths,
    make_exclusive_folder,
)
from embank.sources.journal import Journal
from embank.sources.scratch import collect_distinct_keys, create_metadata_df, stage
from embank.sources.writers import create_append_writer, replacing

ROWS_PER_BUCKET = 10_000

_PARTITION_COLUMNS = ("owner", "bucket")
_BUCKET_GLOB = "owner=*/bucket=*"
_BUCKET_COUNTS_SCHEMA = "owner string, buckets bigint"

# Bucket count per owner. Owners with a single bucket are omitted.
_BucketCounts = dict[str, int]


class UpsertTable:
    """A table that keeps, for each key, the row with the highest value in the ``precedence`` column.

    Upserts are therefore commutative and idempotent: stale, duplicate and replayed rows have no effect. The table is
    partitioned by *owner* (the source or tenant in the first key column) and by a hash of the second key column. An
    upsert reads and rewrites only the affected buckets. An owner's bucket count doubles whenever a bucket would exceed
    ``rows_per_bucket``, so the cost of a change does not grow with the table.

    Spark overwrites a bucket by deleting its directory and then moving the new one in, so existing buckets are backed
    up for the duration of a write. If a job fails between the two steps, reads fall back to the backup until the next
    upsert restores the missing bucket. After that, the failed job's files in ``_layout/copies`` may be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        precedence: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        self._spark = spark
        self._root = root
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._key = key
        self._precedence = precedence
        self._rows_per_bucket = rows_per_bucket
        self._owner = folder_name_expr(col(key[0]))
        self._copies = f"{root}/_layout/copies"
        self._growth = Journal(
            spark,
            f"{root}/_layout/buckets",
            _BUCKET_COUNTS_SCHEMA,
            ["owner", "buckets"],
        )

    def read(self) -> DataFrame:
        """Read the table, returning one row per key."""
        return self._stored(
            glob_relative_paths(self._spark, self._root, _BUCKET_GLOB), self._sizes()
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, whose columns must be the first two or more key columns."""
        counts = self._sizes()
        return self._stored(self._buckets_of(keys_df, counts), counts).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys, and replace stored rows that have lower precedence."""
        incoming = stage(df.select(*self._columns))
        counts = self._sizes()
        if backups := self._stand_ins():
            self._write(
                self._winners(self._scan(self._copies, backups, counts)), counts
            )
        buckets = self._buckets_of(incoming, counts)
        merged = incoming.union(self._scan(self._root, buckets, counts))
        new_counts, delete_backup = run_concurrently(
            self._spark,
            partial(self._outgrown, merged, counts),
            partial(self._copy, buckets, counts),
        )
        if new_counts:
            delete_backup()
            self._split(counts, new_counts)
            counts |= new_counts
            buckets = self._buckets_of(incoming, counts)
            merged = incoming.union(self._scan(self._root, buckets, counts))
            delete_backup = self._copy(buckets, counts)
        self._write(self._winners(merged), counts)
        delete_backup()

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._key, desc_nulls_last(self._precedence))

    def _sizes(self) -> _BucketCounts:
        return dict(sorted(self._growth.read().collect()))

    def _n_buckets(self, counts: _BucketCounts) -> Column:
        return coalesce(
            typed_literal(counts, "map<string,bigint>")[self._owner], lit(1)
        )

    def _place(self, counts: _BucketCounts) -> dict[str, Column]:
        return {
            "owner": self._owner,
            "bucket": pmod(xxhash64(self._key[1]), self._n_buckets(counts)),
        }

    def _outgrown(self, df: DataFrame, counts: _BucketCounts) -> _BucketCounts:
        """Return new bucket counts for the owners that have oversized buckets.

        Rows with the same value in the hashed column cannot be split across buckets, so they count as one.
        """
        bucketed = df.select(*self._key[:2]).withColumns(self._place(counts))
        bucket_sizes = bucketed.groupBy(*_PARTITION_COLUMNS).agg(
            approx_count_distinct(self._key[1], 0.1).alias("n")
        )
        growth_factor = F.pow(2, ceil(log2(col("n") / self._rows_per_bucket))).cast(
            "bigint"
        )
        oversized = bucket_sizes.filter(col("n") > self._rows_per_bucket).select(
            "owner", growth_factor
        )
        return {
            owner: counts.get(owner, 1) * factor
            for owner, factor in sorted(oversized.collect())
        }

    def _split(self, counts: _BucketCounts, new_counts: _BucketCounts) -> None:
        """Write the new buckets, record the new counts, and only then remove the moved rows from the old buckets."""
        old_buckets = self._folders(new_counts)
        df = stage(self._scan(self._root, old_buckets, counts))
        in_new_bucket = self._place(new_counts)["bucket"] >= self._n_buckets(counts)
        self._write(df.filter(in_new_bucket), new_counts)
        self._growth.add(
            create_metadata_df(
                self._spark,
                (dict(owner=o, buckets=n) for o, n in new_counts.items()),
                _BUCKET_COUNTS_SCHEMA,
            )
        )
        delete_backup = self._copy(old_buckets, new_counts)
        self._write(df.filter(~in_new_bucket), new_counts)
        delete_backup()

    def _copy(self, buckets: set[str], counts: _BucketCounts) -> Callable[[], None]:
        """Back up buckets and return a callback that deletes the backup. Call it only after a successful overwrite."""
        if not buckets:
            return lambda: None
        backup_path = f"{self._copies}/_copy={uuid.uuid4().hex}"
        delete_backup = make_exclusive_folder(self._spark, backup_path)
        df = self._scan(self._root, buckets, counts).withColumns(self._place(counts))
        create_append_writer(df, *_PARTITION_COLUMNS).parquet(backup_path)
        return delete_backup

    def _stand_ins(self) -> set[str]:
        """Return the backup paths of missing buckets. Backups from multiple failed jobs merge by precedence."""
        backups = glob_relative_paths(
            self._spark, self._copies, f"_copy=*/{_BUCKET_GLOB}"
        )
        existing_buckets = (
            glob_relative_paths(self._spark, self._root, _BUCKET_GLOB)
            if backups
            else set()
        )
        return {
            backup
            for backup in backups
            if backup.partition("/")[2] not in existing_buckets
        }

    def _write(self, df: DataFrame, counts: _BucketCounts) -> None:
        replacing(
            df.withColumns(self._place(counts)).hint("rebalance", *_PARTITION_COLUMNS),
            *_PARTITION_COLUMNS,
        ).parquet(self._root)

    def _folders(self, owners: Iterable[str]) -> set[str]:
        return glob_relative_paths(
            self._spark, self._root, f"owner={{{','.join(owners)}}}/bucket=*"
        )

    def _buckets_of(self, df: DataFrame, counts: _BucketCounts) -> set[str]:
        partitions = collect_distinct_keys(
            df.withColumns(self._place(counts)), *_PARTITION_COLUMNS
        )
        return self._folders(dict(partitions)) & {
            f"owner={owner}/bucket={bucket}" for owner, bucket in partitions
        }

    def _stored(self, buckets: set[str], counts: _BucketCounts) -> DataFrame:
        """Read the given buckets, plus the backups of any missing buckets."""
        df = self._scan(self._root, buckets, counts)
        backups = self._stand_ins()
        return (
            df.union(self._winners(self._scan(self._copies, backups, counts)))
            if backups
            else df
        )

    def _scan(
        self, base_path: str, buckets: set[str], counts: _BucketCounts
    ) -> DataFrame:
        """Read the given buckets, excluding rows that an interrupted split left in the wrong bucket."""
        if not buckets:
            return create_metadata_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(
            f"{self._schema}, _copy string, owner string, bucket bigint"
        )
        df = reader.option("basePath", base_path).parquet(
            *(f"{base_path}/{bucket}" for bucket in buckets)
        )
        return df.filter(col("bucket") == self._place(counts)["bucket"]).select(
            *self._columns
        )
