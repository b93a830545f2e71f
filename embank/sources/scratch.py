"""Scratch storage for intermediate results that are computed once, read many times and survive executor loss."""

import contextlib
import contextvars
import pathlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from embank.sources.folders import make_temporary_folder

# Parquet options that keep a row group within a task's memory even when single rows take megabytes.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}

_scope: contextvars.ContextVar[contextlib.ExitStack | None] = contextvars.ContextVar(
    "scratch_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return pathlib.Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under ``spark.checkpoint.dir``, deleted when the :func:`scratch_scope` or application exits."""
    folder = (
        f"{_get_scratch_root(spark).rstrip('/')}/embank-{purpose}-{uuid.uuid4().hex}"
    )
    release = make_temporary_folder(spark, folder)
    if scope := _scope.get():
        scope.callback(release)
    return folder


@contextlib.contextmanager
def scratch_scope() -> Iterator[contextlib.ExitStack]:
    """Track the scratch folders created inside the block and delete them on exit."""
    with contextlib.ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield scope
        finally:
            _scope.reset(token)


def _write_scratch(rows: DataFrame, *partition_by: str) -> str:
    location = f"{scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.options(**SMALL_ROW_GROUP_OPTIONS).partitionBy(*partition_by).parquet(
        location, compression="zstd"
    )
    return location


def stage(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch space and read them back.

    This truncates the lineage like a checkpoint, but also allows column pruning and lets Spark plan joins from the
    actual data size.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(_write_scratch(rows))


def stage_until_released(rows: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """Like :func:`stage`, but independent of any scope. Also return a callback that deletes the staging folder."""
    with scratch_scope() as scope:
        return stage(rows), scope.pop_all().close


class StagedPartitions:
    """Staged rows partitioned by the integer column ``part``, so that each partition can be read independently."""

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._schema = rows.drop("part").schema
        self._location = _write_scratch(rows, "part")

    def all(self) -> DataFrame:
        """Read all partitions, including the ``part`` column."""
        return self._spark.read.schema(
            StructType([*self._schema]).add("part", "integer")
        ).parquet(self._location)

    def part(self, number: int) -> DataFrame:
        """Read a single partition, which must be non-empty."""
        return self._spark.read.schema(self._schema).parquet(
            f"{self._location}/part={number}"
        )


def collect_distinct_keys(rows: DataFrame, *columns: str) -> set[tuple]:
    """Collect distinct keys, such as tenant, table or column names, that the driver needs to build a plan."""
    return set(map(tuple, rows.select(*columns).distinct().collect()))


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows via Arrow, so Spark knows its size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def create_keys_df(
    spark: SparkSession, keys: Iterable[tuple[str, ...]], *columns: str
) -> DataFrame:
    """Create a DataFrame from key tuples. This is the inverse of :func:`collect_distinct_keys`."""
    schema = ", ".join(f"{name} string" for name in columns)
    return create_metadata_df(spark, (dict(zip(columns, key)) for key in keys), schema)
