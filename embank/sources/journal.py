"""Append-only tables for the registry, logs and quarantined records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from embank.sources.folders import exists, folder_name
from embank.sources.scratch import create_metadata_df
from embank.sources.writers import create_append_writer


class Journal:
    """A Parquet table that appends only rows with new keys, so writes are idempotent when a job is rerun or resumed."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: Sequence[str]
    ):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._key = key

    def read(self) -> DataFrame:
        """Read the journal's current rows."""
        if not exists(self._spark, self._location):
            return create_metadata_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            self._location, recursiveFileLookup=True
        )

    def add(self, df: DataFrame) -> None:
        """Append the rows whose key is not yet in the journal. Keys must be unique within ``df``."""
        existing_df = self.read()
        new_df = df.join(
            existing_df,
            [df[name].eqNullSafe(existing_df[name]) for name in self._key],
            "left_anti",
        )
        create_append_writer(
            new_df.select(*existing_df.columns).hint("rebalance")
        ).parquet(self._location)


class RunJournal:
    """A journal with a ``run_id`` column and a folder per run, so that appending to one run never scans the others."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: Sequence[str]
    ):
        self._spark = spark
        self._location = location
        self._schema = f"run_id string, {schema}"
        self._key = key

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read the rows of one run, or of all runs if ``run_id`` is omitted."""
        return self._journal(run_id).read()

    def add(self, run_id: str, df: DataFrame) -> None:
        """Append the rows whose key is new to this run."""
        self._journal(run_id).add(df.withColumn("run_id", lit(run_id)))

    def _journal(self, run_id: str | None) -> Journal:
        location = (
            self._location
            if run_id is None
            else f"{self._location}/{folder_name(run_id)}"
        )
        return Journal(self._spark, location, self._schema, self._key)
