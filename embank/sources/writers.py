"""DataFrameWriter factories for partition overwrites and appends."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter


def replacing(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a dynamic overwrite writer. Only partitions that receive rows are replaced, once all are written."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )


def create_append_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return an append writer. A random attempt ID keeps it from committing files left by a crashed writer."""
    attempt_id = secrets.randbelow(2**31)
    return (
        rows.write.mode("append")
        .option("mapreduce.job.application.attempt.id", attempt_id)
        .partitionBy(*partition_by)
    )
