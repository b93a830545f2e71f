"""Helpers for creating small test DataFrames."""

from pyspark.sql.types import StructType

from embank.sources.scratch import create_metadata_df
from embank.sources.tables import SCHEMAS


def frame(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    columns = StructType.fromDDL(schema).names
    return create_metadata_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def evaluate_expression(spark, column_fn, values):
    """Apply a column function to the given string values and collect the results."""
    df = frame(spark, "text string", [(text,) for text in values])
    return [row[0] for row in df.select(column_fn(df.text)).collect()]
