"""Column profiling for each tenant's tables, used to determine view schemas."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    row_number,
    struct,
    when,
)

from embank.conventions import TECHNICAL_COLUMNS
from embank.functions.binding import typed_literal, is_in
from embank.functions.json_text import is_object_array
from embank.operators.model import Schemas
from embank.operators.records import TABLE_KEY, unpivot_cells

EMPTY = "empty"
SCALAR = "scalar"
NESTED = "nested"


def value_counts(value: Column) -> list[Column]:
    """Return aggregates that count non-null values (``n_values``) and arrays of objects (``n_nested``)."""
    return [
        count(value).alias("n_values"),
        count(when(is_object_array(value), 1)).alias("n_nested"),
    ]


def kind_from_counts() -> Column:
    """Classify a column as empty, nested or scalar from the output of :func:`value_counts`."""
    return (
        when(col("n_values") == 0, EMPTY)
        .when(col("n_nested") > 0, NESTED)
        .otherwise(SCALAR)
        .alias("kind")
    )


def is_scalar(column: str) -> Column:
    """Return an aggregate that is true if the column has non-null values and none of them is nested."""
    return (count(column) > 0) & ~bool_or(is_object_array(col(column)))


def profile_populated_columns(records: DataFrame) -> DataFrame:
    """Compute ``(tenant, cls, column_name, n_values, n_nested, kind)`` for populated columns in a single pass."""
    counts = (
        unpivot_cells(records)
        .groupBy(*TABLE_KEY, "column_name")
        .agg(*value_counts(col("value")))
    )
    return counts.select("*", kind_from_counts())


def profile_declared_columns(records: DataFrame, schemas: Schemas) -> DataFrame:
    """Like :func:`profile_populated_columns`, but also include a row for each empty column of a table."""
    counts = map_from_entries(
        collect_list(struct("column_name", struct("n_values", "n_nested")))
    )
    tables = (
        profile_populated_columns(records)
        .groupBy(*TABLE_KEY)
        .agg(counts.alias("counts"))
    )
    declared_column = explode(
        typed_literal(schemas, "map<string,array<string>>")[col("cls")]
    ).alias("column_name")
    stats = col("counts")[col("column_name")]
    return (
        tables.select("*", declared_column)
        .select(
            *TABLE_KEY,
            "column_name",
            *(coalesce(stats[n], lit(0)).alias(n) for n in ("n_values", "n_nested"))
        )
        .select("*", kind_from_counts())
    )


def layer_attributes(profile: DataFrame, spatial_classes: Iterable[str]) -> DataFrame:
    """Return ``(tenant, cls, column_name, ordinal)`` for the attribute columns of each spatial table's layers.

    Only scalar, non-technical columns are included. Surveyed positions are excluded when used as the layer's geometry.
    """
    name = col("column_name")
    table_window = Window.partitionBy(*TABLE_KEY)
    scalars = profile.filter(is_in("cls", spatial_classes) & (col("kind") == SCALAR))
    return (
        scalars.withColumn(
            "is_surveyed", bool_or(name == "positiondebut").over(table_window)
        )
        .filter(~name.isin("geometry", *TECHNICAL_COLUMNS))
        .filter(~(col("is_surveyed") & name.isin("positiondebut", "positionfin")))
        .select(
            *TABLE_KEY,
            name,
            row_number().over(table_window.orderBy(name)).alias("ordinal")
        )
    )
