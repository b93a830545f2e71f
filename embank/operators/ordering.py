"""Skew-tolerant row numbering, running aggregates and group totals.

A window function processes each group in a single task. These operators range-partition by both the group and sort
columns instead, so a large group spans several partitions (*slices*). Each slice is processed independently and then
combined with the aggregate of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    least,
    monotonically_increasing_id,
    spark_partition_id,
)

from embank.functions.binding import unique_column_name
from embank.operators.skew import join_salted
from embank.sources.scratch import stage

# Aggregate name -> (aggregate function, null-safe function that merges two partial results).
_AGGREGATES = {
    "sum": (F.sum, lambda a, b: coalesce(a + b, a, b)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def first_per_key(
    rows: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key. Spark applies the limit before the shuffle, so hot keys do not cause skew."""
    rank_col = unique_column_name("rank", rows)
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def sort_and_slice(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and add a partition id ``_slice`` and an increasing ``_row``. Group columns must not be null.

    Range boundaries are sampled, so the result is staged to keep them consistent across reads and retries.
    """
    return slice_sorted(rows.orderBy(*group, *order_by))


def slice_sorted(rows: DataFrame) -> DataFrame:
    """Like :func:`sort_and_slice`, for the direct output of a sort or rows exploded from it."""
    return stage(
        rows.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def number_slices(
    sliced: DataFrame, group: Sequence[str], output_col: str = "gid"
) -> DataFrame:
    """Add per-group row numbers to complete groups from :func:`sort_and_slice`, without reshuffling the rows."""
    slice_stats = sliced.groupBy(*group, "_slice").agg(
        F.min("_row").alias("first"), count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group).orderBy("_slice")
    ) - col("size")
    offsets = stage(
        slice_stats.select(
            *group, "_slice", (preceding_count + 1 - col("first")).alias("_shift")
        )
    )
    row_number = (col("_row") + col("_shift")).alias(output_col)
    return sliced.join(offsets, [*group, "_slice"]).select(
        *sliced.drop("_slice", "_row").columns, row_number
    )


def number_rows(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "gid",
) -> DataFrame:
    """Number each group's rows consecutively from 1, equivalent to ``row_number()``."""
    return number_slices(sort_and_slice(rows, group, order_by), group, output_col)


def with_running_aggregate(
    sliced: DataFrame,
    group: Sequence[str],
    output_col: str,
    agg_name: str,
    value: Column,
    following: bool = False,
) -> DataFrame:
    """Add the sum, min or max of ``value`` over the group's preceding (or following) rows; null if there are none.

    ``sliced`` must come from :func:`sort_and_slice` with the same ``group``.
    """
    agg_fn, merge_fn = _AGGREGATES[agg_name]
    direction = desc if following else asc

    def preceding_window(partition_cols: Sequence[str], order_col: str):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(direction(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    slice_key = [*group, "_slice"]
    partial_aggs = sliced.groupBy(*slice_key).agg(agg_fn(value).alias("summary"))
    # Only groups that span a slice boundary have a carry-over value, so at most one row per slice remains.
    carry_over = partial_aggs.select(
        *slice_key,
        agg_fn("summary").over(preceding_window(group, "_slice")).alias("_carried")
    )
    local_agg = agg_fn(value).over(preceding_window(slice_key, "_row"))
    return sliced.join(
        stage(carry_over.filter(isnotnull("_carried"))), slice_key, "left"
    ).select(*sliced.columns, merge_fn(col("_carried"), local_agg).alias(output_col))


def with_group_totals(
    rows: DataFrame,
    group: Sequence[str],
    salt_cols: Sequence[str],
    **totals: tuple[str, Column | str]
) -> DataFrame:
    """Add group-level sum, min or max columns to every row, e.g. ``size=("sum", F.lit(1))``.

    When the totals are joined back, large groups are salted by the hash of ``salt_cols``. Group columns must not be
    null, and ``rows`` is read several times.
    """
    aggregated = rows.groupBy(*group).agg(
        *(
            _AGGREGATES[agg][0](value).alias(name)
            for name, (agg, value) in totals.items()
        )
    )
    return join_salted(rows, aggregated, group, *salt_cols).select(
        *rows.columns, *totals
    )
