"""Approximate statistics across all tenants, computed by merging fixed-size sketches built by each task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from embank.conventions import LINE, POLYGON
from embank.functions.binding import with_columns_evaluated_once
from embank.functions.json_text import is_object_array
from embank.operators import shapes
from embank.operators.records import unpivot_cells

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def _sketch_flat_columns(records: DataFrame, sketch: Column) -> DataFrame:
    """Return ``(cls, column_name, n_values, sketch)``, excluding columns that are nested in any tenant."""
    cells = with_columns_evaluated_once(
        unpivot_cells(records.select("cls", "cells")),
        nested=is_object_array(col("value")),
    )
    # Blank out nested values so that large arrays don't bloat sketches that are discarded anyway.
    masked_cells = cells.withColumn(
        "value", when(col("nested"), "").otherwise(col("value"))
    )
    sketches = masked_cells.groupBy("cls", "column_name").agg(
        count("*").alias("n_values"),
        sketch.alias("sketch"),
        bool_or("nested").alias("nested"),
    )
    return sketches.filter(~col("nested")).drop("nested")


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct values in each class column."""
    # Hash the values first because the HLL sketch ignores empty strings.
    sketches = _sketch_flat_columns(
        records, hll_sketch_agg(xxhash64("value"), _HLL_BITS)
    )
    estimate = least(hll_sketch_estimate("sketch"), "n_values").alias("approx_distinct")
    return sketches.select("cls", "column_name", "n_values", estimate)


def estimate_frequent_values(
    records: DataFrame, min_frequency: float = 0.005
) -> DataFrame:
    """Return the frequent values of each class column with their estimated counts.

    Includes every value with a relative frequency of at least ``min_frequency``, and none below half of that.
    """
    threshold = 0.75 * min_frequency
    # Tracking n items bounds the count error at 3.5 / n of the column's values, here a fifth of min_frequency.
    n_reported = round(2 / min_frequency)
    n_tracked = round(17.5 / min_frequency)
    sketch = call_function(
        "approx_top_k", col("value"), lit(n_reported), lit(n_tracked)
    )
    items = _sketch_flat_columns(records, sketch).select(
        "cls", "column_name", "n_values", inline("sketch")
    )
    return items.filter(col("count") >= threshold * col("n_values")).select(
        "cls",
        "column_name",
        col("item").alias("value"),
        "n_values",
        col("count").alias("approx_count"),
    )


def estimate_measure_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of line length and polygon area for each class."""
    is_line = col("kind") == LINE
    measure = when(is_line, col("length_m")).otherwise(col("area_m2"))
    estimates = percentile_approx(
        measure, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    grouped = shapes.filter_by_kind(records, LINE, POLYGON).groupBy(
        "cls", when(is_line, "length_m").otherwise("area_m2").alias("measure")
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates"))
    return (
        grouped.agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .select("*", by_percentile.alias("percentile", "approx_value"))
        .select("cls", "measure", "percentile", "n_values", "approx_value")
    )
