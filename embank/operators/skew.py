"""Join strategies that preserve parallelism when join keys are skewed."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from embank.functions.binding import unique_column_name
from embank.sources.scratch import create_metadata_df, stage

MAX_HOT_KEYS = 10_000
ROWS_PER_TASK = 50_000
PAIRS_PER_TASK = 1_000_000


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    weight_col: str,
    how: str = "inner",
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup``, broadcasting the hot keys and shuffling only the remaining rows.

    ``lookup`` must have one narrow row per key, with the key's frequency in ``weight_col``. A key is hot if it has
    more than ``1 / max_hot_keys`` of the total weight, so fewer than ``max_hot_keys`` keys are broadcast. Both inputs
    are read more than once.
    """
    total_weight = lookup.agg(F.sum(weight_col)).first()[0] or 0
    hot_lookup = lookup.filter(col(weight_col) > total_weight / max_hot_keys)
    cold_rows = df.join(broadcast(hot_lookup.select(*key)), list(key), "left_anti")
    return df.join(broadcast(hot_lookup), list(key)).unionByName(
        cold_rows.join(lookup, list(key), how)
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    *salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join, salting each key with more than :data:`ROWS_PER_TASK` left rows, including null keys.

    A hot key's rows are bucketed by the hash of ``salt_by``, and its matches in ``right`` are replicated to every
    bucket. The bucket count depends on rows rather than bytes, so compute-heavy keys are split too. ``left`` is read
    twice.
    """
    hash_col, n_salts_col, salt_col = (
        unique_column_name(base_name, left, right)
        for base_name in ("key", "shares", "salt")
    )
    salt_counts = left.groupBy(xxhash64(*key).alias(hash_col)).agg(
        ceil(count("*") / ROWS_PER_TASK).alias(n_salts_col)
    )
    hot_keys = (
        salt_counts.filter(col(n_salts_col) > 1)
        .orderBy(desc(n_salts_col))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return left.join(right, list(key), how)
    hot_keys_df = create_metadata_df(
        left.sparkSession,
        map(Row.asDict, hot_keys),
        f"{hash_col} bigint, {n_salts_col} bigint",
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn(hash_col, xxhash64(*key)).join(
            broadcast(hot_keys_df), hash_col, "left"
        )
        return (
            joined.withColumn(n_salts_col, coalesce(n_salts_col, lit(1)))
            .withColumn(salt_col, salt)
            .drop(hash_col, n_salts_col)
        )

    salted_left = add_salt(left, pmod(xxhash64(*salt_by), n_salts_col) + 1)
    return salted_left.join(
        add_salt(right, explode(sequence(lit(1), n_salts_col))), [*key, salt_col], how
    ).drop(salt_col)


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``(key, (down, across))`` for keys that need multiple grid cells, keeping cells as square as possible."""
    key_struct = struct(*key).alias("key")
    n_left = col("n_left")
    n_right = col("n_right")
    all_keys = left.select(key_struct, lit(True).alias("is_left")).union(
        right.select(key_struct, lit(False))
    )
    key_counts = all_keys.groupBy("key").agg(
        count_if("is_left").alias("n_left"),
        count_if(~all_keys.is_left).alias("n_right"),
    )
    n_cells = ceil(n_left / PAIRS_PER_TASK * n_right)
    height = greatest(
        least(ceil(n_left / PAIRS_PER_TASK**0.5), n_cells),
        ceil(n_left / ROWS_PER_TASK),
        lit(1),
    )
    width = greatest(ceil(n_cells / height), ceil(n_right / ROWS_PER_TASK), lit(1))
    return key_counts.filter(height * width > 1).select(
        "key", struct(height.alias("down"), width.alias("across"))
    )


def join_grid(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on keys that may be skewed on both sides, where salting one side is not enough.

    Each key with more than :data:`PAIRS_PER_TASK` pairs, or :data:`ROWS_PER_TASK` rows on either side, gets its own
    grid. Left rows are hashed by content to a grid row and right rows to a grid column, so every pair is joined in
    exactly one cell (Okcan and Riedewald, 2011). The result matches a regular join. Both inputs are read twice.
    """
    key_col, grid_col, cell_col, matched_col = (
        unique_column_name(base_name, left, right)
        for base_name in ("key", "grid", "cell", "matched")
    )
    right = right.filter(reduce(operator.and_, map(isnotnull, key)))
    grids = stage(_compute_salt_grids(left, right, key)).toDF(key_col, grid_col)
    n_grids = grids.count()
    if not n_grids:
        return left.join(right, list(key), how)
    height, width = (
        coalesce(col(grid_col)[name], lit(1)) for name in ("down", "across")
    )

    def replicate_to_cells(
        df: DataFrame,
        n_salts: Column,
        n_replicas: Column,
        cell_index: Callable[[Column, Column], Column],
    ) -> DataFrame:
        grid_lookup = broadcast(grids) if n_grids <= MAX_HOT_KEYS else grids
        salt = when(
            n_salts > 1, pmod(xxhash64(to_json(struct(*df.columns))), n_salts)
        ).otherwise(0)
        salted = (
            df.withColumn(key_col, struct(*key))
            .join(grid_lookup, key_col, "left")
            .withColumn(cell_col, salt)
        )
        cells = transform(
            sequence(lit(0), n_replicas - 1),
            lambda replica: cell_index(col(cell_col), replica),
        )
        return salted.withColumn(cell_col, explode(cells)).drop(key_col)

    salted_left = replicate_to_cells(
        left, height, width, lambda salt, replica: salt * width + replica
    )
    salted_right = replicate_to_cells(
        right, width, height, lambda salt, replica: replica * width + salt
    ).drop(grid_col)
    joined = salted_left.join(
        salted_right.withColumn(matched_col, lit(True)), [*key, cell_col], how
    )
    # Drop unmatched replicas: a left row is replicated only if it has matches, so it is matched in another cell.
    return joined.filter(col(matched_col) | (width == 1)).drop(
        grid_col, cell_col, matched_col
    )
