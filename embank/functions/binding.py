"""Helpers for reusing expensive expressions without re-evaluating them."""

import functools
import json
import re
from collections.abc import Callable, Iterable

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    from_json,
    inline,
    lit,
)


def cache_expression(build: Callable[[], Column]) -> Callable[[], Column]:
    """Cache a fixed expression per SparkContext, since building a large one takes thousands of JVM calls."""
    cached_build = functools.lru_cache(maxsize=1)(lambda _: build())
    return functools.wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns.

    With ``withColumn``, predicate pushdown duplicates the expression into any filter on the new column. Generator
    output is not inlined that way, so JSON or WKT parsed here is parsed once per row.
    """
    return rows.select("*", inline(array(struct)))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add named columns that are evaluated once per row, regardless of how they are used downstream."""
    return with_struct_fields(
        rows, F.struct(*(column.alias(name) for name, column in columns.items()))
    )


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name, padded to be longer than any in ``dfs`` to avoid collisions."""
    return base_name.rjust(1 + max(len(name) for df in dfs for name in df.columns), "_")


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested Python lists and dictionaries to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def quote_sql_string(text: str) -> str:
    """Quote a string as a SQL literal. Dollar signs are also escaped to prevent Spark's ``${...}`` substitution."""
    return (
        "'"
        + re.sub(r"['\\$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def is_in(column: Column | str, values: Iterable[str]) -> Column:
    """Check whether a string column is in ``values``, passing the whole collection as a single literal."""
    return array_contains(
        typed_literal(sorted(values), "array<string>"),
        col(column) if isinstance(column, str) else column,
    )
