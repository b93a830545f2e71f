"""Helpers for the string maps that hold the cell values of records and view rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    size,
    struct,
    when,
)

from embank.functions.binding import let


def has_duplicates(values: Column) -> Column:
    """Check whether an array contains duplicate values."""
    return size(array_distinct(values)) < size(values)


def map_from_entries_keep_last(entries: Column) -> Column:
    """Build a map from an array of ``struct<key, value>``, keeping the last entry for each key."""

    def build_map(items: Column) -> Column:
        def is_last(entry: Column, i: Column) -> Column:
            return ~array_contains(
                F.slice(items["key"], i + 2, size(items)), entry["key"]
            )

        return map_from_entries(
            when(has_duplicates(items["key"]), F.filter(items, is_last)).otherwise(
                items
            )
        )

    return let(entries, build_map)


def make_entry(key: Column | str, value: Column) -> Column:
    """Build a ``struct<key, value>`` map entry, casting the value to string."""
    return struct(lit(key).alias("key"), value.cast("string").alias("value"))


def upsert_entries(cells: Column, *entries: Column) -> Column:
    """Upsert entries into a map, overwriting existing keys. Entries with a null key are skipped."""
    new_entries = F.filter(array(*entries), lambda entry: entry["key"].isNotNull())
    return map_from_entries_keep_last(
        concat(coalesce(map_entries(cells), array()), new_entries)
    )


def drop_null_values(cells: Column) -> Column:
    """Remove map entries whose value is null."""
    return map_filter(cells, lambda _, value: value.isNotNull())


def to_cells(columns: Iterable[str]) -> Column:
    """Pack the given columns into a ``cells`` map from column name to string value."""
    return map_from_entries(
        array(*(make_entry(name, col(name)) for name in columns))
    ).alias("cells")
