"""Code lookups: identify coded columns and replace their values with labels in views.

*Column lookups* map coded columns to lookup tables as ``(..., column_name, tableref, output_name)``. *Labels* are
``(tableref, code, label)`` rows, unique on ``(tableref, code)``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    map_filter,
    size,
    sort_array,
    struct,
)

from embank.functions.binding import is_in
from embank.functions.maps import make_entry, upsert_entries
from embank.functions.text import extract_code, drop_last_chars
from embank.operators.layers import VIEW_KEY
from embank.operators.records import TABLE_KEY
from embank.sources.scratch import stage


def layer_labels(codes: DataFrame) -> DataFrame:
    """Build layer labels from the short and long labels, e.g. ``FIS:Fissure``, or null if either is missing."""
    return codes.select(
        "tableref", "code", concat("abrege", lit(":"), "libelle").alias("label")
    )


def child_labels(codes: DataFrame) -> DataFrame:
    """Build child view labels from the long label only."""
    return codes.select("tableref", "code", col("libelle").alias("label"))


def get_coded_attributes(mapping: DataFrame) -> DataFrame:
    """Return the minimum ``tableref`` per lower-cased class and attribute, ignoring incomplete mapping rows."""
    valid_mapping = mapping.dropna(subset=["cls", "attribute", "tableref"])
    by_attribute = valid_mapping.groupBy(
        lower("cls").alias("cls"), lower("attribute").alias("column_name")
    )
    return by_attribute.agg(F.min("tableref").alias("tableref"))


def filter_coded_columns(mapping: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that the mapping lists for any class, so that queries can prune the rest."""
    columns = set(columns)
    matched = mapping.select(lower("attribute").alias("name")).filter(
        is_in("name", map(str.lower, columns))
    )
    coded_names = {row.name for row in matched.distinct().collect()}
    return sorted(column for column in columns if column.lower() in coded_names)


def _output_name() -> Column:
    return drop_last_chars(col("column_name"), 2).alias("output_name")


def resolve_layer_columns(attributes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return column lookups per ``(tenant, cls)`` for layer attributes that are mapped for that exact class."""
    coded_attributes = get_coded_attributes(mapping).withColumnRenamed(
        "column_name", "attribute"
    )
    matched = attributes.withColumn("attribute", lower("column_name")).join(
        coded_attributes, ["cls", "attribute"]
    )
    return matched.select(*TABLE_KEY, "column_name", "tableref", _output_name())


def resolve_child_keys(keys: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return column lookups per ``(tenant, view_name)`` for ``keys(tenant, view_name, column_name, key_name)``.

    The class of an array's elements is unknown, so a mapped class matches if its name contains the array's name
    without the plural suffix. ``role`` disambiguates keys in the same view that share a lookup table.
    """
    coded_attributes = get_coded_attributes(mapping).toDF(
        "mapped_cls", "attribute", "tableref"
    )
    matched = keys.withColumn("attribute", lower("key_name")).join(
        coded_attributes, "attribute"
    )
    matched = matched.filter(
        col("mapped_cls").contains(lower(drop_last_chars(col("column_name"), 1)))
    )
    coded_keys = matched.groupBy(*VIEW_KEY, col("key_name").alias("column_name")).agg(
        F.min("tableref").alias("tableref")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*VIEW_KEY, "tableref").orderBy("column_name")
    )
    return coded_keys.select(
        "*", _output_name(), concat("tableref", row_number.cast("string")).alias("role")
    )


def with_label(
    df: DataFrame, output_col: str, value: Column, tableref: Column, labels: DataFrame
) -> DataFrame:
    """Add the label of a coded value as ``output_col``, or null if it has none. No rows are dropped or duplicated."""
    lookup = labels.toDF("_tableref", "_code", output_col)
    join_condition = (col("_tableref") == tableref) & (
        col("_code") == extract_code(value)
    )
    return df.join(lookup, join_condition, "left").drop("_tableref", "_code")


def decode_long(
    df: DataFrame,
    column_lookups: DataFrame,
    join_keys: Sequence[str],
    labels: DataFrame,
) -> DataFrame:
    """Unpivot to one row per input row and coded column of its table or view, with ``raw_value`` and ``label``."""
    unpivoted = df.join(stage(column_lookups), list(join_keys)).withColumn(
        "raw_value", col("cells")[col("column_name")]
    )
    return with_label(
        unpivoted.drop("cells"), "label", col("raw_value"), col("tableref"), labels
    )


def decode_cells(
    df: DataFrame,
    column_lookups: DataFrame,
    join_keys: Sequence[str],
    labels: DataFrame,
) -> DataFrame:
    """Replace the coded entries in ``cells`` with their labels, keyed by output name.

    One join handles the n-th coded column of every table, so the query plan grows with the widest table rather than
    the number of tables, and the rows need no re-aggregation.
    """
    lookup_array = sort_array(
        collect_list(struct("column_name", "tableref", "output_name"))
    ).alias("_coded")
    lookups_by_table = stage(column_lookups.groupBy(*join_keys).agg(lookup_array))
    max_coded_columns = lookups_by_table.agg(F.max(size("_coded"))).first()[0]
    if not max_coded_columns:
        return df
    decoded = df.join(lookups_by_table, list(join_keys), "left")
    coded_keys, label_entries = [], []
    for index in range(max_coded_columns):
        lookup = get("_coded", index)
        label_col = f"_label_{index}"
        decoded = with_label(
            decoded,
            label_col,
            col("cells")[lookup["column_name"]],
            lookup["tableref"],
            labels,
        )
        coded_keys.append(lookup["column_name"])
        label_entries.append(make_entry(lookup["output_name"], col(label_col)))
    uncoded_cells = map_filter(
        "cells", lambda key, _: ~key.isin(*coded_keys).eqNullSafe(True)
    )
    return decoded.withColumn(
        "cells", upsert_entries(uncoded_cells, *label_entries)
    ).select(*df.columns)


def count_undecodable_values(decoded: DataFrame, codes: DataFrame) -> DataFrame:
    """Count the values that :func:`decode_long` could not label, with the reason: unknown code or null label."""
    unlabelled = decoded.filter(isnotnull("raw_value") & isnull("label"))
    counts = unlabelled.groupBy(*VIEW_KEY, "output_name", "raw_value", "tableref").agg(
        count("*").alias("n_rows")
    )
    known_codes = codes.select("tableref", "code", lit("null_label"))
    with_reason = with_label(
        counts, "reason", col("raw_value"), col("tableref"), known_codes
    )
    return with_reason.fillna({"reason": "unknown_code"}).select(
        *counts.columns[:-1], "reason", "n_rows"
    )
