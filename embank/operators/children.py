"""Build child and grandchild views by flattening the object arrays in records to one row per element.

A child row is ``(tenant, cls, column_name, view_name, _id, _pos, cells)``. A grandchild row also has ``child_key``,
``parent_view``, ``parent_id`` and ``parent_pos``. Here ``cells`` retains keys with null values, and is itself null
for non-object elements.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    posexplode,
    replace,
)

from embank.conventions import TECHNICAL_COLUMNS, VIEW_PREFIX
from embank.functions.json_text import (
    parse_object_array,
    is_object_array,
    looks_like_array,
)
from embank.functions.text import as_date
from embank.operators.layers import VIEW_KEY
from embank.operators.ordering import (
    number_rows,
    number_slices,
    sort_and_slice,
    slice_sorted,
)
from embank.operators.profile import kind_from_counts, value_counts
from embank.operators.records import TABLE_KEY, cell, unpivot_cells
from embank.sources.scratch import stage

CHILD_KEY = (*TABLE_KEY, "column_name")
GRANDCHILD_KEY = (*CHILD_KEY, "child_key")


def _extract_arrays(parents: DataFrame, key_col: str, view_prefix: Column) -> DataFrame:
    """Return one row per array in the non-technical ``cells``, with its key in ``key_col`` and text in ``value``."""
    is_array = looks_like_array(col("value")) & ~col(key_col).isin(*TECHNICAL_COLUMNS)
    return (
        unpivot_cells(parents, key_col)
        .filter(is_array)
        .withColumn("view_name", concat(view_prefix, key_col))
    )


def _extract_child_arrays(records: DataFrame) -> DataFrame:
    return _extract_arrays(records, "column_name", concat(lit(VIEW_PREFIX), "cls"))


def _extract_grandchild_arrays(children: DataFrame, *extra_cols: str) -> DataFrame:
    parent_cols = (
        col("view_name").alias("parent_view"),
        cell("id").alias("parent_id"),
        col("_pos").alias("parent_pos"),
    )
    return _extract_arrays(
        children.select(*CHILD_KEY, "_id", *parent_cols, *extra_cols, "cells"),
        "child_key",
        col("parent_view"),
    )


def _explode_elements(arrays: DataFrame, *dropped_keys: str) -> DataFrame:
    return arrays.select(
        "*", posexplode(parse_object_array(col("value"))).alias("at", "element")
    ).select(
        *arrays.drop("value").columns,
        (col("at") + 1).alias("_pos"),
        map_filter("element", lambda key, _: ~key.isin("_id", *dropped_keys)).alias(
            "cells"
        ),
    )


def explode_child_elements(records: DataFrame) -> DataFrame:
    """Explode every array in the records into child rows, whether or not its column has a view."""
    return _explode_elements(_extract_child_arrays(records))


def explode_grandchild_elements(children: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode every array in child rows into grandchild rows. Unlike child rows, these exclude technical keys."""
    return _explode_elements(
        _extract_grandchild_arrays(children, *extra_cols), *TECHNICAL_COLUMNS
    )


def _is_leading_object() -> Column:
    return (col("_pos") == 1) & isnotnull("cells")


def _filter_nested_elements(elements: DataFrame, array_key: Sequence[str]) -> DataFrame:
    """Keep the elements of columns where at least one array starts with an object. Each array is parsed only once."""
    staged = stage(elements)
    nested_keys = staged.filter(_is_leading_object()).select(*array_key).distinct()
    return staged.join(stage(nested_keys), list(array_key), "left_semi")


def build_child_rows(records: DataFrame, only_links: bool = False) -> DataFrame:
    """Build the rows of all child views from the given records, which should belong to spatial classes.

    With ``only_links``, ``cells`` keeps only ``id`` and the arrays, which is all that grandchild rows need.
    """
    elements = explode_child_elements(records)
    if only_links:
        link_cells = map_filter(
            "cells", lambda key, text: (key == "id") | looks_like_array(text)
        )
        elements = elements.withColumn("cells", link_cells)
    return _filter_nested_elements(elements, CHILD_KEY)


def build_grandchild_rows(children: DataFrame) -> DataFrame:
    """Build the rows of all grandchild views."""
    return _filter_nested_elements(
        explode_grandchild_elements(children), GRANDCHILD_KEY
    )


def _filter_by_keys(arrays: DataFrame, keys: DataFrame | None) -> DataFrame:
    return arrays if keys is None else arrays.join(keys, keys.columns, "left_semi")


def _filter_nested_slices(sliced: DataFrame, array_key: Sequence[str]) -> DataFrame:
    """Apply the filter of :func:`_filter_nested_elements` to elements that are already sorted and staged."""
    arrays = sliced.groupBy(*array_key, "view_name").agg(
        bool_or(_is_leading_object()).alias("is_nested")
    )
    non_nested = arrays.filter("NOT is_nested")
    if non_nested.isEmpty():
        return sliced
    non_nested = stage(non_nested)
    nested_rows = sliced.join(non_nested, list(array_key), "left_anti")
    # Two columns can share a view name. If only one is nested, dropping the other leaves gaps in the row numbering.
    has_gaps = not nested_rows.join(non_nested, list(VIEW_KEY), "left_semi").isEmpty()
    return sort_and_slice(nested_rows, VIEW_KEY, ["_row"]) if has_gaps else nested_rows


def build_numbered_children(
    records: DataFrame, nested_keys: DataFrame | None = None
) -> DataFrame:
    """Return :func:`build_child_rows` with a ``gid`` ordered by record and position.

    Rows are parsed once and staged once, in view order. ``nested_keys`` optionally lists the
    ``(tenant, cls, column_name)`` keys that have views; including ``_id`` restricts them to specific records' arrays.
    """
    sliced = slice_sorted(
        _explode_elements(
            _filter_by_keys(_extract_child_arrays(records), nested_keys).orderBy(
                *VIEW_KEY, "_id"
            )
        )
    )
    return number_slices(
        _filter_nested_slices(sliced, CHILD_KEY) if nested_keys is None else sliced,
        VIEW_KEY,
    )


def build_numbered_grandchildren(
    children: DataFrame, nested_keys: DataFrame | None = None
) -> DataFrame:
    """Return :func:`build_grandchild_rows` with a ``gid`` ordered by parent id, position and parent row order.

    Rows are staged once. ``nested_keys`` optionally lists the ``(tenant, cls, column_name, child_key)`` keys that have
    views.
    """
    elements = _explode_elements(
        _filter_by_keys(_extract_grandchild_arrays(children), nested_keys),
        *TECHNICAL_COLUMNS,
    )
    sliced = sort_and_slice(
        elements, VIEW_KEY, [asc_nulls_last("parent_id"), "_pos", "_id", "parent_pos"]
    )
    return number_slices(
        (
            _filter_nested_slices(sliced, GRANDCHILD_KEY)
            if nested_keys is None
            else sliced
        ),
        VIEW_KEY,
    )


def number_children(children: DataFrame) -> DataFrame:
    """Add the same ``gid`` as :func:`build_numbered_children` to child rows, regardless of input order."""
    return number_rows(children, VIEW_KEY, ["_id", "_pos"])


def profile_child_keys(children: DataFrame) -> DataFrame:
    """Compute ``n_elements``, ``n_values`` and ``kind`` for each ``key_name`` of each child column."""
    keys = unpivot_cells(children, "key_name").groupBy(
        *CHILD_KEY, "view_name", "key_name"
    )
    counts = keys.agg(count("*").alias("n_elements"), *value_counts(col("value")))
    return counts.select("*", kind_from_counts()).drop("n_nested")


def get_child_columns(children: DataFrame) -> DataFrame:
    """Return ``(tenant, cls, column_name, inner_keys)``: each child column and its keys that have grandchild views."""
    nested_cells = map_filter(
        "cells",
        lambda key, value: ~key.isin(*TECHNICAL_COLUMNS) & is_object_array(value),
    )
    keys = children.select(
        *CHILD_KEY, explode_outer(map_keys(nested_cells)).alias("key")
    )
    return keys.groupBy(*CHILD_KEY).agg(collect_set("key").alias("inner_keys"))


def profile_grandchild_keys(grandchildren: DataFrame) -> DataFrame:
    """Count the elements that contain each ``key_name`` in each grandchild view."""
    keys = unpivot_cells(grandchildren, "key_name").groupBy(*GRANDCHILD_KEY, "key_name")
    return keys.agg(count("*").alias("n_elements"))


def get_view_keys(df: DataFrame, owner_col: str) -> DataFrame:
    """Return ``(tenant, view_name, owner, keys)`` for child or grandchild rows; ``keys`` may be empty."""
    keys = df.select(
        *VIEW_KEY, owner_col, explode_outer(map_keys("cells")).alias("key")
    )
    return stage(
        keys.groupBy(*VIEW_KEY).agg(
            F.min(owner_col).alias("owner"), collect_set("key").alias("keys")
        )
    )


def unpivot_view_rows(
    df: DataFrame, view_keys: DataFrame, *extra_cols: str
) -> DataFrame:
    """Unpivot child or grandchild rows to one ``key_name`` and ``value`` per key from :func:`get_view_keys`."""
    exploded = df.join(view_keys, list(VIEW_KEY)).withColumn(
        "key_name", explode("keys")
    )
    return exploded.select(
        *VIEW_KEY, *extra_cols, "key_name", col("cells")[col("key_name")].alias("value")
    )


def find_duplicate_ids(children: DataFrame) -> DataFrame:
    """Find duplicate ``id`` values within each child view. These link grandchildren to the wrong parent."""
    child_ids = children.select(*VIEW_KEY, cell("id").alias("child_id"), "_id").filter(
        isnotnull("child_id")
    )
    id_counts = child_ids.groupBy(*VIEW_KEY, "child_id").agg(
        count("*").alias("n_rows"),
        count_distinct("_id").alias("n_records"),
        F.min("_id").alias("first_record"),
    )
    return id_counts.filter(col("n_rows") > 1)


def summarize_photo_files(children: DataFrame, grandchildren: DataFrame) -> DataFrame:
    """Return reference counts and the earliest date per tenant and file path, across child and grandchild views."""
    path = replace(cell("chemin"), lit("\\"), lit("/")).alias("path")
    photo_cols = ("tenant", "_id", path, as_date(cell("date")).alias("day"))
    references = (
        children.select(*photo_cols)
        .unionByName(grandchildren.select(*photo_cols))
        .filter(col("path") != "")
    )
    return references.groupBy("tenant", "path").agg(
        count("*").alias("n_uses"),
        count_distinct("_id").alias("n_records"),
        F.min("day").alias("first_date"),
    )
