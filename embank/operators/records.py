"""Parse raw documents into records.

A *record* is a row ``(tenant, cls, _id, cells)``. ``cells`` maps each populated, declared column to its lowercased
text, so all tenants and classes share one query plan regardless of schema differences. :func:`pivot_cells` extracts
cells into top-level columns for operators that need only a few.
"""

import math
import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    lower,
    map_entries,
    map_filter,
    octet_length,
    pmod,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from embank.conventions import CLASS_PREFIX_LENGTH, LOOKUP_CLASS_PREFIX
from embank.functions.binding import (
    cache_expression,
    typed_literal,
    is_in,
    let,
    with_struct_fields,
)
from embank.functions.json_text import parse_object_members, get_string_member
from embank.functions.maps import (
    make_entry,
    map_from_entries_keep_last,
    drop_null_values,
)
from embank.functions.text import ascii_lower
from embank.operators.model import Schemas
from embank.operators.ordering import first_per_key
from embank.sources.scratch import create_metadata_df

LOADED = "loaded"
MALFORMED = "malformed"
NO_CLASS = "no_class"
LOOKUP_CLASS = "lookup_class"
DOTTED_CLASS = "dotted_class"
UNKNOWN_CLASS = "unknown_class"

RECORD_KEY = ("tenant", "_id")
TABLE_KEY = ("tenant", "cls")

# For up to this many classes, prefiltering the raw text by class name is cheaper than parsing the other documents.
_SMALL_CLASS_COUNT = 5

# Approximate maximum number of documents per load task, and the minimum that justifies an extra task.
DOCUMENTS_PER_TASK = 50_000
_SMALL_DOCUMENT_COUNT = 50
# Each task sorts its entire input, so large documents get extra weight to limit the text per task to about this size.
BYTES_PER_TASK = 32 * 1024 * 1024
# All duplicates of a document go to one task. Above this fraction of a task's capacity, they are pre-aggregated.
_HOT_DUPLICATE_THRESHOLD = 0.1


def of_class(records: DataFrame, *classes: str) -> DataFrame:
    """Filter records to the given classes."""
    return records.filter(col("cls").isin(*classes))


def tenant_sources(registry: DataFrame) -> DataFrame:
    """Return one ``(tenant, source_db)`` row per tenant, choosing the maximum registered ``source_db``."""
    return registry.groupBy("tenant").agg(F.max("source_db").alias("source_db"))


def assign_tenants(documents: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each document or change to every tenant that loads its source."""
    return documents.join(tenant_sources(registry), "source_db")


def _document_weight() -> Column:
    """Return how much a document counts towards ``DOCUMENTS_PER_TASK``, based on its size and at least 1."""
    return greatest(octet_length("doc") * (DOCUMENTS_PER_TASK / BYTES_PER_TASK), lit(1))


def _duplicate_key() -> Column:
    return xxhash64("source_db", "doc_id")


def _compute_source_weights(documents: DataFrame) -> tuple[dict[str, int], list[int]]:
    """Return the total weight per source and the keys of heavily duplicated documents, which are counted once."""
    copies, weight = col("copies"), col("weight")
    grouped = documents.groupBy("source_db", _duplicate_key().alias("key"))
    key_stats = grouped.agg(
        count("*").alias("copies"), F.sum(_document_weight()).alias("weight")
    )
    is_hot = (copies > 1) & (weight > _HOT_DUPLICATE_THRESHOLD * DOCUMENTS_PER_TASK)
    source_weight = ceil(F.sum(when(is_hot, weight / copies).otherwise(weight)))
    source_stats = (
        key_stats.groupBy("source_db")
        .agg(source_weight, collect_list(when(is_hot, col("key"))))
        .collect()
    )
    return {source: source_weight for source, source_weight, _ in source_stats}, [
        key for _, _, keys in source_stats for key in keys
    ]


def _deduplicate_hot_keys(documents: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Deduplicate identical rows that match ``hot_keys`` and add ``n_copies``. Other rows are not shuffled."""
    with_counts = documents.withColumn("n_copies", lit(1).cast("bigint"))
    if not hot_keys:
        return with_counts
    is_hot = _duplicate_key().isin(hot_keys)
    return with_counts.filter(~is_hot).union(
        documents.filter(is_hot).groupBy(*documents.columns).count()
    )


def assign_and_partition_tenants(
    documents: DataFrame, source_by_tenant: Mapping[str, str]
) -> DataFrame:
    """Like :func:`assign_tenants`, but use the given tenant-to-source mapping and partition the result by ``share``.

    Tenants get consecutive ranges sized by document weight, and the total range is split into equal partitions of
    bounded size. Each partition therefore holds few tenants, a large tenant spans many partitions, and ids that match
    after lowercasing are co-located. Each row represents ``n_copies`` of its document, so duplicates cannot cause skew.
    """
    spark = documents.sparkSession
    tenant_ranges = []
    total_weight = 0
    weights, hot_keys = _compute_source_weights(
        documents.filter(col("source_db").isin(*source_by_tenant.values()))
    )
    with_counts = _deduplicate_hot_keys(documents, hot_keys)
    for tenant, source in source_by_tenant.items():
        tenant_ranges.append(
            {
                "tenant": tenant,
                "source_db": source,
                "_first": total_weight,
                "_size": weights.get(source, 1),
            }
        )
        total_weight += tenant_ranges[-1]["_size"]
    parallelism = max(
        1,
        min(
            spark.sparkContext.defaultParallelism, total_weight // _SMALL_DOCUMENT_COUNT
        ),
    )
    n_partitions = parallelism * max(
        1, math.ceil(total_weight / DOCUMENTS_PER_TASK / parallelism)
    )
    ranges_df = create_metadata_df(
        spark,
        tenant_ranges,
        "tenant string, source_db string, _first bigint, _size bigint",
    )
    position = col("_first") + pmod(xxhash64(ascii_lower(col("doc_id"))), "_size")
    partition_id = (position * n_partitions / total_weight).cast("int").alias("share")
    assigned = with_counts.join(broadcast(ranges_df), "source_db").select(
        *with_counts.columns, "tenant", partition_id
    )
    return assigned.repartitionById(n_partitions, "share")


@cache_expression
def _members_and_class() -> Column:
    doc = col("doc")

    def build_struct(members: Column) -> Column:
        return struct(
            members.alias("members"),
            get_string_member(doc, members, "@class").alias("_class"),
        )

    return let(parse_object_members(doc), build_struct)


def route(
    documents: DataFrame,
    classes: Iterable[str],
    prefix_length: int = CLASS_PREFIX_LENGTH,
) -> DataFrame:
    """Parse ``doc`` and add its raw ``members``, its ``cls`` and a ``status`` (loaded, or the skip reason)."""
    qualified_name = col("_class")
    class_name = when(
        qualified_name != "", substr(qualified_name, lit(prefix_length + 1))
    )
    status = (
        when(isnull("members"), MALFORMED)
        .when(class_name.isNull(), NO_CLASS)
        .when(class_name.startswith(LOOKUP_CLASS_PREFIX), LOOKUP_CLASS)
        .when(class_name.contains("."), DOTTED_CLASS)
        .when(is_in(lower(class_name), classes), LOADED)
        .otherwise(UNKNOWN_CLASS)
    )
    parsed = with_struct_fields(documents, _members_and_class())
    return parsed.select(
        *documents.columns,
        "members",
        lower(class_name).alias("cls"),
        status.alias("status"),
    )


def prune_schemas(
    schemas: Schemas,
    classes: Iterable[str] | None = None,
    columns: Iterable[str] | None = None,
) -> Schemas:
    """Restrict the schemas to the given classes and columns. ``None`` selects all."""
    classes = set(schemas if classes is None else classes)
    columns = None if columns is None else set(columns)
    return {
        name: [column for column in declared if columns is None or column in columns]
        for name, declared in schemas.items()
        if name in classes
    }


def declared_cells(schemas: Schemas) -> Column:
    """Build the ``cells`` map for a routed document.

    If keys collide after lowercasing, the last value is kept. ``_id`` always comes from ``doc_id``. Undeclared keys are
    filtered out before any values are lowercased.
    """
    columns_by_class = {
        name: {column: True for column in columns if column != "_id"}
        for name, columns in schemas.items()
    }
    declared = let(
        typed_literal(columns_by_class, "map<string,map<string,boolean>>")[col("cls")],
        lambda is_declared: map_filter(
            "members", lambda key, _: is_declared[ascii_lower(key)].isNotNull()
        ),
    )
    entries = transform(
        map_entries(declared),
        lambda member: make_entry(
            ascii_lower(member["key"]), ascii_lower(member["value"])
        ),
    )
    if any("_id" in columns for columns in schemas.values()):
        entries = array_append(entries, make_entry("_id", ascii_lower(col("doc_id"))))
    return drop_null_values(map_from_entries_keep_last(entries))


def parse_documents(documents: DataFrame, schemas: Schemas) -> DataFrame:
    """Route the documents and add ``cells`` to the loadable ones. Only skipped documents retain ``doc``."""
    is_loadable = col("status") == LOADED
    parsed_cols = {
        "cells": when(is_loadable, declared_cells(schemas)),
        "doc": when(~is_loadable, col("doc")),
    }
    return route(documents, schemas).withColumns(parsed_cols).drop("members")


def record_candidates(routed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the loadable documents as ``(tenant, cls, _id, doc_id, *columns)``, before deduplication."""
    loadable = routed.filter(col("status") == LOADED)
    return loadable.select(
        "tenant", "cls", ascii_lower(col("doc_id")).alias("_id"), "doc_id", *columns
    )


def deduplicate_by_id(candidates: DataFrame) -> DataFrame:
    """Deduplicate documents by record key. If ids collide after lowercasing, keep the minimum ``doc_id``."""
    return first_per_key(candidates, RECORD_KEY, "doc_id").drop("doc_id")


def _class_prefilter(classes: Iterable[str]) -> Column:
    """Build a raw-text predicate that matches every document of ``classes``, regardless of case or JSON escaping."""
    doc = col("doc")
    class_pattern = (
        f'.{{{CLASS_PREFIX_LENGTH}}}(?i:{"|".join(map(re.escape, classes))})"'
    )
    escaped_or_non_ascii = r'[\p{ASCII}&&[^"\\]]*+[^"]'
    has_escaped_letter = doc.contains(r"\u00") & doc.rlike(r"\\u00[467]")
    return (
        doc.rlike(rf'"@class"\s*:\s*"(?:{class_pattern}|{escaped_or_non_ascii})')
        | has_escaped_letter
    )


def build_records(
    documents: DataFrame,
    schemas: Schemas,
    classes: Iterable[str] | None = None,
    columns: Iterable[str] | None = None,
    keep_value: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Build records from ``documents(tenant, doc_id, doc)`` in one pass and one shuffle.

    Pass ``classes``, ``columns`` or a cell predicate ``keep_value`` to prune unneeded data before the shuffle.
    """
    pruned_schemas = prune_schemas(schemas, classes, columns)
    is_selected = is_in("cls", pruned_schemas)
    # A document of an unselected class can still win deduplication, but only if its id contains an uppercase letter.
    has_uppercase_id = col("doc_id") != ascii_lower(col("doc_id"))
    if len(pruned_schemas) <= _SMALL_CLASS_COUNT:
        documents = documents.filter(
            has_uppercase_id | _class_prefilter(pruned_schemas)
        )
    cells = declared_cells(pruned_schemas)
    if keep_value:
        cells = map_filter(cells, lambda _, value: keep_value(value))
    candidates = record_candidates(route(documents, schemas), cells.alias("cells"))
    return deduplicate_by_id(candidates.filter(is_selected | has_uppercase_id)).filter(
        is_selected
    )


def cell(column: str) -> Column:
    """Extract one value from ``cells``, aliased to its column name."""
    return col("cells")[column].alias(column)


def pivot_cells(
    records: DataFrame, columns: Iterable[str], keep: Iterable[str] | None = None
) -> DataFrame:
    """Pivot the named cells into columns, null if missing. Filter ``cells`` to ``keep`` if given, otherwise drop it."""
    base_cols = [name for name in records.columns if name != "cells"]
    retained_cells = (
        []
        if keep is None
        else [
            map_filter("cells", lambda name, _: name.isin(sorted(keep))).alias("cells")
        ]
    )
    return records.select(
        *base_cols,
        *(cell(name) for name in dict.fromkeys(columns) if name not in base_cols),
        *retained_cells,
    )


def unpivot_cells(records: DataFrame, key_col: str = "column_name") -> DataFrame:
    """Explode ``cells`` into one row per entry, with the column name in ``key_col`` and the text in ``value``."""
    base_cols = [column for column in records.columns if column != "cells"]
    return records.select(*base_cols, explode("cells").alias(key_col, "value"))
