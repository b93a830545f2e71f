"""Exact BM25 top-k search over an index of hashed max-sketches.

The index is partitioned by document, so it is built and searched without shuffling the texts, and frequent terms cause
no skew. Queries are broadcast in batches of bounded size, and each task emits only its top ``k`` documents per query.
"""

import dataclasses
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    inline_outer,
    lit,
    log,
    octet_length,
    regexp_extract_all,
    row_number,
    zeroifnull,
)

from embank.functions.text import ascii_lower
from embank.llm.frames import broadcast_with_code, sanitize_text
from embank.llm.max_sketch import (
    BLOCK_SCHEMA,
    Block,
    Bm25,
    TopKCollector,
    QueryBatch,
    build_sketch_block,
)
from embank.llm.terms import TermIndex, build_byte_mask, iter_text_blocks
from embank.operators.ordering import sort_and_slice, with_running_aggregate
from embank.session import apply_tuning_defaults
from embank.sources.scratch import collect_distinct_keys, create_metadata_df, stage

BLOCK_BYTES = 2 * 1024 * 1024
QUERY_BATCH_BYTES = 1024 * 1024

# Terms are separated by the ASCII characters other than letters and digits.
_SEPARATORS = [byte for byte in range(128) if not chr(byte).isalnum()]
_TERM_PATTERN = "[^" + "".join(f"\\x{byte:02x}" for byte in _SEPARATORS) + "]+"
_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"


@dataclasses.dataclass(frozen=True)
class SketchIndex:
    """A corpus index: the sketch ``blocks``, which can be saved as a regular table, and their ``scoring`` parameters."""

    blocks: DataFrame
    scoring: Bm25


def build_sketch_index(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, **bm25: int
) -> SketchIndex:
    """Build a full-text index of ``docs(doc_id, text)``. ``bm25`` may set ``k1_tenths`` and ``b_percent``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Texts without terms, such
    as null or empty ones, are skipped. Duplicate rows and rows with a null id are indexed as separate documents, and
    other columns are ignored. Results do not depend on ``block_bytes``.
    """
    apply_tuning_defaults(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    separators = build_byte_mask(_SEPARATORS)

    def count_docs_and_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            row_indices = TermIndex(block["text"], separators).rows
            yield pa.record_batch(
                {
                    "n_docs": [np.count_nonzero(np.bincount(row_indices))],
                    "n_terms": [len(row_indices)],
                }
            )

    block_stats = texts.select("text").mapInArrow(
        count_docs_and_terms, "n_docs bigint, n_terms bigint"
    )
    scoring = Bm25(
        *block_stats.agg(
            *(zeroifnull(F.sum(name)) for name in block_stats.columns)
        ).first(),
        **bm25,
    )

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            terms = TermIndex(block["text"], separators)
            if len(terms.numbers):
                yield build_sketch_block(block["doc_id"], terms, scoring)

    return SketchIndex(stage(texts.mapInArrow(build_blocks, BLOCK_SCHEMA)), scoring)


def _batch_queries(items: DataFrame, batch_bytes: int) -> DataFrame:
    """Return ``(query, batch, item_id, text)``. Excluding its last query, a batch has under ``batch_bytes`` of text."""
    distinct_items = items.select("item_id", sanitize_text().alias("text")).distinct()
    with_offsets = with_running_aggregate(
        sort_and_slice(distinct_items, [], distinct_items.columns),
        [],
        "before",
        "sum",
        octet_length("text"),
    )
    batch = floor(zeroifnull("before") / batch_bytes).alias("batch")
    return stage(
        with_offsets.select(col("_row").alias("query"), batch, "item_id", "text")
    )


def _weight_query_terms(index: SketchIndex, queries: DataFrame) -> DataFrame:
    """Return ``(batch, query, term, weight)``, weighting each indexed term by its IDF times its count in the query."""
    term = explode(
        regexp_extract_all(ascii_lower(col("text")), lit(_TERM_PATTERN), 0)
    ).alias("term")
    query_terms = stage(
        queries.select("batch", "query", term).groupBy("batch", "query", "term").count()
    )
    index_terms = index.blocks.select(
        inline_outer(arrays_zip("terms", "n_docs")).alias("term", "n_docs")
    )
    doc_frequencies = (
        index_terms.join(query_terms, "term", "left_semi")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("df"))
    )
    idf = floor(1000 * log(lit(2 * index.scoring.n_docs + 2) / (2 * col("df") + 1)))
    weighted = query_terms.join(doc_frequencies, "term").withColumn(
        "weight", col("count") * idf
    )
    return stage(
        weighted.filter("weight > 0").select("batch", "query", "term", "weight")
    )


def _top_k_per_partition(index: SketchIndex, terms: DataFrame, k: int) -> DataFrame:
    """Return each partition's top ``k`` documents for every query in one batch."""
    broadcast_queries = broadcast_with_code(
        terms.sparkSession, QueryBatch(terms.toArrow())
    )
    scoring = index.scoring

    def search_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collector = TopKCollector(broadcast_queries.value, k)
        for batch in batches:
            for i in range(len(batch)):
                collector.search(
                    Block(batch[i : i + 1], broadcast_queries.value, scoring)
                )
        yield collector.rows()

    return index.blocks.drop("n_docs").mapInArrow(search_blocks, _HITS_SCHEMA)


def search(
    index: SketchIndex,
    items: DataFrame,
    k: int = 10,
    batch_bytes: int = QUERY_BATCH_BYTES,
) -> DataFrame:
    """Return the top ``k`` positive-scoring documents for ``items(item_id, text)`` as ``(item_id, rank, doc_id, score)``.

    The result matches a brute-force search, regardless of ``batch_bytes``. Every occurrence of a term in an item
    counts. Ties are broken by ascending ``doc_id``, nulls last. Items are deduplicated, but different texts with the
    same id are ranked separately. An item with no indexed terms, such as a null or empty one, returns no rows, as does
    an empty table. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("A search must return at least one document")
    queries = _batch_queries(items, batch_bytes)
    terms = _weight_query_terms(index, queries)
    batch_hits = (
        _top_k_per_partition(index, terms.filter(col("batch") == batch), k)
        for (batch,) in collect_distinct_keys(terms, "batch")
    )
    hits = reduce(
        DataFrame.union,
        batch_hits,
        create_metadata_df(items.sparkSession, [], _HITS_SCHEMA),
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    top_hits = hits.withColumn("rank", rank).filter(col("rank") <= k)
    return top_hits.join(queries, "query").select("item_id", "rank", "doc_id", "score")
