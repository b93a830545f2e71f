"""BPE tokenization using a lookup table of the corpus's distinct words, each encoded exactly once.

Word frequencies are heavily skewed, and a shuffle join would send all occurrences of a word to a single task. The most
common words are therefore broadcast and joined map-side. Only the rare words, which cannot be hot keys, go through a
shuffle join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    desc,
    explode,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from embank.llm.buffers import (
    as_binaries,
    as_lists,
    concatenate_lists,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    encode_varints,
    iter_row_slices,
    decode_varints,
)
from embank.llm.frames import (
    broadcast_table,
    document_key,
    join_lookup,
    temp_column_name,
    sanitize_text,
    with_result_columns,
)
from embank.llm.tokenizing import (
    encode_words,
    build_token_bytes_table,
    split_batch,
    split_words,
)
from embank.session import apply_tuning_defaults
from embank.sources.scratch import stage

MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Cap the entry size so that a few very long words cannot exhaust the broadcast budget.
_MAX_ENTRY_BYTES = 16 * 1024


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(word, count, ids)`` for each distinct word in the corpus."""
    encoder_bc = apply_tuning_defaults(docs.sparkSession).sparkContext.broadcast(
        (tokenizer, build_token_bytes_table(tokenizer))
    )

    @arrow_udf("array<int>")
    def encode_batch(words: pa.Array) -> pa.Array:
        return encode_words(words, *encoder_bc.value)

    words = docs.select(explode(split_words(sanitize_text())).alias("word"))
    return words.groupBy("word").count().withColumn("ids", encode_batch("word"))


def _build_common_word_filter(word_table: DataFrame, max_bytes: int) -> Column:
    """Build a predicate selecting the most frequent words that fit in ``max_bytes`` with their ids and offsets."""
    entry_bytes = octet_length("word") + 4 * size("ids") + 8
    # The histogram is small: a corpus of n words has fewer than sqrt(2n) distinct counts.
    histogram = (
        word_table.filter(entry_bytes <= _MAX_ENTRY_BYTES)
        .groupBy("count")
        .agg(F.sum(entry_bytes).alias("bytes"))
    )
    cumulative = histogram.withColumn(
        "filled", F.sum("bytes").over(Window.orderBy(desc("count")))
    )
    count_threshold = (
        cumulative.filter(col("filled") > max_bytes).agg(F.max("count")).first()[0] or 0
    )
    return (entry_bytes <= _MAX_ENTRY_BYTES) & (col("count") > count_threshold)


def _iter_ranked_words(
    texts: pa.Array, common_words: pa.ChunkedArray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(words, ranks, word_offsets)`` per batch slice. Ranks are 1-based in ``common_words``, or 0 if absent.

    The batch is sliced because splitting needs many times the memory of its input. Common words are hashed only once.
    """
    slices = [split_batch(text_slice) for (text_slice,) in iter_row_slices(texts)]
    indices = pc.index_in(
        pa.chunked_array([words for words, _ in slices], pa.string()), common_words
    )
    start = 0
    pa.default_memory_pool().release_unused()
    for words, word_offsets in slices:
        yield words, indices.slice(start, len(words)).fill_null(
            -1
        ).to_numpy() + 1, word_offsets
        start += len(words)


def _rare_word_ids(
    docs: DataFrame, rare_table: DataFrame, common_bc: Broadcast
) -> DataFrame:
    """Return ``(key, ids)`` for each document with rare words, listing those words' token ids by position."""

    @arrow_udf("array<string>")
    def extract_rare_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for words, ranks, word_offsets in _iter_ranked_words(
                texts, common_bc.value["word"]
            ):
                yield as_lists(
                    words.filter(ranks == 0),
                    lengths_to_offsets(ranks == 0)[word_offsets],
                )

    doc_words = docs.select(
        document_key().alias("key"), extract_rare_words(sanitize_text()).alias("words")
    )
    occurrences = doc_words.select(
        "key.*", posexplode_outer("words").alias("position", "word")
    )
    key_cols = occurrences.columns[:-2]
    # Duplicate rows produce the same positions, so deduplicate them into one shared result.
    sorted_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    ids_by_doc = (
        occurrences.join(rare_table, "word")
        .groupBy(*key_cols)
        .agg(sorted_ids.alias("ids"))
    )
    return ids_by_doc.select(struct(*key_cols).alias("key"), "ids")


def _assemble_token_ids(
    common_ids: pa.Array, packed_ranks: pa.Array, rare_ids: pa.Array
) -> pa.Array:
    """Build each document's token ids, looking up common words by rank and taking the next rare word for rank 0."""
    ranks, word_offsets = decode_varints(packed_ranks)
    rare_ids = rare_ids.flatten().cast(common_ids.type)
    indices = ranks.astype(np.int32) - 1
    indices[ranks == 0] = len(common_ids) + np.arange(len(rare_ids))
    return concatenate_lists(
        pa.concat_arrays([common_ids, rare_ids]).take(indices), word_offsets
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``ids`` to ``docs(doc_id, text, ...)``, exactly matching the tokenizer's output for the full text.

    Returns one row per input row, even for a null or duplicate ``doc_id``. Null or empty text produces no tokens. An
    existing ``ids`` column is replaced, and empty input stays empty. The result does not depend on
    ``max_broadcast_bytes``.
    """
    word_table = stage(build_word_table(docs, tokenizer))
    is_common = _build_common_word_filter(word_table, max_broadcast_bytes)
    common_bc = broadcast_table(word_table.filter(is_common), desc("count"))
    rare_lookup = stage(_rare_word_ids(docs, word_table.filter(~is_common), common_bc))

    @arrow_udf("binary")
    def rank_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode each word's rank (0 if rare) as a varint, which is far cheaper to shuffle than the text or its ids."""
        for texts in batches:
            yield from (
                encode_varints(*ranked)
                for _, *ranked in _iter_ranked_words(texts, common_bc.value["word"])
            )

    @arrow_udf("array<int>")
    def assemble(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        common_ids = common_bc.value["ids"].combine_chunks()
        for batch in batches:
            yield from (
                _assemble_token_ids(common_ids, *row_slice)
                for row_slice in iter_row_slices(*batch)
            )

    key_col = temp_column_name()
    ranks_col = temp_column_name()
    rare_ids_col = temp_column_name()
    ranked = docs.withColumns(
        {key_col: document_key(), ranks_col: rank_words(sanitize_text())}
    )
    # Use a sort-merge join: the rare ids grow with the corpus, and a broadcast would put both Python UDFs in one task.
    joined = join_lookup(ranked, col(key_col), rare_lookup.hint("merge"), rare_ids_col)
    return joined.withColumn("ids", assemble(ranks_col, rare_ids_col)).drop(
        key_col, ranks_col, rare_ids_col
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, including special tokens.

    Ids are looked up in a broadcast, vocabulary-sized table of token bytes. The lookup runs on each batch's flattened
    ids, which preserves their order and avoids a shuffle to regroup them. Null lists are treated as empty, null and
    unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. An existing ``decoded`` column is replaced.
    """
    token_bytes = build_token_bytes_table(tokenizer)
    unknown_id = len(token_bytes)
    lookup_bc = apply_tuning_defaults(df.sparkSession).sparkContext.broadcast(
        pa.concat_arrays([token_bytes, pa.array([b""])])
    )

    def decode_slice(documents: pa.Array) -> pa.Array:
        ids = documents.flatten().fill_null(unknown_id).to_numpy()
        data, offsets = flatten_bytes(
            lookup_bc.value.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        doc_bytes = as_binaries(data, offsets[list_offsets(documents)])
        texts = pa.array(
            [text.decode(errors="replace") for text in doc_bytes.to_pylist()],
            pa.string(),
        )
        return pa.StructArray.from_arrays([documents, texts], ["ids", "decoded"])

    # Returning the ids lets Spark run this in the same Python worker as an upstream UDF that produced them.
    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                decode_slice(*row_slice) for row_slice in iter_row_slices(batch)
            )

    return with_result_columns(df, decode_batches("ids"))
