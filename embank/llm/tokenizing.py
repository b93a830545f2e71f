"""Byte-level BPE tokenization, and word splitting that preserves token ids.

A byte-level BPE tokenizer pre-tokenizes text with a fixed pattern and merges bytes only within each pre-token. No
pre-token spans from a visible character into whitespace, or from a letter into a period or comma. The *words* between
those boundaries can therefore be encoded independently. Finer splitting is left to the tokenizer, so its own Unicode
tables always apply.
"""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, split
from tokenizers import Tokenizer, pre_tokenizers

from embank.llm.buffers import (
    as_binaries,
    as_lists,
    concatenate_lists,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    iter_row_slices,
)
from embank.llm.frames import sanitize_text
from embank.session import apply_tuning_defaults

MAX_CACHED_BYTES = 32 * 1024 * 1024

# Whitespace-free character ranges that can be identified by their leading UTF-8 byte.
_VISIBLE = r"!-~\xc0-\u0fff\u4000-\ud7ff"
_WORD_BOUNDARY = rf"(?=[ \n.,])(?:(?<=[A-Za-z])|(?=[ \n])(?<=[{_VISIBLE}]))"
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_WORDS_PER_CALL = 512


def load_tokenizer(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> Tokenizer:
    """Load a tokenizer from ``directory`` or ``$TOKENIZER_DIR``; raise if it cannot encode words independently."""
    tokenizer = Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    splitter = tokenizer.pre_tokenizer
    is_plain = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    spans_words = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or re.search(_WORD_BOUNDARY, token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not is_plain or spans_words or tokenizer.normalizer is not None:
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
    return tokenizer


def build_token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup array of each token's raw bytes, indexed by token id."""
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    token_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in vocab.items()
    }
    token_bytes |= {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array(
        [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 1)],
        pa.binary(),
    )


def split_words(text: Column) -> Column:
    """Split text into words that can be encoded independently and concatenate back to the original text."""
    return split(text, _WORD_BOUNDARY)


def split_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split an Arrow batch like :func:`split_words`, returning all words (zero-copy) and each text's word offset."""
    data, offsets = flatten_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    after_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    after_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_visible[2:] |= (data[:-3] == 0xE0) | (
        (data[:-3] >= 0xE4) & (data[:-3] <= 0xED)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= after_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_binaries(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def encode_words(
    words: pa.Array, tokenizer: Tokenizer, token_bytes: pa.Array
) -> pa.Array:
    """Return each word's token ids. Words are encoded in batches, and the ids are mapped back by byte offset."""
    texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    ids = []
    for start in range(0, len(texts), _WORDS_PER_CALL):
        batch = [texts[start : start + _WORDS_PER_CALL]]
        ids += tokenizer.encode_batch_fast(
            batch, is_pretokenized=True, add_special_tokens=False
        )[0].ids
    ids = np.array(ids, np.int32)
    token_offsets = lengths_to_offsets(pc.binary_length(token_bytes).to_numpy()[ids])
    word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
    if token_offsets[-1] != word_offsets[-1]:
        raise ValueError("The tokenizer's vocabulary does not cover every byte")
    return as_lists(ids, np.searchsorted(token_offsets, word_offsets))


def truncate_cache_entries(
    words: pa.Array, ids: pa.Array, max_bytes: int
) -> list[pa.Array]:
    """Copy the leading words and ids that fit in ``max_bytes``. Slices would keep the full buffers in memory."""
    sizes = pc.binary_length(words).to_numpy() + 4 * np.diff(list_offsets(ids)) + 8
    n_entries = np.searchsorted(np.cumsum(sizes), max_bytes, side="right")
    return [pa.concat_arrays([column[:n_entries]]) for column in (words, ids)]


def tokenize(
    docs: DataFrame, tokenizer: Tokenizer, max_cached_bytes: int = MAX_CACHED_BYTES
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, without a shuffle. Null or empty text produces no tokens.

    Returns one row per input row, so empty input stays empty. An existing ``ids`` column is replaced. Each Python
    worker caches the first words it sees and their ids, up to ``max_cached_bytes``, and encodes those only once.
    """
    # Each worker reuses its own copy of a broadcast variable, so cache entries persist across tasks.
    empty_cache = [pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))]
    state_bc = apply_tuning_defaults(docs.sparkSession).sparkContext.broadcast(
        (tokenizer, build_token_bytes_table(tokenizer), empty_cache)
    )

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        *encoder_args, cache = state_bc.value
        for texts in batches:
            cached_words, cached_ids = cache
            words, word_offsets = split_batch(texts)
            # Dictionary indices are assigned in order of first appearance, so cached words keep theirs.
            dict_array = pa.concat_arrays([cached_words, words]).dictionary_encode()
            ids = pa.concat_arrays(
                [
                    cached_ids,
                    encode_words(
                        dict_array.dictionary[len(cached_words) :], *encoder_args
                    ),
                ]
            )
            cache[:] = truncate_cache_entries(
                dict_array.dictionary, ids, max_cached_bytes
            )
            for (documents,) in iter_row_slices(
                as_lists(dict_array.indices[len(cached_words) :], word_offsets)
            ):
                yield concatenate_lists(
                    ids.take(documents.flatten()), list_offsets(documents)
                )

    return docs.withColumn("ids", encode_texts(sanitize_text()))
