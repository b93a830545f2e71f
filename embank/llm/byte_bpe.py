"""Byte-level BPE loaded from a rank file and applied to Arrow batches with the ``tokenizers`` library.

The library merges characters, so each of the 256 bytes is mapped to a printable character. Decoding uses the inverse
mapping. A token is a byte sequence that may contain a partial character, so bytes are decoded to text only after a
row's tokens are concatenated. Neither encoding nor decoding shuffles, and only the vocabulary is broadcast.
"""

import base64
import dataclasses
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from embank.llm.buffers import (
    as_binaries,
    as_lists,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    iter_row_slices,
)
from embank.llm.frames import broadcast_with_code, sanitize_text, with_result_columns
from embank.llm.tokenizing import PRINTABLE_BYTES, split_batch
from embank.session import apply_tuning_defaults

_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
_BYTE_TO_CHARACTER = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}
_WORDS_PER_CALL = 512


@dataclasses.dataclass(frozen=True)
class ByteBpe:
    """A tokenizer and its id-to-bytes lookup, ``spellings``, whose last entry is empty and used for unknown ids."""

    tokenizer: Tokenizer
    spellings: pa.Array

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "ByteBpe":
        """Build a tokenizer that always merges the adjacent pair whose concatenated bytes have the lowest rank.

        Ranks are also the token ids. Merges stay within contractions and within runs of letters, digits, other symbols
        or whitespace.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        vocabulary = {
            token.decode("latin-1").translate(_BYTE_TO_CHARACTER): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split in range(1, len(token))
            if token[:split] in vocabulary and token[split:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        tokenizer.decoder = decoders.ByteLevel()
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(ranks.values()) + 2)
        )
        return cls(
            tokenizer,
            pa.array(
                [
                    token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
                    for token in tokens
                ]
            ),
        )

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "ByteBpe":
        """Load a file with one base64 token and its rank per line from ``folder`` or ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as lines:
            entries = filter(None, map(bytes.split, lines))
            return cls.from_ranks(
                {base64.b64decode(token): int(rank) for token, rank in entries}
            )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids for a batch of texts, a few rows at a time.

        The library needs about 100 times its input size in memory, so texts are split at boundaries that no merge
        crosses and each distinct segment is encoded once. Segment boundaries are recovered from token byte lengths.
        """
        segments, row_offsets = split_batch(texts)
        segments = segments.dictionary_encode()
        ids = []
        for start in range(0, len(segments.dictionary), _WORDS_PER_CALL):
            batch = [
                segments.dictionary[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            ]
            ids += self.tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        token_starts = lengths_to_offsets(
            pc.binary_length(self.spellings).to_numpy()[ids]
        )
        ids_by_segment = as_lists(
            ids, np.searchsorted(token_starts, flatten_bytes(segments.dictionary)[1])
        )
        for (rows,) in iter_row_slices(as_lists(segments.indices, row_offsets)):
            gathered_ids = ids_by_segment.take(rows.flatten())
            yield as_lists(
                gathered_ids.flatten(), list_offsets(gathered_ids)[list_offsets(rows)]
            )

    def spell(self, ids: pa.Array) -> "Spelled":
        """Look up the bytes for each list of token ids."""
        unknown_id = len(self.spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self.spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        return Spelled(*flatten_bytes(tokens), list_offsets(ids))


@dataclasses.dataclass(frozen=True)
class Spelled:
    """Concatenated token bytes for a batch, with the byte offset of each token and the token offset of each row."""

    data: np.ndarray
    token_starts: np.ndarray
    row_starts: np.ndarray

    def row_bytes(self) -> pa.Array:
        """Return the bytes of each row."""
        return as_binaries(self.data, self.token_starts[self.row_starts])

    def character_offsets(self) -> pa.Array:
        """Return the range of characters each token overlaps. Each row must be a complete text."""
        char_counts = lengths_to_offsets(self.data & 0xC0 != 0x80)
        row_char_offsets = np.repeat(
            char_counts[self.token_starts[self.row_starts[:-1]]],
            np.diff(self.row_starts),
        )
        bounds = (
            char_counts[self.token_starts[:-1] + 1] - 1,
            char_counts[self.token_starts[1:]],
        )
        fields = [(bound - row_char_offsets).astype(np.int32) for bound in bounds]
        return as_lists(
            pa.StructArray.from_arrays(fields, ["start", "end"]), self.row_starts
        )


def encode(docs: DataFrame, bpe: ByteBpe, with_offsets: bool = False) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column. Special-token strings are treated as ordinary text.

    ``with_offsets`` also adds ``offsets``, each token's ``start`` and exclusive ``end`` in code points. A character
    split across tokens is included in each token's range. Null or empty text yields no tokens, and invalid UTF-8 is
    read as U+FFFD. Returns one row per input row, including duplicates, so empty input gives empty output. Existing
    columns with the same names as the outputs are overwritten.
    """
    broadcast = broadcast_with_code(apply_tuning_defaults(docs.sparkSession), bpe)
    fields = (
        "ids: array<int>"
        + ", offsets: array<struct<start: int, end: int>>" * with_offsets
    )

    @arrow_udf(f"struct<{fields}>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for ids in broadcast.value.encode(texts):
                offsets = (
                    {"offsets": broadcast.value.spell(ids).character_offsets()}
                    if with_offsets
                    else {}
                )
                yield pa.record_batch({"ids": ids, **offsets}).to_struct_array()

    return with_result_columns(docs, encode_batches(sanitize_text()))


def _split_at_utf8_boundaries(data: bytes) -> tuple[bytes, str, bytes]:
    """Split bytes into leading continuation bytes, decoded text and a trailing incomplete UTF-8 sequence."""
    start = 0
    while start < min(3, len(data)) and data[start] & 0xC0 == 0x80:
        start += 1
    # Minimum lead bytes of UTF-8 sequences longer than one, two and three bytes.
    tail_sizes = (
        size
        for size, lead in ((1, 0xC0), (2, 0xE0), (3, 0xF0))
        if _is_incomplete_utf8(data[-size:], size, lead)
    )
    end = len(data) - next(tail_sizes, 0)
    return data[:start], data[start:end].decode(errors="replace"), data[end:]


def _is_incomplete_utf8(tail: bytes, size: int, min_lead_byte: int) -> bool:
    return (
        len(tail) == size
        and tail[0] >= min_lead_byte
        and all(byte & 0xC0 == 0x80 for byte in tail[1:])
    )


def decode(df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``ids`` to the exact ``decoded_bytes``, and split those into ``head``, ``decoded`` and ``tail``.

    A window of a longer text may start or end mid-character. The partial bytes go in the binary ``head`` and ``tail``,
    so concatenating one window's tail with the next one's head restores the character. ``decoded`` is the text between
    them, with other invalid bytes replaced by U+FFFD. ``packed_ids`` holds the ids as little-endian 32-bit integers.

    A null list is treated as empty, and null or unknown ids produce no bytes; a null id is packed as -1. Returns one
    row per input row, so empty input gives empty output. Existing columns with the same names as the outputs are
    overwritten.
    """
    broadcast = broadcast_with_code(
        apply_tuning_defaults(df.sparkSession), dataclasses.replace(bpe, tokenizer=None)
    )
    parts_type = pa.struct(
        {"head": pa.binary(), "decoded": pa.string(), "tail": pa.binary()}
    )

    # Returning the ids lets Spark run this in the same Python worker as the upstream UDF that produced them.
    @arrow_udf(
        "ids array<int>, packed_ids binary, decoded_bytes binary, head binary, decoded string, tail binary"
    )
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for (ids,) in iter_row_slices(batch):
                data = broadcast.value.spell(ids).row_bytes()
                packed = as_binaries(
                    ids.flatten().fill_null(-1).to_numpy().astype("<i4"),
                    4 * list_offsets(ids),
                )
                parts = pa.array(
                    map(_split_at_utf8_boundaries, data.to_pylist()), parts_type
                ).flatten()
                fields = {
                    "ids": ids,
                    "packed_ids": packed,
                    "decoded_bytes": data,
                    **dict(zip(parts_type.names, parts)),
                }
                yield pa.record_batch(fields).to_struct_array()

    return with_result_columns(df, decode_batches("ids"))
