"""Vectorized term extraction over the UTF-8 bytes of a batch of texts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from embank.llm.buffers import as_binaries, flatten_bytes, lengths_to_offsets


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """A flag for each of the 256 bytes. ASCII members stand for their characters in any UTF-8 text."""
    return np.isin(np.arange(256), list(byte_values))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with under ``block_size`` bytes of ``text`` before the last row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        block_starts = np.unique(byte_offsets // block_size, return_index=True)[1]
        for start, stop in zip(block_starts, [*block_starts[1:], len(batch)]):
            yield batch[start:stop]
        pa.default_memory_pool().release_unused()


class TermIndex:
    """Dictionary-encoded terms of non-null texts, ASCII-lowercased and split on the ``separators`` byte mask.

    ``vocabulary`` lists the distinct terms. For each term occurrence in order, ``numbers`` holds its vocabulary index
    and ``rows`` holds the index of its source text.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray):
        self._data, text_starts = flatten_bytes(pc.ascii_lower(texts))
        is_term_byte = ~separators[self._data]
        is_boundary = np.append(True, ~is_term_byte)
        is_boundary[text_starts] = True
        is_start = is_boundary[:-1] & is_term_byte
        term_offsets = np.flatnonzero(np.append(is_start[is_term_byte], True))
        encoded = as_binaries(
            self._data[is_term_byte], term_offsets
        ).dictionary_encode()
        self._starts = np.flatnonzero(is_start)
        self.vocabulary = encoded.dictionary.view(pa.string())
        self.numbers = encoded.indices.to_numpy()
        self.rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self._starts, text_starts))
        )

    def marks_before(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes matching ``byte_mask`` before each term occurrence, cumulatively across all texts."""
        return np.searchsorted(np.flatnonzero(byte_mask[self._data]), self._starts)
