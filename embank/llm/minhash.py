"""Word n-gram hashing, MinHash LSH banding, and exact intersection sizes for small batches of n-gram sets."""

import dataclasses
import math
from collections.abc import Sequence

import numpy as np
import xxhash

MAX_HASHES = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_SIZE = 2048


def ngram_hashes(text: bytes, n: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram. A text with fewer than ``n`` words is treated as a single n-gram."""
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    hashes = word_hashes
    for length in range(1, min(n, len(word_hashes))):
        prefix_hashes = hashes[:-1]
        hashes = (prefix_hashes ^ prefix_hashes >> 29) * _HASH_MULTIPLIER + word_hashes[
            length:
        ]
    return hashes


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Return the distinct :func:`ngram_hashes` in ascending order."""
    return np.unique_counts(ngram_hashes(text, n)).values


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Return the Jaccard similarity of two sets. At least one must be non-empty."""
    intersection_size = len(np.intersect1d(a, b, assume_unique=True))
    return intersection_size / (len(a) + len(b) - intersection_size)


@dataclasses.dataclass(frozen=True)
class Banding:
    """LSH banding: ``bands`` groups of ``rows`` MinHash values, each the minimum of ``multiplier * hash + increment``."""

    bands: int
    rows: int
    multipliers: np.ndarray
    increments: np.ndarray

    @classmethod
    def for_recall(
        cls,
        threshold: float,
        recall: float,
        max_hashes: int = MAX_HASHES,
        seed: int = 0,
    ) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that reaches ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )

        def bands_needed(rows: int) -> int:
            return (
                math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
                if threshold < 1
                else 1
            )

        rows = 1
        while (rows + 1) * bands_needed(rows + 1) <= max_hashes:
            rows += 1
        bands = bands_needed(rows)
        multipliers, increments = np.random.default_rng(seed).integers(
            1 << 32, size=(2, bands * rows, 1), dtype="u4"
        )
        return cls(bands, rows, multipliers | 1, increments)

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one bucket hash per band for a non-empty set of n-gram hashes."""
        hashes32 = (ngrams >> 32).astype(np.uint32)
        chunks = (
            hashes32[start : start + _CHUNK_SIZE]
            for start in range(0, len(hashes32), _CHUNK_SIZE)
        )
        signature = np.min(
            [
                (self.multipliers * chunk + self.increments).min(axis=1)
                for chunk in chunks
            ],
            axis=0,
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in signature.reshape(self.rows, self.bands):
            buckets = (buckets ^ buckets >> 29) * _HASH_MULTIPLIER + row
        return buckets.view(np.int64)


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets indexed by ``left`` and those indexed by ``right``.

    This is a product of incidence matrices, computed in column chunks. Members that occur in only one set are skipped,
    so the counts are valid only for pairs of different indices.
    """
    members = np.concatenate(sets)
    order = members.argsort()
    members = members[order]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_first = np.append(True, members[1:] != members[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros((len(left), len(right)))
    for start in range(0, columns.max(initial=-1) + 1, _CHUNK_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _CHUNK_SIZE]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts
