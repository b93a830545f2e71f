"""Exact top-k search over blocks of documents, using one hashed max-sketch per document (after Bruch et al., 2023).

Each term of a document hashes to a few cells of the document's sketch, and each cell stores the maximum *impact* hashed
to it. The minimum over a term's cells is thus an upper bound on its impact, and usually zero if the term is absent.
"""

import dataclasses

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from embank.llm.buffers import (
    as_lists,
    lengths_to_offsets,
    encode_varints,
    decode_varints,
)
from embank.llm.terms import TermIndex

BLOCK_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, sizes array<bigint>, terms array<string>, n_docs array<bigint>, "
    "entries binary, frequencies binary, sketches binary"
)

_CELLS_PER_TERM = 8
_FULL_IMPACT = 1_000_000
# Impacts are quantized with this step size, rounding up, to fit in one-byte cells.
_IMPACT_STEP = -(-_FULL_IMPACT // 255)
_LOOKUP_BATCH_SIZE = 500_000
_INT64_MAX = np.iinfo(np.int64).max


@dataclasses.dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 for ``n_docs`` documents with ``n_terms`` terms in total. By default k1 = 0.8 and b = 0.75."""

    n_docs: int
    n_terms: int
    k1_tenths: int = 8
    b_percent: int = 75

    def impacts(self, frequencies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute term impacts, in millionths, from term frequencies and document lengths."""
        norms = (
            100
            - self.b_percent
            + self.b_percent * lengths * self.n_docs // self.n_terms
        )
        return (
            1000
            * _FULL_IMPACT
            * frequencies
            // (1000 * frequencies + self.k1_tenths * norms)
        )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    """Return two 32-bit hashes per term, as an array of shape ``(2, len(terms))``."""
    term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64, len(terms)
    )
    return np.array([hashes >> 32, hashes & 0xFFFFFFFF], np.int64)


def _cell_indices(
    hashes: np.ndarray, sizes: np.ndarray, docs: np.ndarray
) -> np.ndarray:
    """Map hashes to cells of the concatenated sketches, each sized by its document's distinct term count."""
    widths = _CELLS_PER_TERM * sizes
    return lengths_to_offsets(widths)[docs] + (hashes * widths[docs] >> 32)


def build_sketch_block(
    doc_ids: pa.Array, terms: TermIndex, scoring: Bm25
) -> pa.RecordBatch:
    """Build one :data:`BLOCK_SCHEMA` row of sketches and exact term frequencies, skipping documents without terms."""
    lengths = np.bincount(terms.rows, minlength=len(doc_ids))
    doc_ids = doc_ids.filter(lengths > 0)
    lengths = lengths[lengths > 0]
    keys = (
        np.repeat(np.arange(len(lengths)), lengths) * len(terms.vocabulary)
        + terms.numbers
    )
    keys, frequencies = np.unique_counts(keys)
    docs, term_ids = np.divmod(keys, len(terms.vocabulary))
    sizes = np.bincount(docs)
    quantized_impacts = (
        -(-scoring.impacts(frequencies, lengths[docs]) // _IMPACT_STEP)
    ).astype(np.uint8)
    sketches = np.zeros(_CELLS_PER_TERM * len(keys), np.uint8)
    for hashes in _hash_terms(terms.vocabulary):
        np.maximum.at(
            sketches, _cell_indices(hashes[term_ids], sizes, docs), quantized_impacts
        )
    list_columns = dict(
        doc_ids=doc_ids,
        lengths=lengths,
        sizes=sizes,
        terms=terms.vocabulary,
        n_docs=np.bincount(term_ids),
    )
    varint_columns = dict(entries=term_ids, frequencies=frequencies)
    return pa.record_batch(
        {
            name: as_lists(values, [0, len(values)])
            for name, values in list_columns.items()
        }
        | {
            name: encode_varints(values, np.array([0, len(values)]))
            for name, values in varint_columns.items()
        }
        | {"sketches": [sketches.tobytes()]}
    )


class QueryBatch:
    """``(query, term, weight)`` rows, dictionary-encoded so that a term shared by several queries is looked up once."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("query")
        self.queries, self.sizes = np.unique_counts(rows["query"].to_numpy())
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        encoded_terms = rows["term"].combine_chunks().dictionary_encode()
        self.terms = encoded_terms.dictionary
        self.entries = encoded_terms.indices.to_numpy()
        self.weights = rows["weight"].to_numpy()
        self.hashes = _hash_terms(self.terms)


class Block:
    """An index block, decoded for scoring against one batch of queries."""

    def __init__(self, row: pa.RecordBatch, batch: QueryBatch, scoring: Bm25):
        self._batch, self._scoring = batch, scoring
        self.doc_ids = row["doc_ids"].flatten()
        self._lengths, self._sizes = (
            row[name].flatten().to_numpy() for name in ("lengths", "sizes")
        )
        self._sketches = np.frombuffer(row["sketches"][0].as_buffer(), np.uint8)
        self._frequencies = decode_varints(row["frequencies"])[0].astype(np.int64)
        vocabulary = row["terms"].flatten()
        # Out-of-vocabulary terms get a sentinel id that matches no document in the block.
        self._numbers = (
            pc.index_in(batch.terms, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()[batch.entries]
        )
        self._stride = len(vocabulary) + 1
        self._keys = np.repeat(np.arange(len(self._sizes)), self._sizes) * self._stride
        self._keys += decode_varints(row["entries"])[0]

    def upper_bounds(self, docs: np.ndarray) -> np.ndarray:
        """Return a query-by-document matrix of score upper bounds, reading only the sketches."""
        batch, bounds = self._batch, []
        for chunk in np.array_split(
            docs,
            min(len(docs), -(-len(docs) * len(batch.entries) // _LOOKUP_BATCH_SIZE)),
        ):
            quantized_impacts = np.minimum(
                *(
                    self._sketches[_cell_indices(hashes, self._sizes, chunk[:, None])]
                    for hashes in batch.hashes
                )
            )
            bounds.append(
                np.add.reduceat(
                    quantized_impacts.take(batch.entries, 1) * batch.weights,
                    batch.starts,
                    1,
                )
            )
        return np.concatenate(bounds).T * _IMPACT_STEP

    def scores(self, queries: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Compute the exact score of each (query, document) pair."""
        sizes = self._batch.sizes[queries]
        offsets = lengths_to_offsets(sizes)
        entry_indices = np.arange(offsets[-1]) + np.repeat(
            self._batch.starts[queries] - offsets[:-1], sizes
        )
        docs = np.repeat(docs, sizes)
        lookup_keys = docs * self._stride + self._numbers[entry_indices]
        positions = np.searchsorted(self._keys[:-1], lookup_keys)
        matches = np.flatnonzero(self._keys[positions] == lookup_keys)
        impacts = np.zeros(len(lookup_keys), np.int64)
        impacts[matches] = self._scoring.impacts(
            self._frequencies[positions[matches]], self._lengths[docs[matches]]
        )
        return np.add.reduceat(
            impacts * self._batch.weights[entry_indices], offsets[:-1]
        )


class TopKCollector:
    """The running top ``k`` documents for each query in a batch. ``n_rescored`` counts the exact scores computed."""

    def __init__(self, batch: QueryBatch, k: int):
        self._batch, self._k = batch, k
        self._held = np.empty((4, 0), np.int64)
        self._thresholds = np.ones(len(batch.queries), np.int64)
        self.n_rescored = 0

    def search(self, block: Block) -> None:
        """Rescore a block's documents by descending upper bound, until it drops below the query's k-th best score."""
        n_docs = len(block.doc_ids)
        n_chunks = min(n_docs, -(-n_docs * len(self._thresholds) // _LOOKUP_BATCH_SIZE))
        max_step = max(1, _LOOKUP_BATCH_SIZE // len(self._batch.entries))
        for docs in np.array_split(np.arange(n_docs), n_chunks):
            bounds = block.upper_bounds(docs)
            order = np.argsort(-bounds, axis=1)
            bounds = np.take_along_axis(bounds, order, 1)
            start = 0
            while True:
                step = min(max(self._k, start), max_step)
                queries, offsets = np.nonzero(
                    bounds[:, start : start + step] >= self._thresholds[:, None]
                )
                if not len(queries):
                    break
                candidates = docs[order[queries, start + offsets]]
                self._admit(
                    queries,
                    block.scores(queries, candidates),
                    block.doc_ids.take(candidates),
                )
                start += step

    def _admit(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: pa.Array
    ) -> None:
        self.n_rescored += len(scores)
        is_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        candidates = np.array(
            [queries, -scores, is_null_id, doc_ids.fill_null(_INT64_MAX).to_numpy()]
        )
        merged = np.concatenate(
            [self._held, candidates[:, scores >= self._thresholds[queries]]], axis=1
        )
        merged = merged[:, np.lexsort(merged[::-1])]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0]) + 1
        self._held = merged[:, ranks <= self._k]
        self._thresholds[merged[0, ranks == self._k]] = -merged[1, ranks == self._k]

    def rows(self) -> pa.RecordBatch:
        """Return the collected hits as ``(query, doc_id, score)``."""
        queries, negated_scores, is_null_id, doc_ids = self._held
        doc_ids = pa.array(doc_ids, mask=is_null_id > 0)
        return pa.record_batch(
            {
                "query": self._batch.queries[queries],
                "doc_id": doc_ids,
                "score": -negated_scores,
            }
        )
