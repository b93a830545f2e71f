"""Tests for BM25 search over a max-sketch index, using exhaustive scoring as the reference."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from embank.llm import queries
from embank.llm.lexical_search import build_sketch_index, search
from embank.llm.max_sketch import (
    Block,
    Bm25,
    TopKCollector,
    QueryBatch,
    build_sketch_block,
)
from embank.llm.terms import TermIndex, build_byte_mask
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def brute_force(rows, items, k=10):
    docs = [
        (doc_id, Counter(terms), len(terms))
        for doc_id, text in rows
        if (terms := extract_terms(text))
    ]
    total_terms = sum(doc_length for *_, doc_length in docs)
    doc_freqs = Counter(term for _, tf, _ in docs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def score(query_terms, tf, doc_length):
        length_norm = 25 + 75 * doc_length * len(docs) // total_terms
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term in query_terms
            if term in tf
        )

    ranked = []
    for item_id, text in set(items):
        query_terms = extract_terms(text)
        scored = sorted(
            (-score(query_terms, tf, doc_length), doc_id is None, doc_id)
            for doc_id, tf, doc_length in docs
        )
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        ]
    return ranked


def test_ties_and_duplicates_across_blocks_and_batches(spark):
    rng = random.Random(0)
    texts = [generate_text(i, rng.randint(1, 60)) for i in range(400)] + [
        "ka lo mi"
    ] * 200
    rows = list(zip(rng.sample(range(-300, 300), 600), texts))
    items = [(i, generate_text(f"item {i}", rng.randint(1, 12))) for i in range(20)] + [
        (20, "KA-lo_mi ka")
    ]
    index = build_sketch_index(documents(spark, rows).coalesce(2), block_bytes=500)
    assert_rows(
        search(index, documents(spark, items, ITEM_SCHEMA), 3, batch_bytes=300),
        brute_force(rows, items, 3),
    )


def test_upper_bounds_hold_and_prune_most_candidates():
    texts = [generate_text(i, 100) for i in range(2000)]
    terms = TermIndex(pa.array(texts), build_byte_mask(b" "))
    bm25 = Bm25(len(texts), len(terms.numbers))
    query_terms = [
        (i, term, len(term) ** 2)
        for i in range(30)
        for term in set(generate_text(f"item {i}", 20).split())
    ]
    batch = QueryBatch(
        pa.table(list(map(list, zip(*query_terms))), ["query", "term", "weight"])
    )
    block = Block(
        build_sketch_block(pa.array(range(len(texts))), terms, bm25), batch, bm25
    )

    query_indices, doc_indices = np.indices((30, len(texts))).reshape(2, -1)
    assert (
        block.upper_bounds(np.arange(len(texts))).ravel()
        >= block.scores(query_indices, doc_indices)
    ).all()
    collector = TopKCollector(batch, 10)
    collector.search(block)
    assert collector.n_rescored < 0.2 * len(doc_indices)


def test_edge_case_rows_and_clashing_columns(spark):
    items = [
        (1, None),
        (2, ""),
        (None, "A text, one ID"),
        (3, "naïve 東京"),
        (3, "naïve 東京"),
        (3, "row ka"),
        (4, "zzz"),
    ]
    index = build_sketch_index(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)))
    assert_rows(
        search(index, with_clashing_columns(documents(spark, items, ITEM_SCHEMA))),
        brute_force(EDGE_CASE_ROWS, items),
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, None), (2, "!")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_input(spark, rows, items):
    assert (
        search(
            build_sketch_index(documents(spark, rows)),
            documents(spark, items, ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_benchmark_matches_query_on_full_dataset(spark, data_dir, given):
    rows = [(row["doc_id"], row["text"]) for row in given("documents")]
    items = [(row["item_id"], row["text"]) for row in given("benchmark")]
    assert_rows(queries.benchmark_matches(spark, data_dir), brute_force(rows, items))
