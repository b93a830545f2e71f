"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

import itertools
import random

import numpy as np
import pytest

from embank.llm import jaccard_join, queries
from embank.llm.jaccard_join import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_classes,
)
from embank.llm.minhash import Banding
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)


def brute_force(rows):
    """Return ``(doc_id, class_id, n_links)`` for each row, and a list of the rows' connected component labels."""
    tokenized = [(text or "").encode().split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}
        for words in tokenized
    ]
    labels, link_counts = list(range(len(rows))), [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = (
            len(shingles[a] & shingles[b])
            if 4 * len(shingles[a]) <= 5 * len(shingles[b]) <= 7 * len(shingles[a])
            else 0
        )
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_doc_ids = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_doc_ids.setdefault(label, doc_id)
    return [
        (row[0], min_doc_ids.get(label), n_links)
        for row, label, n_links in zip(rows, labels, link_counts)
    ], labels


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(400)]

    def replace_random_words(text, n_edits):
        words = text.split()
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = f"edit{rng.random()}"
        return " ".join(words)

    near_duplicates = [
        replace_random_words(generate_text("crowd", 160), rng.randint(0, 3))
        for _ in range(150)
    ]
    chain = [" ".join(vocabulary[start : start + 100]) for start in range(100, 300, 8)]
    at_threshold = [" ".join(vocabulary[:length]) for length in (44, 54, 67)]
    shared_passage = [
        f"{generate_text('passage', 60)} {generate_text(seed, 20)}"
        for seed in range(60)
    ]
    short_texts = ["too short", "too  short\n", "too short too", "Too short"]
    texts = [
        *near_duplicates,
        *chain,
        *at_threshold,
        *shared_passage,
        *short_texts,
        *[generate_text("copy", 30)] * 200,
    ]
    return [
        *zip(rng.sample(range(900), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (950, replace_random_words(dict(EDGE_CASE_ROWS)[906], 500)),
    ]


@pytest.mark.parametrize("block_texts", [16, 512])
def test_classes_and_links_match_brute_force(spark, rows, block_texts):
    docs = with_clashing_columns(documents(spark, rows))
    assert_rows(
        jaccard_classes(docs, SimilaritySettings(block_texts=block_texts)),
        brute_force(rows)[0],
    )


def test_large_near_duplicate_cluster_produces_no_tiles_to_verify(spark, monkeypatch):
    tile_row_counts = []
    original_verify = jaccard_join._verify
    n_docs = 20_000

    def verify_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    prefix = generate_text(0, 80)
    suffix = generate_text(1, 80)
    docs = documents(
        spark, [(doc_id, f"{prefix} {doc_id} {suffix}") for doc_id in range(n_docs)]
    )
    assert_rows(
        jaccard_classes(docs), [(doc_id, 0, n_docs - 1) for doc_id in range(n_docs)]
    )
    assert tile_row_counts == [0]


def test_deduplication_keeps_one_row_per_class(spark, rows):
    deduplicated = drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    expected, labels = brute_force(rows)
    assert_rows(
        deduplicated.select("doc_id"),
        {
            label: (class_id,) for (_, class_id, _), label in zip(expected, labels)
        }.values(),
    )
    assert_other_columns_preserved(deduplicated)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_deduplication_distinguishes_rows_with_same_id_or_length(
    spark, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    text = generate_text("one", 90)
    reversed_text = generate_text("one", 90)[::-1]
    other_text = generate_text("three", 90)
    expected = [
        (1, f"{text} a"),
        (1, f"{reversed_text} a"),
        (None, other_text),
        (1, None),
        (1, None),
        (2, " "),
    ]
    duplicates = [
        (1, f"{text} a"),
        (2, f"{text} b"),
        (2, f"{text} b"),
        (None, f"{text} c"),
        (None, other_text),
    ]
    assert_rows(
        drop_near_duplicates(documents(session, expected + duplicates)).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_deduplication_does_not_shuffle_retained_rows(spark):
    deduplicated = drop_near_duplicates(
        documents(
            spark, [(doc_id, generate_text(doc_id % 40, 30)) for doc_id in range(50)]
        )
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(40))
    assert (
        "hashpartitioning"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99), (1.0, 0.99)]
)
def test_banding_meets_target_recall(threshold, recall):
    assert Banding.for_recall(threshold, recall).recall(threshold) >= recall


def test_band_collision_rate_matches_theoretical_probability():
    banding = Banding.for_recall(0.8, 0.9999)
    rng = np.random.default_rng(0)
    unions = rng.integers(2**64, size=(1_000, 100), dtype=np.uint64)
    collisions = [
        banding.buckets(union[:90]) == banding.buckets(union[10:]) for union in unions
    ]
    assert np.mean(collisions) == pytest.approx(0.8**banding.rows, abs=0.01)


def test_empty_input(spark):
    empty_docs = documents(spark, [])
    assert (
        jaccard_classes(empty_docs).collect()
        == drop_near_duplicates(empty_docs).collect()
        == []
    )


def test_near_duplicate_classes_query_on_full_dataset(spark, data_dir, given):
    expected, _ = brute_force(
        [(row["doc_id"], row["text"]) for row in given("documents")]
    )
    assert_rows(queries.near_duplicate_classes(spark, data_dir), expected)
