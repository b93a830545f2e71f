"""Tests for collocation mining, using in-memory n-gram counts as the reference."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from embank.llm import queries
from embank.llm.collocations import MiningSettings, association_score, find_collocations
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns

SCHEMA = "text string, lang string"


def iter_ngrams(words, max_words):
    return (
        words[i : i + size]
        for size in range(1, max_words + 1)
        for i in range(len(words) - size + 1)
    )


def brute_force(rows, settings):
    counts_by_lang, ranked = defaultdict(Counter), []
    for text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                iter_ngrams(words, settings.max_words)
            )
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= settings.min_count
        }
        nested_pairs = (
            (inner, outer)
            for outer in candidates
            for inner in iter_ngrams(outer, len(outer) - 1)
        )
        subsumed = {
            inner
            for inner, outer in nested_pairs
            if 100 * counts[outer] >= settings.absorbed_percent * counts[inner]
        }
        scored = []
        for words in candidates - subsumed:
            splits = (
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            )
            score, _, left_count, right_count = min(
                (1000 * counts[words] * total_words // (x * y), k, x, y)
                for k, x, y in splits
            )
            scored.append(
                (
                    " ".join(words),
                    counts[words],
                    left_count,
                    right_count,
                    total_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored, 1)]
    return ranked


@pytest.mark.parametrize(
    "mining",
    [
        MiningSettings(3, run_bytes=300),
        MiningSettings(1, 3, 60),
        MiningSettings(2, max_broadcast_bytes=0),
    ],
)
def test_matches_brute_force_on_random_texts_with_ties(spark, mining):
    rng = random.Random(0)
    fragments = [
        "a ",
        "A ",
        "b\t",
        "é ",
        "É ",
        "🙂 ",
        "\uffff ",
        "c",
        "\x00",
        "\xa0",
        " ",
        ". ",
        "?",
        "\v",
        "one of us ",
    ]
    rows = [
        (
            "".join(rng.choices(fragments, k=rng.randrange(40))),
            rng.choice(["en", "und", "", None]),
        )
        for _ in range(400)
    ]
    expected = brute_force(rows, mining)
    assert {row[2].count(" ") + 1 for row in expected} == set(
        range(2, mining.max_words + 1)
    )
    assert_rows(find_collocations(documents(spark, rows, SCHEMA), mining), expected)


def test_phrases_may_overlap_but_not_span_segments_rare_words_or_documents(spark):
    rows = [
        ("la la la", "en"),
        ("x. y x, y x", "en"),
        ("y x one y x two y x", "en"),
        ("y", "en"),
    ]
    expected = [
        ("en", 1, "la la", 2, 3, 3, 17, 3777),
        ("en", 2, "y x", 5, 6, 6, 17, 2361),
    ]
    assert_rows(
        find_collocations(
            documents(spark, rows, SCHEMA).coalesce(1), MiningSettings(2)
        ),
        expected,
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**13 + 1
    total_words = 10**15 - 1
    left_count = 10**13 + 1
    right_count = 10**15
    score = association_score(
        *map(lit, (phrase_count, total_words, left_count, right_count))
    )
    assert (
        spark.range(1).select(score).first()[0]
        == 1000 * phrase_count * total_words // (left_count * right_count)
        == 999
    )


def test_edge_case_rows_and_clashing_columns(spark):
    rows = [(text, None if doc_id is None else "en") for doc_id, text in EDGE_CASE_ROWS]
    result = find_collocations(
        with_clashing_columns(documents(spark, rows, SCHEMA)), MiningSettings(2)
    )
    assert_rows(result, brute_force(rows, MiningSettings(2)))


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", "en"), ("...", "en")], [("alone", "en")] * 100]
)
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert find_collocations(documents(spark, rows, SCHEMA)).collect() == []


def test_top_collocations_query_on_full_dataset(spark, data_dir, given):
    expected = brute_force(
        [(row["text"], row["lang"]) for row in given("documents")], MiningSettings()
    )
    assert expected
    assert_rows(
        queries.top_collocations(spark, data_dir),
        [row for row in expected if row[1] <= 2000],
    )
