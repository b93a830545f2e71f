"""Tests for source mixing: per-source targets, fairness at every prefix of the output, and determinism."""

import itertools
import random
from collections import Counter

import pytest

from embank.llm import queries
from embank.llm.mixing import SourceMixer, compute_source_targets
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"hot": 1, "small": 4, None: 2}
MAX_DOC_LENGTH = 20


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 900 + ["small"] * 60 + [None] * 300 + ["unweighted"] * 20
    return documents(
        spark,
        [
            (i, "w " * rng.randint(1, MAX_DOC_LENGTH), source)
            for i, source in enumerate(sources)
        ],
        SCHEMA,
    )


def _create_weights_df(spark, weights):
    return documents(spark, weights.items(), "source string, weight double")


def _collect_targets(spark, sizes, weights, budget):
    sizes = documents(spark, sizes.items(), "source string, source_size bigint")
    return dict(
        compute_source_targets(sizes, _create_weights_df(spark, weights), budget, 2)
        .select("source", "target")
        .collect()
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    targets = _collect_targets(
        spark, {"a": 10, "b": 40, "c": 100, "d": 5}, {"a": 5, "b": 2, "c": 1}, 150
    )
    assert targets == {"a": 20, "b": 80, "c": 50, "d": 0}
    assert _collect_targets(spark, {"a": 10, "b": 0}, {"a": 1, "b": 1}, 150) == {
        "a": 20,
        "b": 0,
    }


def test_targets_for_many_sources_match_iterative_redistribution(spark):
    rng = random.Random(1)
    sizes = {
        source: rng.randint(0, 1_000)
        for source in [None, "null", "", *map(str, range(2_000))]
    }
    weights, budget, capped = (
        dict(zip(sizes, itertools.cycle([5, 2, 1]))),
        1.5 * sum(sizes.values()),
        {},
    )
    while True:
        rate = (budget - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped.keys()
        )
        next_capped = {
            source: 2 * size
            for source, size in sizes.items()
            if rate * weights[source] > 2 * size
        }
        if next_capped == capped:
            break
        capped = next_capped
    expected = {source: rate * weight for source, weight in weights.items()} | capped
    assert _collect_targets(spark, sizes, weights, budget) == pytest.approx(expected)


def test_documents_are_scheduled_by_finish_time_until_budget_is_exhausted(spark, docs):
    mixer = SourceMixer(docs)
    targets = _collect_targets(spark, dict(mixer.sizes.collect()), WEIGHTS, 8_000)
    rows = (
        mixer.mix(_create_weights_df(spark, WEIGHTS), 8_000, max_epochs=2)
        .documents()
        .orderBy("start")
        .collect()
    )
    sampled_words, finish_times = Counter(), []
    for row in rows:
        assert row.start == sampled_words.total()
        sampled_words[row.source] += len(row.text.split())
        finish_times.append(sampled_words[row.source] / float(targets[row.source]))
    assert finish_times == sorted(finish_times)
    assert abs(sampled_words.total() - 8_000) <= MAX_DOC_LENGTH / 2
    assert all(
        abs(sampled_words[source] - target) <= 2 * MAX_DOC_LENGTH
        for source, target in targets.items()
    )
    assert max(Counter((row.doc_id, row.epoch) for row in rows).values()) == 1
    null_source_rows = [row for row in rows if row.source is None]
    assert [row.epoch for row in null_source_rows] == [1] * 300 + [2] * (
        len(null_source_rows) - 300
    )
    assert [row.doc_id for row in null_source_rows[:20]] != [
        row.doc_id for row in null_source_rows[300:320]
    ]


def test_mix_depends_on_seed_but_not_partitioning(spark, docs):
    def collect_word_counts(df, seed):
        mix = SourceMixer(df).mix(_create_weights_df(spark, WEIGHTS), 5_000, seed=seed)
        return dict(mix.report().select("doc_id", "taken").collect())

    assert (
        collect_word_counts(docs, 0)
        == collect_word_counts(docs.repartition(3), 0)
        != collect_word_counts(docs, 1)
    )


def test_edge_case_rows_and_clashing_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [(*row, None) for row in EDGE_CASE_ROWS], SCHEMA)
    )
    mix = SourceMixer(docs).mix(
        _create_weights_df(spark, {None: 1}), 10**9, max_epochs=2
    )
    sizes = [len((text or "").encode().split()) for _, text in EDGE_CASE_ROWS]
    assert_rows(
        mix.report().select("doc_id", "size", "taken"),
        [(r[0], n, 2 * n) for r, n in zip(EDGE_CASE_ROWS, sizes)],
    )
    assert_rows(
        mix.documents().select("doc_id", "text"),
        2 * list(itertools.compress(EDGE_CASE_ROWS, sizes)),
    )
    assert_other_columns_preserved(mix.documents(), "epoch", "start")


def test_empty_input(spark):
    mix = queries.build_training_mix(documents(spark, [], SCHEMA))
    assert mix.report().collect() == mix.documents().collect() == []


def test_source_mix_query_on_full_dataset(spark, data_dir, given):
    doc_sizes = {
        row["doc_id"]: len(row["text"].encode().split()) for row in given("documents")
    }
    report = collect_rows(queries.source_mix(spark, data_dir))
    assert sorted(row[:2] for row in report) == sorted(doc_sizes.items())
    sampled_words, targets = Counter(), {}
    for _, size, source_size, target, n_words, source in report:
        assert n_words in (0, size, 2 * size) and target <= 2 * source_size
        sampled_words[source] += n_words
        targets[source] = target
    source_sizes = Counter()
    for row in given("documents"):
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        rate = (1.5 * source_sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in weights.keys() - capped.keys()
        )
        next_capped = {
            name: 2 * size
            for name, size in source_sizes.items()
            if rate * weights[name] > 2 * size
        }
        if next_capped == capped:
            break
        capped = next_capped
    assert targets == pytest.approx(
        {name: rate * weight for name, weight in weights.items()} | capped
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sum(doc_sizes.values()))
    assert all(
        abs(sampled_words[source] - target) <= max(doc_sizes.values())
        for source, target in targets.items()
    )
