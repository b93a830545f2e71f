"""Tests for language identification: held-out accuracy, sparsity and calibration. The languages are synthetic."""

import dataclasses
import math
import zlib
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from embank.llm import language_id, queries
from embank.llm.ftrl import Ftrl, fit_temperature, log_softmax
from embank.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    ngram_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("sch", "ür", "ein", "ne"),
    "cc": ("да", "ни", "ло", "ка"),
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"aa": 2_000, "bb": 40, "cc": 40}
    rows = [
        (generate_text(seed, 30, SYLLABLES[lang]), lang)
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    return documents(
        spark,
        [*rows, *rows[:1] * 500, (None, "xx"), ("123", "xx"), ("words", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_clashing_columns(labelled), max_training_rows=150)


def test_learns_minority_languages_despite_class_imbalance(model):
    assert model.languages == tuple(SYLLABLES)
    for lang, syllables in SYLLABLES.items():
        assert {
            model.predict(generate_text(f"new {seed}", 12, syllables))[0]
            for seed in range(30)
        } == {lang}


def test_prediction_uses_full_text(model):
    assert (
        model.predict("ka " * 2_000 + generate_text(0, 20_000, SYLLABLES["cc"]))[0]
        == "cc"
    )


def test_partitioning_does_not_change_the_model(labelled, model):
    retrained = fit_language_model(labelled.repartition(3), max_training_rows=150)
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_duplicates_do_not_change_training_sample_or_drop_languages(spark):
    rows = [
        (generate_text(seed, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(100)
    ]
    docs = documents(spark, rows, LABELLED_SCHEMA)
    skewed_docs = docs.union(spark.range(30_000).select(*map(lit, rows[0])))
    with mock.patch.object(
        language_id, "_training_sample", wraps=language_id._training_sample
    ) as sample_spy:
        model = fit_language_model(skewed_docs, max_training_rows=30)
    sample_args = sample_spy.call_args.args, (docs, dict.fromkeys(SYLLABLES, 100), 30)
    with_duplicates, without_duplicates = (
        sorted(language_id._training_sample(*args).collect()) for args in sample_args
    )
    assert with_duplicates == without_duplicates and len(without_duplicates) == 30
    assert filter_by_language_score(docs, model).count() == len(rows)


def test_scores_use_tf_idf_over_all_labelled_rows(labelled, model):
    texts = [row.text for row in labelled.collect() if row.lang in SYLLABLES]
    doc_freqs = Counter(feature for text in texts for feature in ngram_counts(text)[0])
    sample = generate_text("new", 3, SYLLABLES["aa"] + SYLLABLES["bb"])
    tf_idf = {
        feature: (1 + math.log(count))
        * (1 + math.log((1 + len(texts)) / (1 + doc_freqs[feature])))
        for feature, count in zip(*ngram_counts(sample))
    }
    raw_logits = sum(
        value * model.weights[model.rows[feature]] for feature, value in tf_idf.items()
    )
    exp_logits = np.exp(raw_logits / math.hypot(*tf_idf.values()) / model.temperature)
    assert model.predict(sample) == (
        model.languages[exp_logits.argmax()],
        pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-4),
    )


def test_ties_are_broken_by_language_sort_order(model):
    assert dataclasses.replace(model, weights=0 * model.weights).predict("ür") == (
        "aa",
        pytest.approx(1 / 3),
    )


def test_ftrl_matches_per_coordinate_update_rule():
    learner = Ftrl(epochs=1)
    rng = np.random.default_rng(1)
    examples = [(rng.choice(6, 3, replace=False), rng.random(3)) for _ in range(30)]
    labels = rng.integers(2, size=30)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(key):
        denominator = (learner.beta + math.sqrt(n[key])) / learner.alpha + learner.l2
        return (
            0
            if abs(z[key]) <= learner.l1
            else (math.copysign(learner.l1, z[key]) - z[key]) / denominator
        )

    for i in np.random.default_rng(learner.seed).permutation(30):
        exp_logits = [
            math.exp(
                sum(
                    x * compute_weight((feature, k)) for feature, x in zip(*examples[i])
                )
            )
            for k in range(2)
        ]
        for key, x in (
            ((feature, k), x) for feature, x in zip(*examples[i]) for k in range(2)
        ):
            gradient = x * (
                exp_logits[key[1]] / sum(exp_logits) - (key[1] == labels[i])
            )
            z[key] += gradient - (
                math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])
            ) / learner.alpha * compute_weight(key)
            n[key] += gradient**2
    expected = [
        [compute_weight((feature, k)) for k in range(2)] for feature in range(6)
    ]
    assert np.allclose(learner.fit(examples, labels, 6, 2), expected, atol=1e-4)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def mislabel_held_out(doc_id, lang):
        return "wrong" if zlib.crc32(b"%d" % doc_id) % 5 == 0 else lang

    true_labels = dict(enumerate([*SYLLABLES] * 30))
    rows = [
        (
            doc_id,
            generate_text(doc_id, 20, SYLLABLES[lang]),
            mislabel_held_out(doc_id, lang),
        )
        for doc_id, lang in true_labels.items()
    ]
    documents(spark, rows, f"doc_id bigint, {LABELLED_SCHEMA}").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        dict(
            queries.document_languages(spark, str(tmp_path))
            .select("doc_id", "lang_pred")
            .collect()
        )
        == true_labels
    )


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=400)
    examples = [
        (np.array([label, rng.integers(2, 200)]), np.ones(2, np.float32))
        for label in labels
    ]
    dense, sparse = (Ftrl(l1=l1).fit(examples, labels, 200, 2) for l1 in (0.0, 2.0))
    assert np.flatnonzero(sparse.any(axis=1)).tolist() == [0, 1]
    assert dense.any(axis=1).sum() > 100


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((5_000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_edge_case_rows_and_clashing_columns(spark, model):
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (1, "12 + 3?"),
                (2, generate_text(2, 60_000, SYLLABLES["aa"])),
            ],
        )
    )
    predictions = identify_languages(docs, model)
    rows = predictions.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert_other_columns_preserved(predictions, "lang_pred", "score")
    filtered = filter_by_language_score(docs, model)
    assert_other_columns_preserved(filtered)
    assert [row.doc_id for row in filtered.collect()] == [2]


def test_empty_training_set(spark):
    empty_docs = documents(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_docs)
    assert identify_languages(empty_docs, model).collect() == []
    assert identify_languages(documents(spark, [(1, "word")]), model).collect() == [
        (1, "word", "und", 0.0)
    ]


def test_held_out_accuracy_on_full_dataset(spark, data_dir, given):
    true_labels = {row["doc_id"]: row["lang"] for row in given("documents")}
    rows = queries.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)
