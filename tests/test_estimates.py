"""Test sketch estimates against exact counts and evaluate models on held-out rows."""

import datetime
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from embank.learning import defect_types, section_groups
from embank.operators import sketches
from embank.queries import learning, quality
from tests.brute_force.defects import (
    group_by_section,
    is_open,
    get_urgency_ratings,
    get_latest_urgency,
)
from tests.brute_force.quality import count_column_values
from tests.brute_force.values import group_by, to_code, to_date
from tests.brute_force.world import ReferenceSnapshot
from tests.compare import assert_rows
from tests.frames import frame

TEST_FROM = datetime.date(2024, 1, 1)


@pytest.fixture(scope="module", params=["empty", "awkward", "sf0.01"])
def world(request, tables_dir):
    return ReferenceSnapshot(tables_dir(request.param))


def _assert_cardinality_estimates(estimates, exact_counts):
    assert {row[:3] for row in estimates} == {
        (*column, counts.total()) for column, counts in exact_counts.items()
    }
    for cls, column, n_values, estimate in estimates:
        n_distinct = len(exact_counts[cls, column])
        assert 1 <= estimate <= n_values
        assert abs(estimate - n_distinct) <= max(2, 0.05 * n_distinct)


def _assert_frequent_value_estimates(estimates, exact_counts):
    estimates_by_column = group_by(estimates, lambda row: row[:2])
    assert estimates_by_column.keys() <= exact_counts.keys()
    for column, counts in exact_counts.items():
        n, estimates_by_value = counts.total(), {
            row.value: row for row in estimates_by_column.get(column, ())
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * n
        } <= estimates_by_value.keys()
        for value, row in estimates_by_value.items():
            assert row.n_values == n
            assert counts[value] >= 0.0025 * n >= abs(row.approx_count - counts[value])


def test_distinct_counts(spark, world):
    _assert_cardinality_estimates(
        quality.approx_column_cardinality(spark, world.folder).collect(),
        count_column_values(world),
    )


def test_frequent_values(spark, world):
    _assert_frequent_value_estimates(
        quality.approx_frequent_values(spark, world.folder).collect(),
        count_column_values(world),
    )


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    values = [f"rare{n}" for n in range(99_251)] + [""] * 500 + ["almost"] * 249
    random.Random(3).shuffle(values)
    records_df = frame(
        spark,
        "cls string, cells map<string,string>",
        [("c", {"a": value}) for value in values],
    )
    _assert_cardinality_estimates(
        sketches.estimate_distinct_counts(records_df).collect(),
        {("c", "a"): Counter(values)},
    )
    _assert_frequent_value_estimates(
        sketches.estimate_frequent_values(records_df).collect(),
        {("c", "a"): Counter(values)},
    )


def test_quantiles(spark, world):
    measurements = [
        (r.cls, "length_m", r.shape.length)
        for r in world.records
        if r.kind == "linestring"
    ]
    measurements += [
        (r.cls, "area_m2", r.shape.area)
        for r in world.records
        if r.kind == "multipolygon"
    ]
    exact = {
        key: sorted(row[2] for row in rows)
        for key, rows in group_by(measurements, lambda row: row[:2]).items()
    }
    estimates = quality.approx_measure_quantiles(spark, world.folder).collect()
    assert {row[:4] for row in estimates} == {
        (*key, p, len(exact[key])) for key in exact for p in (50, 90, 99)
    }
    for cls, measure, percentile, n, value in estimates:
        ranks = range(
            bisect_left(exact[cls, measure], value - 1e-6),
            bisect_right(exact[cls, measure], value + 1e-6),
        )
        assert any(
            abs(rank + 1 - percentile * n / 100) <= 0.005 * n + 1 for rank in ranks
        )


def test_suggested_types_outperform_majority_class_baseline(spark, world, tmp_path):
    train_label_counts, expected = Counter(), []
    for r in world.of_class("desordre"):
        code = to_code(r["typedesordreid"])
        if code == "99" or ("reftypedesordre", code) not in world.codes:
            expected.append((r.tenant, r.id, "unlabelled", None))
        elif (to_date(r["date_debut"]) or datetime.date.min) >= TEST_FROM:
            expected.append((r.tenant, r.id, "test", code))
        else:
            train_label_counts[code] += 1
    rows = learning.suggest_defect_type(
        spark, world.folder, scores_at=str(tmp_path)
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert all(
        row.suggested_code in train_label_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    if train_label_counts.total() >= 1000:
        test_rows = [row for row in rows if row.split == "test"]
        majority_class = train_label_counts.most_common(1)[0][0]
        accuracy = fmean(row.suggested_code == row.true_code for row in test_rows)
        baseline = fmean(row.true_code == majority_class for row in test_rows)
        assert accuracy >= baseline + 0.2
        assert _read_scores(spark, tmp_path) == pytest.approx(
            {"accuracy": accuracy, "baseline": baseline}
        )


def _read_scores(spark, path):
    return dict(spark.read.parquet(str(path)).select("predictor", "score").collect())


def test_held_out_labels_do_not_leak_into_suggestions(spark):
    def predict(train_examples, test_label):
        rows = [("t", word, "train", code, [word]) for word, code in train_examples] + [
            ("t", "x", "test", test_label, ["trou"])
        ]
        examples_df = frame(
            spark,
            "tenant string, _id string, split string, true_code string, terms array<string>",
            rows,
        )
        return defect_types.suggest_codes(examples_df).first()[-2:]

    train_examples = [("trou", "1"), ("fente", "4")]
    assert (
        predict(train_examples, "4")
        == predict(train_examples, "7")
        == ("1", pytest.approx(1, abs=0.05))
    )
    assert predict([], "4") == (None, None)


def test_urgency_forecasts_outperform_both_baselines(spark, world, tmp_path):
    train_labels, expected = [], []
    for r in world.of_class("desordre"):
        ratings = get_urgency_ratings(r)
        for (_, pos, level), next_rating in zip(ratings, [*ratings[1:], None]):
            if next_rating and next_rating[0] < TEST_FROM:
                train_labels.append(next_rating[2] >= 3)
            elif next_rating:
                expected.append(
                    (r.tenant, r.id, pos, "test", level, next_rating[2] >= 3)
                )
            elif is_open(r):
                expected.append((r.tenant, r.id, pos, "forecast", level, None))
    rows = learning.predict_next_urgency(
        spark, world.folder, scores_at=str(tmp_path)
    ).collect()
    assert Counter(row[:6] for row in rows) == Counter(expected)
    assert all(0 <= row.probability <= 1 for row in rows)

    def compute_brier_score(predict):
        return fmean(
            (predict(row) - row.next_urgent) ** 2 for row in rows if row.split == "test"
        )

    if len(train_labels) >= 500:
        base_rate = fmean(train_labels)
        model_score = compute_brier_score(lambda row: row.probability)
        baseline_scores = {
            "training_share": compute_brier_score(lambda _: base_rate),
            "no_change": compute_brier_score(lambda row: row.level >= 3),
        }
        assert model_score < min(baseline_scores.values())
        assert _read_scores(spark, tmp_path) == pytest.approx(
            {"model": model_score, **baseline_scores}
        )


def test_section_groups_have_low_within_cluster_variance(spark, world):
    expected = []
    for (tenant, section_id), defects in group_by_section(
        world.of_class("desordre")
    ).items():
        section = world.find(tenant, "troncondigue", section_id)
        if section and section.kind == "linestring":
            log_density = math.log(1 + 1000 * len(defects) / section.shape.length)
            urgent_share = fmean(get_latest_urgency(r) in (3, 4) for r in defects)
            expected.append(
                (
                    tenant,
                    section_id,
                    log_density,
                    fmean(map(is_open, defects)),
                    urgent_share,
                )
            )
    result_df = learning.section_condition_groups(spark, world.folder)
    assert_rows(result_df.drop("group_no"), expected)
    rows = result_df.collect()
    assert {row.group_no for row in rows} <= set(range(5))
    if len(rows) >= 100:
        features = np.array([row[2:5] for row in rows])
        cluster_ids = np.array([row.group_no for row in rows])
        scaled = features / features.std(axis=0)
        within_cluster_variance = sum(
            scaled[cluster_ids == n].var(axis=0).sum() * (cluster_ids == n).mean()
            for n in set(cluster_ids)
        )
        assert within_cluster_variance <= 0.45 * scaled.var(axis=0).sum()


def test_identical_sections_share_cluster_with_fewer_than_five_distinct_points(spark):
    rows = [(1.0, 0.5, 0.0)] * 3 + [(2.0, 0.5, 0.0)] * 2
    result_df = section_groups.cluster_sections(
        frame(spark, "log_density double, open_share double, urgent_share double", rows)
    )
    assert sorted(Counter(row.group_no for row in result_df.collect()).values()) == [
        2,
        3,
    ]
