"""Queries that train and apply machine learning models."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from embank.conventions import DEFECT, SECTION
from embank.learning import defect_types, next_urgency, section_groups
from embank.operators import defects
from embank.queries.snapshot import Snapshot
from embank.sources.scratch import create_metadata_df, scratch_folder
from embank.sources.writers import create_append_writer

TEST_FROM = datetime.date(2024, 1, 1)

logger = logging.getLogger(__name__)


def _append_scores(
    spark: SparkSession,
    metric: str,
    scores: dict[str, float | None],
    location: str | None,
) -> None:
    """Append ``(measure, predictor, score)`` rows to the Parquet table at ``location``, or to a new scratch table."""
    location = location or scratch_folder(spark, "scores")
    rows = (
        {"measure": metric, "predictor": name, "score": score}
        for name, score in scores.items()
    )
    scores_df = create_metadata_df(
        spark, rows, "measure string, predictor string, score double"
    )
    create_append_writer(scores_df.coalesce(1)).parquet(location)
    logger.info("Test %s: %s, stored in %s", metric, scores, location)


def suggest_defect_type(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime.date = TEST_FROM,
    scores_at: str | None = None,
) -> DataFrame:
    """Predict the defect type from inspector comments, for defects without a usable type and for the test set.

    The test accuracy and its baseline are stored at ``scores_at``.
    """
    snapshot = Snapshot(spark, data_dir)
    examples = defect_types.build_examples(
        snapshot.wide([DEFECT], defect_types.COLUMNS),
        snapshot.table("lookup_codes"),
        test_from,
    )
    suggestions = defect_types.suggest_codes(examples)
    _append_scores(
        spark,
        "defect type accuracy",
        defect_types.evaluate(examples, suggestions),
        scores_at,
    )
    return suggestions


def predict_next_urgency(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime.date = TEST_FROM,
    scores_at: str | None = None,
) -> DataFrame:
    """Predict the probability of an urgent rating at the next inspection, for open defects and test observations.

    The test error and its two baselines are stored at ``scores_at``.
    """
    examples = next_urgency.examples(
        Snapshot(spark, data_dir).wide([DEFECT], next_urgency.COLUMNS), test_from
    )
    predictions = next_urgency.predict(examples)
    _append_scores(
        spark,
        "urgency squared error",
        next_urgency.evaluate(examples, predictions),
        scores_at,
    )
    return predictions


def section_condition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sections of all tenants into five groups by defect load, for maintenance planning."""
    records = Snapshot(spark, data_dir).wide(
        [DEFECT, SECTION], ["geometry", "linearid", *defects.COLUMNS]
    )
    return section_groups.cluster_sections(
        section_groups.conditions(defects.count_defects_per_section(records))
    )
