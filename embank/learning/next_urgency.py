"""Estimate the probability that a defect is rated urgent at its next inspection.

The estimate is the rate at which similar past observations were followed by an urgent one. Groups are refined one
feature at a time, and each group's rate is shrunk towards its parent's, so rare or unseen combinations back off to a
coarser estimate. Training is a single aggregation.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from embank.conventions import URGENT_LEVEL
from embank.functions.binding import let
from embank.functions.text import extract_code
from embank.operators import defects as defect_state
from embank.operators.records import RECORD_KEY
from embank.sources.scratch import stage

COLUMNS = (*defect_state.COLUMNS, "typedesordreid")

# Ordered from most to least predictive. All are known on the observation date.
_FEATURES = ("level", "defect_type", "evolution")
# Weight of the parent group's estimate, as a pseudo-count of observations.
_PRIOR_WEIGHT = 5.0


def _build_transitions(elements: Column) -> Column:
    def pair_with_next(history: Column) -> Column:
        def build_transition(current: Column, index: Column) -> Column:
            next_observation = get(history, index + 1)
            return struct(
                current["_pos"].alias("_pos"),
                current["level"].alias("level"),
                coalesce(
                    element_at(elements, current["_pos"])["evolution"], lit("")
                ).alias("evolution"),
                next_observation["day"].alias("next_day"),
                (next_observation["level"] >= URGENT_LEVEL).alias("next_urgent"),
            )

        return transform(history, build_transition)

    return let(defect_state.get_rated_observations(elements), pair_with_next)


def examples(defects: DataFrame, test_from: datetime.date) -> DataFrame:
    """Build examples from rated observations, with their features, ``next_urgent`` label and ``split``.

    The date of the next observation determines the train/test split. The latest observation of an open defect goes to
    the forecast split.
    """
    transitions = defects.select(
        *RECORD_KEY,
        coalesce(extract_code(col("typedesordreid")), lit("")).alias("defect_type"),
        defect_state.is_open().alias("is_open"),
        inline(let(defect_state.parse_observations(), _build_transitions)),
    )
    in_test_period = col("next_day") >= lit(test_from)
    split = (
        when(in_test_period, "test")
        .when(~in_test_period, "train")
        .when(col("is_open"), "forecast")
    )
    labelled = transitions.select(
        *RECORD_KEY, "_pos", split.alias("split"), *_FEATURES, "next_urgent"
    )
    return stage(labelled.dropna(subset="split"))


def predict(dataset: DataFrame) -> DataFrame:
    """Fit on the training split and predict the ``probability`` of ``next_urgent`` for all other examples."""
    is_training = col("split") == "train"
    counts = stage(
        dataset.filter(is_training)
        .groupBy(*_FEATURES)
        .agg(count("*").alias("seen"), count_if("next_urgent").alias("urgent"))
    )
    smoothed = (col("urgent") + _PRIOR_WEIGHT * col("probability")) / (
        col("seen") + _PRIOR_WEIGHT
    )
    scored = dataset.filter(~is_training).withColumn("probability", lit(0.5))
    for depth in range(1, len(_FEATURES) + 1):
        keys = list(_FEATURES[:depth])
        group_counts = counts.groupBy(*keys).agg(
            F.sum("seen").alias("seen"), F.sum("urgent").alias("urgent")
        )
        refined = scored.join(group_counts, keys, "left").withColumn(
            "probability", coalesce(smoothed, "probability")
        )
        scored = refined.drop("seen", "urgent")
    return scored.select(
        *RECORD_KEY, "_pos", "split", "level", "next_urgent", "probability"
    )


def evaluate(dataset: DataFrame, predictions: DataFrame) -> dict[str, float | None]:
    """Return the test Brier scores of the ``model`` and the ``training_share`` and ``no_change`` baselines."""
    label = col("next_urgent").cast("double")
    base_rate = dataset.filter(col("split") == "train").agg(avg(label)).first()[0]
    estimates = {
        "model": col("probability"),
        "training_share": lit(base_rate),
        "no_change": (col("level") >= URGENT_LEVEL).cast("double"),
    }
    errors = (
        avg((estimate - label) ** 2).alias(name) for name, estimate in estimates.items()
    )
    return predictions.filter(col("split") == "test").agg(*errors).first().asDict()
