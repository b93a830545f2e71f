"""Predict a defect's type from its comment text using a naive Bayes classifier."""

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lower,
    mode,
    regexp_extract_all,
    when,
)

from embank.conventions import DEFECT_TYPE_LOOKUP, UNDEFINED_CODE
from embank.functions.text import as_date
from embank.operators.lookups import with_label
from embank.operators.records import RECORD_KEY
from embank.sources.scratch import stage

_CONTEXT_COLUMNS = ("positionid", "coteid")
COLUMNS = ("typedesordreid", "date_debut", "commentaire", *_CONTEXT_COLUMNS)

_HASH_BUCKETS = 2**15
# Most hash buckets are empty, so Laplace (add-one) smoothing would dominate the counts of rare classes.
_SMOOTHING = 0.01


def _extract_terms() -> Column:
    words = regexp_extract_all(
        lower(coalesce("commentaire", lit(""))), lit(r"[\p{L}\p{M}]+"), 0
    )
    context = array(*(concat(lit(f"{name}="), name) for name in _CONTEXT_COLUMNS))
    return array_union(words, array_compact(context))


def build_examples(
    defects: DataFrame, codes: DataFrame, test_start_date: datetime.date
) -> DataFrame:
    """Return each defect's ``terms``, ``true_code`` (if valid) and ``split`` (train, test or unlabelled)."""
    valid_codes = codes.filter(col("code") != UNDEFINED_CODE).select(
        "tableref", "code", col("code").alias("label")
    )
    labelled = with_label(
        defects,
        "true_code",
        col("typedesordreid"),
        lit(DEFECT_TYPE_LOOKUP),
        valid_codes,
    )
    in_test_period = as_date(col("date_debut")) >= lit(test_start_date)
    split = (
        when(isnull("true_code"), "unlabelled")
        .when(in_test_period, "test")
        .otherwise("train")
    )
    return stage(
        labelled.select(
            *RECORD_KEY,
            split.alias("split"),
            "true_code",
            _extract_terms().alias("terms"),
        )
    )


def suggest_codes(examples: DataFrame) -> DataFrame:
    """Fit on the training split and predict a ``suggested_code`` and ``confidence`` for all other examples."""
    is_training = col("split") == "train"
    train_df = examples.filter(is_training)
    inference_df = examples.filter(~is_training)
    passthrough_columns = [*RECORD_KEY, "split", "true_code"]
    if train_df.isEmpty():
        null_value = lit(None)
        null_predictions = {
            "suggested_code": null_value.cast("string"),
            "confidence": null_value.cast("double"),
        }
        return inference_df.select(*passthrough_columns).withColumns(null_predictions)
    indexer = StringIndexer(
        inputCol="true_code", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=_SMOOTHING)]).fit(
        indexer.transform(train_df)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="suggested_code", labels=indexer.labels
    )
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return label_decoder.transform(model.transform(inference_df)).select(
        *passthrough_columns, "suggested_code", confidence
    )


def evaluate(examples: DataFrame, suggestions: DataFrame) -> dict[str, float | None]:
    """Return the test ``accuracy`` and the ``baseline`` accuracy of always predicting the majority training class."""
    majority_class = (
        examples.filter(col("split") == "train")
        .agg(mode("true_code", deterministic=True))
        .first()[0]
    )
    true_code = col("true_code")
    metrics = suggestions.filter(col("split") == "test").agg(
        avg((true_code == col("suggested_code")).cast("double")).alias("accuracy"),
        avg((true_code == lit(majority_class)).cast("double")).alias("baseline"),
    )
    return metrics.first().asDict()
