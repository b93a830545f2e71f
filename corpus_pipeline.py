"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is written
as Parquet to the shared checkpoint directory, so losing an executor only recomputes part of one stage. Every stage
except the last preserves its input columns, whatever their names, and all stages accept an empty DataFrame.
"""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from embank.llm.frames import apply_preserving_columns
from embank.llm.jaccard_join import drop_near_duplicates
from embank.llm.language_id import fit_language_model, filter_by_language_score
from embank.llm.queries import (
    compute_bpe_digests,
    read_corpus_table,
    build_training_mix,
)
from embank.llm.sanitising import sanitise
from embank.session import trigger_garbage_collection
from embank.sources.scratch import scratch_scope, stage_until_released

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_cleanup(step: Stage) -> Stage:
    """Trigger garbage collection before a stage runs, since it only needs the previous stage's output files."""

    @functools.wraps(step)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        trigger_garbage_collection(spark)
        return step(spark, docs, sf_dir)

    return wrapper


@_with_memory_cleanup
def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, such as null and empty texts.

    The model is fitted on the labelled documents, but unlabelled ones can also pass the filter. If there are no
    labels at all, only texts without any letters are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


@_with_memory_cleanup
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the lowest document id in each group.

    Null and empty texts are never treated as duplicates and are all retained.
    """
    return drop_near_duplicates(docs)


@_with_memory_cleanup
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask identifiers and terms that could reveal them. Keep all rows and update ``n_chars`` for redacted texts."""
    n_chars = when(size("spans") > 0, length("sanitised")).otherwise(col("n_chars"))
    updates = {"text": col("sanitised"), "n_chars": n_chars}
    return apply_preserving_columns(
        docs,
        ["doc_id", "text", "n_chars"],
        lambda df: sanitise(df).withColumns(updates),
    )


@_with_memory_cleanup
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents into the training mix, emitting zero, one or two rows per document.

    Null and empty texts are never sampled. A null source is treated as a source of its own.
    """
    return apply_preserving_columns(
        docs,
        ["doc_id", "text", "source"],
        lambda df: build_training_mix(df).documents(),
    )


@_with_memory_cleanup
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the ids and the decoded text.

    A null text is encoded as an empty string.
    """
    return compute_bpe_digests(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, keeping only the next stage's input on disk."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    release = None
    for _, step in STAGES:
        with scratch_scope() as scope:
            if release:
                scope.callback(release)
            docs, release = stage_until_released(step(spark, docs, sf_dir))
    return docs
