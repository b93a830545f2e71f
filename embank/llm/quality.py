"""Quality filtering with two fixed rules and a learned decision list, using only built-in Spark expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from embank.functions.binding import cache_expression, let, with_columns_evaluated_once
from embank.llm.decision_list import Rule, first_match, learn_rules
from embank.llm.frames import (
    temp_column_name,
    sanitize_text,
    with_result_columns,
    split_words,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_TRAINING_ROWS = 10_000

_WINDOW_SIZE = 3


def _shifted_slices(values: Column, width: int) -> list[Column]:
    """Return ``width`` shifted slices of an array, whose i-th elements form its i-th sliding window."""
    n_windows = greatest(size(values) - width + 1, lit(0))
    return [F.slice(values, 1 + shift, n_windows) for shift in range(width)]


def _count_words_in_duplicate_windows(ordered: Column) -> Column:
    """Count the word positions covered by duplicate windows, given a sorted array of ``(window, start)``."""

    def get_starts_if_equal(current: Column, following: Column) -> Column:
        return when(
            current["window"] == following["window"],
            array(current["start"], following["start"]),
        )

    dup_starts = array_distinct(
        flatten(
            array_compact(zip_with(*_shifted_slices(ordered, 2), get_starts_if_equal))
        )
    )
    positions = transform(
        dup_starts,
        lambda start: array(*(start + shift for shift in range(_WINDOW_SIZE))),
    )
    return size(array_distinct(flatten(positions)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words that belong to a trigram occurring more than once in the text."""
    windows = transform(
        _shifted_slices(words, _WINDOW_SIZE)[0],
        lambda _, pos: concat_ws(" ", *(words[pos + i] for i in range(_WINDOW_SIZE))),
    )

    def count_repeated(windows: Column) -> Column:
        indexed = transform(
            windows,
            lambda window, pos: struct(window.alias("window"), pos.alias("start")),
        )
        # Most texts have no duplicate windows, so a hash-based check lets them skip the sort.
        has_duplicates = size(array_distinct(windows)) < size(windows)
        return when(
            has_duplicates, let(sort_array(indexed), _count_words_in_duplicate_windows)
        ).otherwise(0)

    return let(windows, count_repeated)


@cache_expression
def text_counts() -> Column:
    """Return a struct of counts over the full ``text`` column, computed in O(n log n) time for n words."""

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        return let(
            split_words(text),
            lambda words: let(
                nonblank_lines, lambda lines: build_counts(text, words, lines)
            ),
        )

    return let(sanitize_text(), split_and_count)


def _compute_statistics(counts: Column) -> dict[str, Column]:
    """Return the features available to rules. All but ``n_words`` are ratios, comparable across text lengths."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": counts["n_words"].cast("double"),
    }


def _base_rejection_reason(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return when(counts["n_words"] < MIN_WORDS, "too short").when(
        is_repetitive, "too repetitive"
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules to reject documents that pass the fixed rules but are labelled 0 in ``labels(doc_id, quality)``.

    Trains on the features of at most ``max_training_rows`` labelled documents, sampled by id hash. Label rows with
    nulls are dropped, and conflicting labels resolve to the minimum. Returns no rules if there are no labels.
    """
    deduped_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .min("quality")
    )
    sample = (
        deduped_labels.toDF("doc_id", "quality")
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    with_counts = with_columns_evaluated_once(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id"),
        counts=text_counts(),
    )
    features = _compute_statistics(col("counts"))
    examples = with_counts.filter(
        _base_rejection_reason(col("counts")).isNull()
    ).select(xxhash64("doc_id", "counts").alias("draw"), "quality", *features.values())
    rows = examples.orderBy("draw").limit(max_training_rows).collect()
    _, quality, *feature_values = (
        np.array(rows, float).reshape(len(rows), len(examples.columns)).T
    )
    return learn_rules(dict(zip(features, feature_values)), quality == 0)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the :func:`text_counts` fields, ``base_failed``, ``kept`` and ``reason`` (the first rejecting rule).

    Each row is evaluated independently on its full text, without a shuffle. Null or empty text has no words and fails
    the fixed rules. All rows are preserved, including duplicates, and existing columns with these names are
    overwritten. Empty input produces empty output.
    """
    temp_col = temp_column_name()
    counts = col(temp_col)
    base_reason = _base_rejection_reason(counts)
    reason = coalesce(base_reason, first_match(rules, _compute_statistics(counts)))
    with_counts = with_result_columns(
        with_columns_evaluated_once(docs, **{temp_col: text_counts()}), counts
    )
    result_columns = {
        "base_failed": base_reason.isNotNull(),
        "kept": reason.isNull(),
        "reason": reason,
    }
    return with_counts.withColumns(result_columns).drop(temp_col)
