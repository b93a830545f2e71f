"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents, reshuffled for every epoch. A document's virtual finish time is the cumulative
size of its queue up to and including it, divided by the source's target. Scheduling documents by finish time keeps
every prefix of the mix close to the target proportions, and the mix ends when the budget is exhausted.
"""

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from embank.llm.frames import (
    document_key,
    pack_other_columns,
    temp_column_name,
    sanitize_text,
    with_result_columns,
    split_words,
)
from embank.operators.ordering import (
    first_per_key,
    sort_and_slice,
    with_running_aggregate,
)
from embank.operators.skew import join_salted
from embank.session import apply_tuning_defaults
from embank.sources.scratch import stage


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that preserves its sort order, with nulls last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("null")).alias(
        "queue"
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, allocating ``budget`` according to ``weights(source, weight)``.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed among the others. Sources
    saturate in ascending order of cap / weight. The ratio of remaining budget to remaining weight rises while they
    saturate and falls afterwards, so its maximum is the allocation per unit of weight for all unsaturated sources.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and there must be at least one epoch"
        )
    weight = col("weight")
    cap = max_epochs * col("source_size")
    source_weights = (
        weights.filter(weight > 0)
        .groupBy(_source_key())
        .agg(F.sum(weight).cast("double").alias("weight"))
    )
    weighted = sizes.select("*", _source_key()).join(source_weights, "queue", "left")
    ordered = sort_and_slice(weighted, [], [(cap / weight).asc_nulls_last(), "queue"])
    running_totals = with_running_aggregate(
        with_running_aggregate(ordered, [], "spent", "sum", cap),
        [],
        "later",
        "sum",
        weight,
        following=True,
    )
    rate = (
        running_totals.agg(
            F.max((budget - zeroifnull("spent")) / (weight + zeroifnull("later")))
        ).first()[0]
        or 0.0
    )
    return ordered.select(
        *sizes.columns, least(cap, rate * zeroifnull(weight)).alias("target")
    )


def _row_key(docs: DataFrame) -> Column:
    """Return a key that matches only for rows that are equal in every column."""
    other_columns_hash = xxhash64(to_json(pack_other_columns(docs, "text")))
    return struct(document_key().alias("document"), other_columns_hash.alias("others"))


@dataclasses.dataclass(frozen=True)
class Mix:
    """A sampling schedule: which documents are sampled, how often and in which order."""

    _docs: DataFrame
    _queued: DataFrame
    _served: DataFrame

    def report(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` per input row; ``taken`` sums size over repeats."""
        sampled_sizes = self._served.groupBy("row").agg(F.sum("size").alias("taken"))
        joined = self._queued.join(sampled_sizes, "row", "left").fillna({"taken": 0})
        return joined.select(
            "key.document.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per time it is sampled, with its ``epoch`` and its ``start`` offset in the mix.

        Input columns with these two names are replaced.
        """
        key_col = temp_column_name()
        position_col = temp_column_name()
        keyed = self._docs.withColumn(key_col, _row_key(self._docs))
        schedule = self._served.select(
            col("key").alias(key_col), struct("epoch", "start").alias(position_col)
        )
        sampled = join_salted(
            schedule, first_per_key(keyed, [key_col], "doc_id"), [key_col], position_col
        )
        return with_result_columns(sampled, col(position_col)).drop(
            key_col, position_col
        )


class SourceMixer:
    """Mixes documents ``(doc_id, text, source, ...)`` in any proportions, computing their sizes only once.

    ``size`` is the document size expression and defaults to the word count. ``sizes(source, source_size)`` holds the
    total per source. Null is treated as a source of its own.
    """

    def __init__(self, docs: DataFrame, size: Column | None = None):
        apply_tuning_defaults(docs.sparkSession)
        size = F.size(split_words(sanitize_text())) if size is None else size
        self._docs = docs
        self._measured = stage(
            docs.select(
                monotonically_increasing_id().alias("row"),
                _row_key(docs).alias("key"),
                col("source").cast("string"),
                greatest(size.cast("bigint"), lit(0)).alias("size"),
            )
        )
        self.sizes = stage(
            self._measured.groupBy("source").agg(F.sum("size").alias("source_size"))
        )

    def mix(
        self, weights: DataFrame, budget: float, max_epochs: int = 1, seed: int = 0
    ) -> Mix:
        """Sample documents by ``weights(source, weight)`` to a total size of ``budget``, limited by ``max_epochs``.

        Documents are never split, so a source misses its target by about one document. Documents of size zero, such as
        null and empty texts, and sources without a positive weight are never sampled. Duplicate rows and rows with null
        or duplicate ids count as separate documents. Ties in finish time are broken by ascending source, and the same
        seed gives the same mix regardless of input partitioning. An empty table gives an empty mix.

        Only sizes and keys are sorted, using range partitioning, so one large source is spread over many tasks.
        """
        targets = compute_source_targets(
            self.sizes, weights, budget, max_epochs
        ).select(_source_key(), "source_size", "target")
        with_targets = join_salted(
            self._measured.select("*", _source_key()), targets, ["queue"], "row"
        )
        epochs = sequence(lit(1), ceil(col("target") / col("source_size")).cast("int"))
        doc_epochs = with_targets.filter("size > 0 AND target > 0").withColumn(
            "epoch", explode(epochs)
        )
        with_sort_key = doc_epochs.withColumn(
            "draw", xxhash64(lit(seed), "epoch", "key.document")
        )
        with_offsets = _with_start_offset(
            with_sort_key, ["queue"], ["epoch", "draw", "key", "row"]
        )
        finish_time = (col("start") + col("size")) / col("target")
        with_finish_time = with_offsets.select(
            "row", "key", "queue", "epoch", "size", finish_time.alias("finish")
        )
        schedule = _with_start_offset(with_finish_time, [], ["finish", "queue"])
        return Mix(
            self._docs,
            with_targets,
            schedule.filter(col("start") + col("size") / 2 <= budget),
        )


def _with_start_offset(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    """Add ``start``, the cumulative size of the preceding rows in each group."""
    sliced = sort_and_slice(df, group_cols, order_cols)
    return with_running_aggregate(
        sliced, group_cols, "start", "sum", col("size")
    ).fillna({"start": 0})
