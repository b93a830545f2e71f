"""Extract collocations by set-oriented mining of occurrence relations (SETM; Houtsma and Swami, 1995).

The *occurrence relation* for an n-gram length records which phrase starts at each position. A *position* is a word
index with a gap between text segments, so two positions are consecutive only for adjacent words in the same segment.
Each length is processed in three steps:

1. Group and count the persisted relation in Spark to find the frequent phrases.
2. Semi-join the relation with those phrases to keep only their occurrences.
3. Merge join the result with itself, offset by one position, to get the relation for the next length. This pruning is
   lossless: a phrase is no more frequent than its *head* (all but the last word) or its *tail* (all but the first).

A relation is stored in *runs*: the occurrences from a few megabytes of text, sorted by position and dictionary-encoded.
Segments never span runs, so the merge join needs neither a shuffle nor a sort. A phrase contributes one row per run to
aggregations and joins however often it occurs there, so common words do not cause skew. Phrases are identified by
unique ids, never by hashes.
"""

import dataclasses
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    arrays_zip,
    call_function,
    col,
    collect_list,
    desc,
    element_at,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
)

from embank.llm.buffers import as_lists, encode_varints, decode_varints
from embank.llm.frames import sanitize_text
from embank.llm.terms import TermIndex, build_byte_mask, iter_text_blocks
from embank.operators.ordering import number_rows
from embank.session import apply_tuning_defaults
from embank.sources.scratch import stage, stage_until_released

UNDETERMINED_LANGUAGE = "und"
RUN_BYTES = 4 * 1024 * 1024
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Punctuation and line breaks end a segment; spaces and tabs only end a word.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_DELIMITERS = b" \t"

# Maximum size of a frequent phrase excluding string data: its id plus two ids or offsets.
_FIXED_BYTES = 24
_WORD_RUN_SCHEMA = "lang string, n_words bigint, steps binary, entries binary, word array<string>, n array<bigint>"
_PHRASE_RUN_SCHEMA = "steps binary, entries binary, head array<bigint>, tail array<bigint>, n array<bigint>"


@dataclasses.dataclass(frozen=True)
class MiningSettings:
    """Thresholds and tuning options for collocation mining.

    Candidates have two to ``max_words`` words and occur at least ``min_count`` times in their language. A candidate is
    dropped as subsumed if a longer one containing it accounts for at least ``absorbed_percent`` of its occurrences.

    The other settings do not affect the result. ``run_bytes`` controls the amount of work per task, and the semi-join
    falls back to shuffling the runs if the frequent phrases of one length exceed ``max_broadcast_bytes``.
    """

    min_count: int = 100
    max_words: int = 5
    absorbed_percent: int = 100
    run_bytes: int = RUN_BYTES
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    def __post_init__(self):
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError(
                "A collocation has at least two words and occurs at least once"
            )


def _encode_run(
    positions: np.ndarray, entries: np.ndarray, **dictionary
) -> dict[str, pa.Array]:
    """Encode a run as one row: deltas of sorted positions, their dictionary indices, and the dictionary with counts."""
    dictionary["n"], offsets = np.bincount(entries), np.array([0, len(positions)])
    row = {
        "steps": encode_varints(np.diff(positions, prepend=0), offsets),
        "entries": encode_varints(entries, offsets),
    }
    return row | {
        name: as_lists(values, [0, len(values)]) for name, values in dictionary.items()
    }


def _build_word_runs(docs: DataFrame, run_bytes: int) -> DataFrame:
    """Build the unigram occurrence relation, with a single language per run."""
    separators = build_byte_mask(_SEGMENT_DELIMITERS + _WORD_DELIMITERS)
    segment_ends = build_byte_mask(_SEGMENT_DELIMITERS)

    def build_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_language = (
            rows.filter(pc.equal(rows["lang"], lang))
            for rows in batches
            for lang in rows["lang"].unique()
        )
        for block in iter_text_blocks(by_language, run_bytes):
            words = TermIndex(block["text"], separators)
            if n_words := len(words.numbers):
                positions = (
                    np.arange(n_words) + words.rows + words.marks_before(segment_ends)
                )
                run = _encode_run(positions, words.numbers, word=words.vocabulary)
                yield pa.record_batch(
                    {"lang": block["lang"][:1], "n_words": [n_words], **run}
                )

    lang = when(isnull("lang"), UNDETERMINED_LANGUAGE).otherwise(sanitize_text("lang"))
    return docs.select(lang.alias("lang"), sanitize_text().alias("text")).mapInArrow(
        build_runs, _WORD_RUN_SCHEMA
    )


def _explode_dictionaries(runs: DataFrame, key: list[str]) -> DataFrame:
    """Explode each run's dictionary into ``(run, entry, n, *key)`` rows."""
    array_cols = [name for name in (*key, "n") if name != "lang"]
    entries = runs.select(
        "*", posexplode_outer(arrays_zip(*array_cols)).alias("entry", "fields")
    )
    return entries.withColumns(
        {name: col("fields")[name] for name in array_cols}
    ).select("run", "entry", "n", *key)


def _find_frequent_keys(runs: DataFrame, key: list[str], min_count: int) -> DataFrame:
    """Return the keys that occur at least ``min_count`` times, each with its ``count`` and a ``phrase`` id."""
    counts = (
        _explode_dictionaries(runs, key).groupBy(*key).agg(F.sum("n").alias("count"))
    )
    return stage(
        counts.filter(col("count") >= min_count).withColumn(
            "phrase", monotonically_increasing_id()
        )
    )


def _merge_join(
    frequent_entries: Callable[[pa.RecordBatch], pa.Table],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter each run to occurrences of its frequent ``(entry, phrase)`` pairs and self-join on adjacent positions."""
    for run in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        positions = np.cumsum(decode_varints(run["steps"])[0], dtype=np.int64)
        entries = decode_varints(run["entries"])[0]
        entry_ids, phrases = (
            column.to_numpy()
            for column in frequent_entries(run).select(["entry", "phrase"]).columns
        )
        entry_to_index = np.full(entries.max() + 1, -1)
        entry_to_index[entry_ids] = np.arange(len(entry_ids))
        indices = entry_to_index[entries]
        positions = positions[indices >= 0]
        indices = indices[indices >= 0]
        # Both sides are the same sorted relation, so the only row that can match is the next one.
        matched = np.flatnonzero(positions[1:] == positions[:-1] + 1)
        if len(matched):
            pairs, entries = np.unique_inverse(
                indices[matched] * len(entry_ids) + indices[matched + 1]
            )
            heads, tails = np.divmod(pairs, len(entry_ids))
            yield pa.record_batch(
                _encode_run(
                    positions[matched],
                    entries,
                    head=phrases[heads],
                    tail=phrases[tails],
                )
            )


def _extend_by_broadcast(
    runs: DataFrame, key: list[str], frequent: DataFrame
) -> DataFrame:
    """Build the next length's occurrence relation when the frequent phrases are small enough to broadcast."""
    broadcast = runs.sparkSession.sparkContext.broadcast(
        frequent.select(*key, "phrase").toArrow().combine_chunks()
    )

    def frequent_entries(run: pa.RecordBatch) -> pa.Table:
        entry_ids = np.arange(len(run[key[-1]][0]))
        columns = (
            (
                pa.repeat(run[name][0], len(entry_ids))
                if name == "lang"
                else run[name].flatten()
            )
            for name in key
        )
        dictionary = pa.table([*columns, entry_ids], [*key, "entry"])
        return dictionary.join(
            broadcast.value, key, join_type="inner", use_threads=False
        )

    return runs.drop("n").mapInArrow(
        partial(_merge_join, frequent_entries), _PHRASE_RUN_SCHEMA
    )


def _extend_by_shuffle(
    runs: DataFrame, key: list[str], frequent: DataFrame
) -> DataFrame:
    """Build the next length's occurrence relation with a shuffle join, for any number of frequent phrases."""

    def frequent_entries(run: pa.RecordBatch) -> pa.Table:
        return pa.Table.from_struct_array(run["frequent"].flatten())

    grouped_entries = (
        _explode_dictionaries(runs, key).join(frequent, key).groupBy("run")
    )
    frequent_by_run = grouped_entries.agg(
        collect_list(struct("entry", "phrase")).alias("frequent")
    )
    joined = runs.select("run", "steps", "entries").join(
        frequent_by_run.hint("merge"), "run"
    )
    return joined.mapInArrow(partial(_merge_join, frequent_entries), _PHRASE_RUN_SCHEMA)


def _iter_frequent_ngrams(
    docs: DataFrame, settings: MiningSettings
) -> Iterator[DataFrame]:
    """Yield the frequent words with their language's word count ``n``, then the frequent phrases of each length."""
    run_id = monotonically_increasing_id()
    key = ["lang", "word"]
    runs, release = stage_until_released(
        _build_word_runs(docs, settings.run_bytes).withColumn("run", run_id)
    )
    frequent = _find_frequent_keys(runs, key, settings.min_count)
    yield frequent.join(
        stage(runs.groupBy("lang").agg(F.sum("n_words").alias("n"))), "lang"
    )
    for _ in range(1, settings.max_words):
        string_sizes = (
            octet_length(name)
            for name, sql_type in frequent.dtypes
            if sql_type == "string"
        )
        if not (
            size := frequent.agg(F.sum(sum(string_sizes, lit(_FIXED_BYTES)))).first()[0]
        ):
            break
        extended = (
            _extend_by_broadcast
            if size <= settings.max_broadcast_bytes
            else _extend_by_shuffle
        )(runs, key, frequent)
        release_previous, key = release, ["head", "tail"]
        runs, release = stage_until_released(extended.withColumn("run", run_id))
        release_previous()
        frequent = _find_frequent_keys(runs, key, settings.min_count)
        yield frequent
    release()


def _resolve_phrases(frequent: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Join phrases to their heads and tails to get ``words`` and prefix/suffix counts (``beginnings``/``endings``)."""
    heads = previous_level.select(
        col("phrase").alias("head"), "lang", "words", "beginnings", "n"
    )
    tails = previous_level.select(
        col("phrase").alias("tail"), element_at("words", -1).alias("last"), "endings"
    )
    return (
        frequent.join(heads, "head")
        .join(tails, "tail")
        .select(
            "phrase",
            "lang",
            array_append("words", col("last")).alias("words"),
            "count",
            array_append("beginnings", col("count")).alias("beginnings"),
            array_prepend("endings", col("count")).alias("endings"),
            "n",
        )
    )


def find_frequent_phrases(
    docs: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return ``(lang, words, count, beginnings, endings, n)`` for each frequent word or phrase in ``docs(text, lang)``.

    ``beginnings[k]`` is the count of the prefix ``words[: k + 1]``, and ``endings[k]`` is the count of the suffix
    ``words[k:]``. ``n`` is the language's total word count. See :func:`find_collocations` for tokenization rules.
    """
    apply_tuning_defaults(docs.sparkSession)
    unigrams, *ngrams = _iter_frequent_ngrams(docs, settings)
    initial_counts = (array("count").alias(name) for name in ("beginnings", "endings"))
    levels = [
        unigrams.select(
            "phrase",
            "lang",
            array("word").alias("words"),
            "count",
            *initial_counts,
            "n",
        )
    ]
    for frequent in ngrams:
        levels.append(stage(_resolve_phrases(frequent, levels[-1])))
    return reduce(DataFrame.union, levels).drop("phrase")


def association_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """Return the lift in thousandths, ``floor(1000 * a * n / (left * right))``. Products stay exact beyond 64 bits."""
    a, n, left, right = (count.cast("decimal(19,0)") for count in (a, n, left, right))
    return call_function("div", 1000 * a * n, left * right)


def find_collocations(
    docs: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return ``(lang, rank, phrase, a, l, r, n, score)`` for each non-subsumed candidate in ``docs(text, lang)``.

    ``a`` is the phrase count, including overlaps. The two-way split with the lowest :func:`association_score` gives the
    ``score`` and the left and right counts ``l`` and ``r``; ties go to the earliest split. Phrases are ranked within
    each language by score descending, then count descending, then byte order.

    Texts are processed in full with ASCII letters lowercased, and no phrase crosses ``.,;:!?`` or a line break. Null or
    empty text has no words, a null language becomes ``und``, and duplicate rows are all counted. Other columns are
    ignored, and empty input gives empty output.
    """
    phrases = find_frequent_phrases(docs, settings).filter(F.size("words") > 1)
    count = col("count")
    length = F.size("words")
    prefix_counts = col("beginnings")
    suffix_counts = col("endings")

    def subphrase(start: int, subphrase_count: Column) -> Column:
        return struct(
            F.slice("words", start, length - 1).alias("words"),
            subphrase_count.alias("part_count"),
        )

    def score_split(k: Column) -> Column:
        left = prefix_counts[k - 1]
        right = suffix_counts[k]
        score = association_score(count, col("n"), left, right)
        return struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    # Checking one-word extensions is enough: any phrase that subsumes another contains one that also subsumes it.
    parts = phrases.select(
        "lang",
        count,
        inline(
            array(
                subphrase(1, prefix_counts[length - 2]), subphrase(2, suffix_counts[1])
            )
        ),
    )
    subsumed = parts.filter(
        100 * count >= settings.absorbed_percent * col("part_count")
    )
    weakest_split = array_min(transform(sequence(lit(1), length - 1), score_split))
    remaining = phrases.join(subsumed, ["lang", "words"], "left_anti").withColumn(
        "cut", weakest_split
    )
    phrase = array_join("words", " ").alias("phrase")
    scored = remaining.select(
        "lang", phrase, count.alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )
    ranked = number_rows(scored, ["lang"], [desc("score"), desc("a"), "phrase"], "rank")
    return ranked.select("lang", "rank", *scored.columns[1:])
