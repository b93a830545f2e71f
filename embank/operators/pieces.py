"""Split sections into pieces with uniform crest material, slope material and defect urgency.

Stretches with the same label are merged first, and the merged endpoints become the section's cut points. The rest is
derived from running sums along the section, which avoids pairwise object joins and lets a long section span tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    sequence,
    sort_array,
    struct,
    when,
)

from embank.conventions import DEFECT, LINE, SECTION, STRUCTURES
from embank.functions.planar import to_millimetres
from embank.functions.text import extract_code
from embank.operators import defects, shapes, stretches
from embank.operators.defects import SECTION_KEY
from embank.operators.ordering import (
    number_rows,
    sort_and_slice,
    with_running_aggregate,
)
from embank.operators.records import of_class
from embank.operators.skew import join_salted
from embank.sources.scratch import stage

CLASSES = (SECTION, DEFECT, *STRUCTURES)
COLUMNS = ("geometry", "materiauid", *stretches.COLUMNS, *defects.COLUMNS)

_STATE = ("crest_codes", "slope_codes", "urgency")
_CUT_KEY = [*SECTION_KEY, "cut"]


def _stage_section_lengths(records: DataFrame) -> DataFrame:
    lines = shapes.filter_by_kind(of_class(records, SECTION), LINE).withColumnRenamed(
        "_id", "section_id"
    )
    return stage(
        lines.select(*SECTION_KEY, to_millimetres(col("length_m")).alias("length_m"))
    )


def _build_labelled_stretches(records: DataFrame) -> DataFrame:
    """Return the stretches of structures and open defects, with the material code or urgency as ``label``."""
    structures = of_class(records, *STRUCTURES).withColumn(
        "label", nullif(extract_code(col("materiauid")), lit(""))
    )
    rated = defects.with_rating(of_class(records, DEFECT).filter(defects.is_open()))
    labelled = structures.unionByName(
        rated.withColumn("label", col("urgency").cast("string")),
        allowMissingColumns=True,
    )
    located = stretches.with_stretch(labelled).withColumnRenamed(
        "linearid", "section_id"
    )
    endpoints = (
        to_millimetres(col(endpoint)).alias(endpoint) for endpoint in ("min_m", "max_m")
    )
    return stage(
        located.dropna(subset=["section_id", "min_m"]).select(
            *SECTION_KEY, "cls", "label", *endpoints
        )
    )


def _merge_label_intervals(objects: DataFrame, sections: DataFrame) -> DataFrame:
    """Clip stretches to their section and merge them into maximal intervals per class and label."""
    joined = join_salted(
        objects.filter(isnotnull("label")), sections, SECTION_KEY, "min_m", "max_m"
    )
    clipped = joined.withColumns(
        {"min_m": greatest("min_m", lit(0.0)), "max_m": least("max_m", "length_m")}
    )
    return stage(
        stretches.merge_stretches(
            clipped.filter("min_m < max_m"), [*SECTION_KEY, "cls", "label"]
        )
    )


def _build_cut_points(
    sections: DataFrame, intervals: DataFrame, open_defects: DataFrame
) -> DataFrame:
    """Return each ``cut`` index and position ``m``, with counts of defects ``started`` by it and ``ended`` before it."""

    def to_events(df: DataFrame, event: str, *positions: Column | str) -> DataFrame:
        return df.select(
            *SECTION_KEY,
            explode(array(*positions)).alias("m"),
            lit(event).alias("event"),
        )

    events = (
        to_events(sections, "cut", lit(0.0), "length_m")
        .union(to_events(intervals, "cut", "from_m", "to_m"))
        .union(to_events(open_defects, "started", "min_m"))
        .union(to_events(open_defects, "ended", "max_m"))
        .union(to_events(sections, "last", "length_m"))
    )
    event_counts = (
        count_if(col("event") == event).alias(f"{event}_here")
        for event in ("cut", "started", "ended", "last")
    )
    sliced = sort_and_slice(
        events.groupBy(*SECTION_KEY, "m").agg(*event_counts), SECTION_KEY, ["m"]
    )
    for name, increment in {
        "cut": "least(cut_here, 1)",
        "started": "started_here",
        "ended": "ended_here",
    }.items():
        sliced = with_running_aggregate(
            sliced, SECTION_KEY, name, "sum", expr(increment)
        )
    cuts = sliced.filter("cut_here > 0").fillna(0, ["cut", "started", "ended"])
    totals = "started + started_here AS started", "ended", "last_here > 0 AS is_last"
    return stage(cuts.selectExpr(*_CUT_KEY, "m", *totals))


def _compute_interval_states(intervals: DataFrame, cuts: DataFrame) -> DataFrame:
    """Compute the ``state`` between consecutive cut points, omitting ranges with no label."""
    for endpoint in ("from_m", "to_m"):
        cut_indices = cuts.select(
            *SECTION_KEY, col("m").alias(endpoint), col("cut").alias(f"{endpoint}_cut")
        )
        intervals = intervals.join(cut_indices, [*SECTION_KEY, endpoint])

    def get_label(cls: str) -> Column:
        return when(col("cls") == cls, col("label"))

    codes = (
        array_join(sort_array(collect_list(get_label(cls))), ",") for cls in STRUCTURES
    )
    urgency = F.max(get_label(DEFECT).cast("int"))
    state = struct(
        *(value.alias(name) for name, value in zip(_STATE, [*codes, urgency]))
    )
    exploded = intervals.withColumn(
        "cut", explode(sequence("from_m_cut", col("to_m_cut") - 1))
    )
    return stage(exploded.groupBy(*_CUT_KEY).agg(state.alias("state")))


def split_into_uniform_pieces(records: DataFrame) -> DataFrame:
    """Split each line section into maximal pieces with constant crest codes, slope codes and urgency.

    ``records`` must be staged, filtered to :data:`CLASSES` and have :data:`COLUMNS` pivoted. Distances are rounded to
    millimetres. The pieces cover each section exactly, and ``n_open_defects`` counts the open defects touching a piece.
    """
    sections = _stage_section_lengths(records)
    objects = _build_labelled_stretches(records)
    intervals = _merge_label_intervals(objects, sections)
    cuts = _build_cut_points(sections, intervals, of_class(objects, DEFECT))
    states = _compute_interval_states(intervals, cuts)
    previous_states = states.select(
        *SECTION_KEY, (col("cut") + 1).alias("cut"), col("state").alias("earlier")
    )
    cut_states = cuts.join(states, _CUT_KEY, "left").join(
        previous_states, _CUT_KEY, "left"
    )
    boundaries = number_rows(
        cut_states.filter("cut = 0 OR is_last OR NOT state <=> earlier"),
        SECTION_KEY,
        ["m"],
        "piece_no",
    )
    piece_ends = boundaries.selectExpr(
        *SECTION_KEY, "piece_no - 1 AS piece_no", "m AS to_m", "started"
    )
    return (
        boundaries.drop("started")
        .join(piece_ends, [*SECTION_KEY, "piece_no"])
        .select(
            *SECTION_KEY,
            col("piece_no").cast("int"),
            col("m").alias("from_m"),
            "to_m",
            *(coalesce(col("state")[name], lit("")).alias(name) for name in _STATE[:2]),
            "state.urgency",
            (col("started") - col("ended")).alias("n_open_defects"),
        )
    )
