"""Join and merge stretches: the closed intervals that objects occupy along a section, in metres."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    struct,
    when,
)

from embank.conventions import DEFECT, SECTION, STRUCTURES
from embank.functions.binding import with_columns_evaluated_once
from embank.functions.text import as_number
from embank.operators.defects import SECTION_KEY, is_open
from embank.operators.grid import join_points_to_boxes
from embank.operators.ordering import sort_and_slice, with_running_aggregate
from embank.operators.records import of_class
from embank.sources.scratch import stage

COLUMNS = ("linearid", "prdebut", "prfin")


def with_stretch(records: DataFrame) -> DataFrame:
    """Replace ``prdebut`` and ``prfin`` with the bounds ``min_m`` and ``max_m``; null if the start is not numeric."""
    parsed = with_columns_evaluated_once(
        records, start=as_number(col("prdebut")), end=as_number(col("prfin"))
    )
    has_start = isnotnull("start")
    bounds = {
        "min_m": when(has_start, least("start", "end")),
        "max_m": when(has_start, greatest("start", "end")),
    }
    return parsed.withColumns(bounds).drop("prdebut", "prfin", "start", "end")


def join_defects_to_structures(records: DataFrame) -> DataFrame:
    """Join defects to the crests and slopes they overlap or touch on the same section, with the overlap length.

    When two intervals intersect, one starts inside the other. A range join of start points to intervals therefore
    finds each pair once, without comparing objects that are far apart on a long section.
    """
    stretches = with_stretch(of_class(records, DEFECT, *STRUCTURES)).dropna(
        subset=["linearid", "min_m"]
    )
    stretches = stage(
        stretches.select("tenant", "linearid", "cls", "_id", "min_m", "max_m")
    )
    join_key = ["tenant", "linearid"]
    is_defect = col("cls") == DEFECT
    payload = struct("_id", "cls", "max_m")
    starts = stretches.select(
        *join_key,
        is_defect.alias("defect_is_later"),
        col("min_m").alias("m"),
        payload.alias("later")
    )
    intervals = stretches.select(
        *join_key,
        (~is_defect).alias("defect_is_later"),
        "min_m",
        "max_m",
        payload.alias("earlier")
    )
    pairs = join_points_to_boxes(
        starts, intervals, [*join_key, "defect_is_later"], ["m"], finest_cell=1.0
    )
    defect_is_later = col("defect_is_later")
    later = col("later")
    earlier = col("earlier")
    defect = when(defect_is_later, later).otherwise(earlier)
    structure = when(defect_is_later, earlier).otherwise(later)
    return pairs.filter(defect_is_later | (col("m") > col("min_m"))).select(
        "tenant",
        defect["_id"].alias("defect_id"),
        structure["_id"].alias("structure_id"),
        structure["cls"].alias("structure_cls"),
        (least(later["max_m"], earlier["max_m"]) - col("m")).alias("overlap_m"),
    )


def merge_stretches(stretches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's overlapping or touching stretches into *reaches*.

    Returns ``(*group_cols, from_m, n_stretches, to_m)``. A new reach begins whenever a stretch starts after the
    maximum end of all preceding stretches.
    """
    start = col("min_m")
    starts = stretches.groupBy(*group_cols, "min_m").agg(
        F.max("max_m").alias("max_m"), count("*").alias("n")
    )
    with_bounds = with_running_aggregate(
        sort_and_slice(starts, group_cols, [start]),
        group_cols,
        "reached",
        "max",
        col("max_m"),
    )
    new_reach_start = when(isnull("reached") | (start > col("reached")), start)
    with_bounds = with_running_aggregate(
        with_bounds, group_cols, "began_at", "max", new_reach_start
    )
    reaches = with_bounds.groupBy(
        *group_cols, coalesce(new_reach_start, "began_at").alias("from_m")
    )
    return reaches.agg(F.sum("n").alias("n_stretches"), F.max("max_m").alias("to_m"))


def merge_into_reaches(stretches: DataFrame) -> DataFrame:
    """Return the reaches of each section as ``(tenant, section_id, n_stretches, length_m)``."""
    length = (col("to_m") - col("from_m")).alias("length_m")
    return merge_stretches(stretches, SECTION_KEY).select(
        *SECTION_KEY, "n_stretches", length
    )


def compute_open_defect_coverage(records: DataFrame) -> DataFrame:
    """Compute how many metres of each section are covered by open defects, counting overlaps once."""
    stretches = with_stretch(of_class(records, DEFECT, SECTION))
    stretches = stage(
        stretches.select(
            "tenant",
            "cls",
            "_id",
            "linearid",
            "min_m",
            "max_m",
            is_open().alias("is_open"),
        )
    )
    open_defects = (
        of_class(stretches, DEFECT)
        .filter("is_open")
        .dropna()
        .withColumnRenamed("linearid", "section_id")
    )
    sections = of_class(stretches, SECTION).withColumnRenamed("_id", "section_id")
    coverage = (
        merge_into_reaches(open_defects)
        .groupBy(*SECTION_KEY)
        .agg(
            F.sum("n_stretches").alias("n_defects"),
            count("*").alias("n_reaches"),
            F.sum("length_m").alias("covered_m"),
            F.max("length_m").alias("longest_m"),
        )
    )
    return coverage.join(sections, list(SECTION_KEY), "left_semi")
