"""Queries on defect status, history and spatial distribution."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from embank.conventions import DEFECT, SECTION, URGENT_LEVEL, WORK
from embank.operators import (
    defects,
    groups,
    hierarchy,
    layers,
    pieces,
    shapes,
    stretches,
)
from embank.queries.snapshot import Snapshot
from embank.sources.scratch import stage

EXPORT_DATE = datetime.date(2025, 12, 31)


def defect_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each defect's current urgency and whether it is still open."""
    snapshot = Snapshot(spark, data_dir)
    return defects.get_current_state(
        snapshot.wide([DEFECT], defects.COLUMNS), snapshot.table("lookup_codes")
    )


def unmapped_urgent_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open, urgent defects that map users cannot see on any layer, with the reason each is excluded."""
    columns = [*hierarchy.COLUMNS, *defects.COLUMNS, "geometry"]
    assets = Snapshot(spark, data_dir).wide([DEFECT, *hierarchy.CLASSES], columns)
    flagged = layers.flag_orphan_placements(
        stage(layers.with_placement(defects.with_state(assets))), [DEFECT]
    )
    is_open_and_urgent = col("is_open") & (col("urgency") >= URGENT_LEVEL)
    unmapped = flagged.filter(is_open_and_urgent & (col("placement") != layers.MAPPED))
    return unmapped.select(
        "tenant", "_id", "designation", "urgency", "rated_on", "placement"
    )


def hierarchy_defect_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up levee length and defect counts by section, levee, system and tenant."""
    columns = ["geometry", *hierarchy.COLUMNS, *defects.COLUMNS]
    return defects.roll_up_hierarchy(
        stage(Snapshot(spark, data_dir).wide([DEFECT, *hierarchy.CLASSES], columns))
    )


def urgency_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize urgency transitions between consecutive inspections, per tenant."""
    return defects.summarize_urgency_transitions(
        Snapshot(spark, data_dir).wide([DEFECT], ["observations"])
    )


def open_defects_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's monthly backlog of open defects."""
    return defects.compute_monthly_backlog(
        Snapshot(spark, data_dir).wide([DEFECT], ["date_debut", "date_fin"])
    )


def section_inspection_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime.date = EXPORT_DATE
) -> DataFrame:
    """Return each section's last inspection date and longest gap without an inspection."""
    snapshot = Snapshot(spark, data_dir)
    inspected_classes = [
        name for name, columns in snapshot.schemas.items() if "observations" in columns
    ]
    return defects.compute_inspection_gaps(
        snapshot.wide([SECTION, *inspected_classes], ["linearid", "observations"]),
        as_of,
    )


def section_defect_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length in metres affected by open defects in each section, counting overlaps once."""
    records = Snapshot(spark, data_dir).wide(
        [DEFECT, SECTION], ["date_fin", *stretches.COLUMNS]
    )
    return stretches.compute_open_defect_coverage(records)


def uniform_section_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each section into segments of uniform materials and urgency, the units assessed in a safety study."""
    return pieces.split_into_uniform_pieces(
        stage(Snapshot(spark, data_dir).wide(pieces.CLASSES, pieces.COLUMNS))
    )


def defect_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects across all tenants on square grids at three resolutions, for overview maps."""
    return defects.build_density_grid(
        Snapshot(spark, data_dir).wide(
            [DEFECT], [*shapes.ANCHOR_COLUMNS, *defects.COLUMNS]
        )
    )


def defect_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby defects into hotspots, regardless of section."""
    return groups.find_hotspots(
        Snapshot(spark, data_dir).wide([DEFECT], shapes.ANCHOR_COLUMNS)
    )


def linked_defect_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked defects and repair works into cases and compute each case's total cost."""
    return groups.group_into_cases(
        Snapshot(spark, data_dir).wide([DEFECT, WORK], groups.CASE_COLUMNS)
    )


def repair_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify completed repairs by their defect's subsequent urgency: lower, unchanged, higher or not reinspected."""
    records = Snapshot(spark, data_dir).wide(
        [DEFECT, WORK], ["prestationids", "desordreids", *defects.COLUMNS]
    )
    return groups.compute_repair_outcomes(stage(records))
