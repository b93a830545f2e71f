"""Queries on stored geometries and object locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from embank.conventions import DEFECT, SECTION, STRUCTURES, TREE_STAND
from embank.operators import (
    groups,
    hierarchy,
    layers,
    recovery,
    shapes,
    spatial,
    stretches,
)
from embank.queries.snapshot import Snapshot
from embank.sources.scratch import stage


def _load_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.wide(snapshot.spatial, ["geometry"])


def normalize_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored geometry and normalize it to a canonical form."""
    return shapes.normalize_shapes(_load_geometries(spark, data_dir))


def measure_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, area and type of each valid stored geometry."""
    measured = shapes.with_shape(_load_geometries(spark, data_dir)).dropna(
        subset="kind"
    )
    return measured.select("tenant", "cls", "_id", "length_m", "area_m2", "kind")


def geometry_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geometries by type in each tenant's tables to determine which layers are required."""
    return layers.count_geometry_kinds(_load_geometries(spark, data_dir))


def surveyed_position_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offsets between surveyed positions and stored geometries to detect faulty readings."""
    snapshot = Snapshot(spark, data_dir)
    return shapes.compute_position_offsets(
        snapshot.wide(snapshot.spatial, shapes.COLUMNS)
    )


def locate_defects_on_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defect's distance along and offset from its section (linear referencing)."""
    records = Snapshot(spark, data_dir).wide(
        [DEFECT, SECTION], ["linearid", *shapes.ANCHOR_COLUMNS]
    )
    return spatial.locate_defects(stage(records))


def nearest_section_for_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest section within 500 metres for each object with a broken section reference."""
    snapshot = Snapshot(spark, data_dir)
    assets = stage(
        snapshot.wide(
            snapshot.asset_classes, [*hierarchy.COLUMNS, *shapes.ANCHOR_COLUMNS]
        )
    )
    orphans = hierarchy.find_orphans(hierarchy.link_objects(assets, snapshot.spatial))
    return spatial.find_nearest_sections(
        orphans.filter(col("broken_link") == "section"), assets
    )


def defects_in_vegetation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find defects located within tree stands."""
    return spatial.find_defects_in_stands(
        stage(
            Snapshot(spark, data_dir).wide([DEFECT, TREE_STAND], shapes.ANCHOR_COLUMNS)
        )
    )


def defects_on_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join defects to the crests and slopes they overlap, based on distances along a section."""
    return stretches.join_defects_to_structures(
        Snapshot(spark, data_dir).wide([DEFECT, *STRUCTURES], stretches.COLUMNS)
    )


def connected_section_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connected sections into continuous lines to reveal gaps in a levee."""
    return groups.group_connected_sections(
        Snapshot(spark, data_dir).wide([SECTION], ["geometry"])
    )


def recover_missing_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct missing or invalid geometries from each object's recorded distances along its section."""
    snapshot = Snapshot(spark, data_dir)
    return recovery.recover_shapes(
        stage(snapshot.wide(snapshot.spatial, recovery.COLUMNS))
    )
