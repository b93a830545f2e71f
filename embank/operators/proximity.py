"""Exact distance-based clustering that avoids pairwise point comparisons in dense areas.

Points are snapped to grid cells small enough that any two points in a cell are neighbours. Clusters are then unions of
cells, so only the connectivity between cells needs to be computed.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    greatest,
    hypot,
    inline,
    lit,
    rint,
    struct,
    try_divide,
)

from embank.functions.planar import distance
from embank.operators.components import connected_components
from embank.operators.grid import join_within_radius
from embank.operators.ordering import with_group_totals
from embank.operators.skew import join_salted
from embank.sources.scratch import stage

# A cell with more distinct locations than this is dense. Two dense cells are never compared point by point.
DENSE_CELL_THRESHOLD = 32

_LOCATION_KEY = ["tenant", "x", "y"]
_CELL_KEY = ["tenant", "cell"]


def grid_cell_id(radius: float) -> Column:
    """Return the grid cell id for ``x`` and ``y``. The cell size is a power of two, so the division is exact."""
    cell_size = 2.0 ** math.floor(math.log2(radius / 1.5))
    # Adding zero normalises -0.0 to 0.0; otherwise the same cell would have two ids.
    return concat_ws(" ", *(rint(col(axis) / cell_size) + 0.0 for axis in "xy")).alias(
        "cell"
    )


def _cell_pair() -> list[Column]:
    return [col("tenant"), col("probe.cell").alias("a"), col("target.cell").alias("b")]


def _compute_bounding_boxes(locations: DataFrame) -> DataFrame:
    """Compute the minimum bounds of each ``box``, with a representative location in ``x`` and ``y``."""
    bounds = [
        agg_fn(axis).alias(f"{name}_{axis}")
        for name, agg_fn in (("min", F.min), ("max", F.max))
        for axis in "xy"
    ]
    boxes = locations.groupBy(*_CELL_KEY, "parent", "box").agg(
        *bounds, F.min(struct("x", "y")).alias("witness")
    )
    return boxes.select("*", "witness.*").drop("witness")


def _split(locations: DataFrame, boxes: DataFrame) -> DataFrame:
    """Filter to the locations in ``boxes`` and subdivide each box so its extremes fall in different child boxes."""
    bucket_indices = (
        floor(
            4
            * try_divide(
                col(axis) - col(f"min_{axis}"), col(f"max_{axis}") - col(f"min_{axis}")
            )
        )
        for axis in "xy"
    )
    with_bounds = locations.join(
        boxes.select("tenant", "box", "min_x", "min_y", "max_x", "max_y"),
        ["tenant", "box"],
    )
    return with_bounds.select(
        *_LOCATION_KEY,
        "cell",
        col("box").alias("parent"),
        concat_ws("/", "box", *bucket_indices).alias("box"),
    )


def _find_dense_cell_edges(locations: DataFrame, radius: float) -> list[DataFrame]:
    """Find edges between dense cells by iteratively refining pairs of bounding boxes.

    A pair is resolved when its representative points are within the radius or its bounds are further apart than that.
    Only boxes in unresolved pairs are subdivided, and a pair of single locations always resolves.
    """
    probe, target = col("probe"), col("target")
    gaps = (
        greatest(probe[low] - target[high], target[low] - probe[high], lit(0.0))
        for low, high in (("min_x", "max_x"), ("min_y", "max_y"))
    )
    is_candidate = hypot(*gaps) <= radius
    is_connected = distance(probe, target) <= radius
    locations = locations.withColumns({"parent": col("cell"), "box": col("cell")})
    boxes = _compute_bounding_boxes(locations)
    pairs = join_within_radius(boxes, boxes, 3 * radius).filter(
        probe["cell"] < target["cell"]
    )
    edge_dfs = []
    while True:
        pairs = stage(pairs.filter(is_candidate).select(*_cell_pair(), probe, target))
        edge_dfs.append(pairs.filter(is_connected).select("tenant", "a", "b"))
        unresolved = stage(pairs.join(edge_dfs[-1], ["tenant", "a", "b"], "left_anti"))
        if unresolved.isEmpty():
            return edge_dfs
        locations = stage(
            _split(
                locations,
                unresolved.select("tenant", inline(array(probe, target))).distinct(),
            )
        )
        boxes = _compute_bounding_boxes(locations)
        pairs = unresolved.select(
            "tenant",
            probe["box"].alias("probe_parent"),
            target["box"].alias("target_parent"),
        )
        for side in ("probe", "target"):
            box_struct = struct(*boxes.drop("tenant").columns).alias(side)
            child_boxes = boxes.select(
                "tenant", col("parent").alias(f"{side}_parent"), box_struct
            )
            pairs = pairs.join(child_boxes, ["tenant", f"{side}_parent"])


def find_cell_edges(
    locations: DataFrame, radius: float, dense_threshold: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Return edges ``(tenant, a, b)`` between cells that have a pair of the distinct ``locations`` within ``radius``."""
    locations = locations.select(*_LOCATION_KEY, "cell")
    dense_cells = stage(
        locations.groupBy(*_CELL_KEY).count().filter(col("count") > dense_threshold)
    )
    if dense_cells.isEmpty():
        return join_within_radius(locations, locations, radius).select(*_cell_pair())
    sparse_edges = join_within_radius(
        locations.join(dense_cells, _CELL_KEY, "left_anti"), locations, radius
    ).select(*_cell_pair())
    return reduce(
        DataFrame.unionByName,
        _find_dense_cell_edges(
            locations.join(dense_cells, _CELL_KEY, "left_semi"), radius
        ),
        sparse_edges,
    )


def _mark_core_points(
    locations: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Add ``is_core``. Neighbours are counted only for locations whose own cell has too few points to qualify."""
    with_counts = with_group_totals(
        locations, _CELL_KEY, ["x", "y"], population=("sum", "weight")
    )
    in_core_cell = col("population") > min_neighbours
    flagged = (
        join_within_radius(
            with_counts.filter(~in_core_cell).drop("population"),
            locations.select(*_LOCATION_KEY, "weight"),
            radius,
        )
        .groupBy("tenant", "probe")
        .agg((F.sum("target.weight") > min_neighbours).alias("is_core"))
        .select("tenant", "probe.*", "is_core")
    )
    return flagged.unionByName(
        with_counts.filter(in_core_cell).select(
            *locations.columns, lit(True).alias("is_core")
        )
    )


def cluster_by_density(
    points: DataFrame,
    radius: float,
    min_neighbours: int,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Run DBSCAN on ``points(tenant, _id, x, y)`` and return ``(tenant, _id, role, cluster_id, cluster_size)``.

    A cluster's id is the minimum ``_id`` of its core points. A border point takes the minimum cluster id among the core
    points within ``radius``.
    """
    points = stage(points.select(*_LOCATION_KEY, "_id"))
    locations = points.groupBy(*_LOCATION_KEY).agg(
        count("*").alias("weight"), F.min("_id").alias("least_id")
    )
    locations = stage(
        _mark_core_points(
            stage(locations.select("*", grid_cell_id(radius))), radius, min_neighbours
        )
    )
    cores = locations.filter("is_core")

    labels = connected_components(
        find_cell_edges(cores, radius, dense_threshold)
    ).withColumnRenamed("node", "cell")
    cores = stage(
        cores.join(labels, _CELL_KEY, "left").withColumn(
            "component", coalesce("component", "cell")
        )
    )
    cores = stage(
        with_group_totals(
            cores, ["tenant", "component"], ["x", "y"], cluster_id=("min", "least_id")
        )
    )
    borders = (
        join_within_radius(
            locations.filter(~col("is_core")).select(*_LOCATION_KEY, "weight"),
            cores.select(*_LOCATION_KEY, "cluster_id"),
            radius,
        )
        .groupBy("tenant", "probe")
        .agg(F.min("target.cluster_id").alias("cluster_id"))
        .select("tenant", "probe.*", "cluster_id", lit("border").alias("role"))
    )
    members = stage(
        borders.unionByName(
            cores.select(
                *_LOCATION_KEY, "weight", "cluster_id", lit("core").alias("role")
            )
        )
    )
    with_sizes = with_group_totals(
        members, ["tenant", "cluster_id"], ["x", "y"], cluster_size=("sum", "weight")
    )
    role = coalesce("role", lit("noise")).alias("role")
    labelled = join_salted(points, with_sizes, _LOCATION_KEY, "_id", how="left")
    return labelled.select("tenant", "_id", role, "cluster_id", "cluster_size")
