"""Range and distance joins, implemented as equi-joins on grid cells to avoid a cross join within each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    sequence,
    struct,
)

from embank.functions.planar import distance

_LEVEL_RATIO = 4.0


def _explode_cell_range(low: Column, high: Column, cell_size: Column | float) -> Column:
    return explode(sequence(floor(low / cell_size), floor(high / cell_size)))


def join_points_to_boxes(
    points: DataFrame,
    boxes: DataFrame,
    join_keys: Sequence[str],
    axes: Sequence[str],
    finest_cell: float,
) -> DataFrame:
    """Join each point to the boxes that contain it (bounds inclusive) and match it on ``join_keys``.

    For an axis ``x``, points need the column ``x`` and boxes need ``min_x`` and ``max_x``. Each box is assigned to a grid
    level with cells of about its own size, so it overlaps at most three cells per axis. Each point probes one cell at
    every level in use, so no duplicate pairs are produced. ``boxes`` is read twice.
    """
    bounds = {axis: (col(f"min_{axis}"), col(f"max_{axis}")) for axis in axes}
    half_extent = greatest(
        lit(finest_cell), *(high / 2 - low / 2 for low, high in bounds.values())
    )
    indexed_boxes = boxes.withColumn(
        "_level", ceil(log(_LEVEL_RATIO, half_extent / finest_cell))
    )
    levels = [row[0] for row in indexed_boxes.select("_level").distinct().collect()]
    probes = points.withColumn("_level", explode(lit(levels).cast("array<bigint>")))
    cell_size = finest_cell * F.pow(_LEVEL_RATIO, "_level")
    for axis, (low, high) in bounds.items():
        indexed_boxes = indexed_boxes.withColumn(
            f"_cell_{axis}", _explode_cell_range(low, high, cell_size)
        )
        probes = probes.withColumn(f"_cell_{axis}", floor(col(axis) / cell_size))
    cell_keys = ["_level", *(f"_cell_{axis}" for axis in axes)]
    pairs = probes.join(indexed_boxes, [*join_keys, *cell_keys]).drop(*cell_keys)
    for axis, (low, high) in bounds.items():
        pairs = pairs.filter(col(axis).between(low, high))
    return pairs


def join_within_radius(
    probes: DataFrame, targets: DataFrame, radius: float
) -> DataFrame:
    """Return ``(tenant, probe, target)`` for same-tenant pairs whose ``(x, y)`` points are at most ``radius`` apart.

    ``probe`` and ``target`` are structs of the remaining columns. The cost is linear as long as the probes are sparse,
    regardless of target density.
    """
    cell_size = 2.5 * radius
    padded_radius = 1.001 * radius
    for axis in "xy":
        probes = probes.withColumn(
            f"_cell_{axis}",
            _explode_cell_range(
                col(axis) - padded_radius, col(axis) + padded_radius, cell_size
            ),
        )
        targets = targets.withColumn(f"_cell_{axis}", floor(col(axis) / cell_size))
    join_keys = ["tenant", "_cell_x", "_cell_y"]

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *join_keys,
            struct(*(name for name in df.columns if name not in join_keys)).alias(
                alias
            ),
        )

    pairs = pack_as_struct(probes, "probe").join(
        pack_as_struct(targets, "target"), join_keys
    )
    return pairs.filter(distance(col("probe"), col("target")) <= radius).select(
        "tenant", "probe", "target"
    )
