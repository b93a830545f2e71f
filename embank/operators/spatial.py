"""Spatial joins of objects to sections and polygons, and line simplification for small-scale maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from embank.conventions import DEFECT, LINE, POLYGON, SECTION, TREE_STAND
from embank.functions import planar, wkt
from embank.functions.binding import let, with_struct_fields
from embank.functions.kernels import simplify_lines
from embank.operators import shapes
from embank.operators.grid import join_points_to_boxes
from embank.operators.records import RECORD_KEY, of_class
from embank.operators.skew import join_salted
from embank.sources.scratch import stage

_SEGMENTS_PER_CHUNK = 32
# Distances that differ by up to this much can still tie after rounding.
_ROUNDING_SLACK_M = 0.002


def _anchor() -> Column:
    return struct("x", "y")


def _length(segments: Column) -> Column:
    return planar.total(
        transform(segments, lambda segment: planar.distance(segment["a"], segment["b"]))
    )


def _chunk_sections(records: DataFrame) -> DataFrame:
    """Split line sections into chunks of segments, each with its bounding box and length.

    Returns ``(tenant, section_id, runs)``, where ``runs`` is the array of chunks.
    """

    def build_chunk(segments: Column) -> Column:
        bbox = planar.bounding_box(concat(segments["a"], segments["b"]))
        return struct(
            segments.alias("segments"),
            bbox.alias("box"),
            _length(segments).alias("length"),
        )

    def split_into_chunks(segments: Column) -> Column:
        starts = sequence(lit(1), size(segments), lit(_SEGMENTS_PER_CHUNK))
        return transform(
            transform(
                starts, lambda start: F.slice(segments, start, _SEGMENTS_PER_CHUNK)
            ),
            build_chunk,
        )

    chunks = let(
        flatten(transform(planar.paths(col("shape")), planar.segments)),
        split_into_chunks,
    )
    sections = shapes.filter_by_kind(of_class(records, SECTION), LINE)
    return sections.select(
        "tenant", col("_id").alias("section_id"), chunks.alias("runs")
    )


def _nearest_segment(segments: Column) -> Column:
    """Return ``struct<distance_m, segment, along_m>`` for the segment nearest the anchor; ties go to the first."""

    def project_onto_segment(segment: Column, index: Column) -> Column:
        def build_candidate(nearest_point: Column) -> Column:
            distance_m = planar.to_millimetres(
                planar.distance(_anchor(), nearest_point)
            )
            along_m = planar.distance(segment["a"], nearest_point)
            return struct(
                distance_m.alias("distance_m"),
                index.alias("segment"),
                along_m.alias("along_m"),
            )

        return let(
            planar.nearest_on_segment(_anchor(), segment["a"], segment["b"]),
            build_candidate,
        )

    return array_min(transform(segments, project_onto_segment))


def _project_anchor(chunks: Column) -> Column:
    """Project the anchor onto a section as ``struct<distance_m, chainage_m>``, pruning chunks by bounding box."""

    def find_nearest(search_radius: Column) -> Column:
        def find_nearest_in_chunk(chunk: Column, index: Column) -> Column:
            def build_candidate(nearest: Column) -> Column:
                return struct(
                    nearest["distance_m"].alias("distance_m"),
                    index.alias("run"),
                    nearest.alias("best"),
                )

            is_within_radius = (
                planar.box_distance(_anchor(), chunk["box"]) <= search_radius
            )
            return when(
                is_within_radius,
                let(_nearest_segment(chunk["segments"]), build_candidate),
            )

        return array_min(transform(chunks, find_nearest_in_chunk))

    def compute_position(nearest: Column) -> Column:
        preceding_chunks_m = planar.total(F.slice(chunks["length"], 1, nearest["run"]))
        preceding_segments_m = _length(
            F.slice(chunks[nearest["run"]]["segments"], 1, nearest["best"]["segment"])
        )
        chainage = planar.to_millimetres(
            preceding_chunks_m + preceding_segments_m + nearest["best"]["along_m"]
        )
        return struct(
            nearest["distance_m"].alias("distance_m"), chainage.alias("chainage_m")
        )

    chunk_start_distances = transform(
        chunks, lambda chunk: planar.distance(_anchor(), chunk["segments"][0]["a"])
    )
    return let(
        let(array_min(chunk_start_distances) + _ROUNDING_SLACK_M, find_nearest),
        compute_position,
    )


def locate_defects(records: DataFrame) -> DataFrame:
    """Compute each defect's distance from and chainage along its section. ``records`` is read twice, so stage it."""
    defects = stage(
        shapes.with_anchor(of_class(records, DEFECT)).withColumnRenamed(
            "linearid", "section_id"
        )
    )
    joined = join_salted(
        defects, _chunk_sections(records), ["tenant", "section_id"], "_id"
    )
    projected = with_struct_fields(joined, _project_anchor(col("runs")))
    return projected.select(*RECORD_KEY, "section_id", "distance_m", "chainage_m")


def find_nearest_sections(
    objects: DataFrame, records: DataFrame, max_distance_m: float = 500.0
) -> DataFrame:
    """Find the nearest same-tenant section in ``records`` for each object with an anchor.

    The section is null if none is within ``max_distance_m``. Identical anchor points and coincident sections are
    deduplicated before the search.
    """
    point_key = ["tenant", "x", "y"]
    search_radius = max_distance_m + _ROUNDING_SLACK_M
    anchors = stage(shapes.with_anchor(objects).select(*point_key, "cls", "_id"))
    buffered_boxes = (
        _chunk_sections(records)
        .select("tenant", "section_id", inline("runs"))
        .groupBy("tenant", "segments")
        .agg(
            F.min("section_id").alias("section_id"),
            *(
                (F.min(f"box.min_{axis}") - search_radius).alias(f"min_{axis}")
                for axis in "xy"
            ),
            *(
                (F.max(f"box.max_{axis}") + search_radius).alias(f"max_{axis}")
                for axis in "xy"
            ),
        )
    )
    nearest = (
        join_points_to_boxes(
            anchors.select(*point_key).distinct(),
            stage(buffered_boxes),
            ["tenant"],
            ["x", "y"],
            2 * search_radius,
        )
        .withColumn("distance_m", _nearest_segment(col("segments"))["distance_m"])
        .groupBy(*point_key)
        .agg(F.min(struct("distance_m", "section_id")).alias("nearest"))
        .filter(col("nearest.distance_m") <= max_distance_m)
    )
    joined = join_salted(anchors, stage(nearest), point_key, "_id", how="left")
    return joined.select(
        "tenant", "cls", "_id", "nearest.section_id", "nearest.distance_m"
    )


def find_defects_in_stands(records: DataFrame) -> DataFrame:
    """Join defects to the tree stands that cover them. ``records`` is read twice, so stage it."""
    defects = shapes.with_anchor(of_class(records, DEFECT)).select(
        "tenant", col("_id").alias("defect_id"), "x", "y"
    )
    polygons = shapes.filter_by_kind(of_class(records, TREE_STAND), POLYGON).select(
        "tenant",
        col("_id").alias("stand_id"),
        col("area_m2").alias("stand_area_m2"),
        explode("shape.parts").alias("rings"),
    )
    polygon_boxes = stage(
        with_struct_fields(polygons, planar.bounding_box(flatten("rings")))
    )
    candidates = join_points_to_boxes(
        defects, polygon_boxes, ["tenant"], ["x", "y"], finest_cell=16.0
    )
    covered = candidates.filter(planar.polygon_covers(col("rings"), _anchor()))
    return covered.select("tenant", "defect_id", "stand_id", "stand_area_m2").distinct()


def simplify(df: DataFrame, tolerance_m: float = 5.0) -> DataFrame:
    """Simplify the multilinestring ``geom`` with Douglas-Peucker, adding vertex counts ``n_before`` and ``n_after``."""
    geom = col("geom")
    lines = planar.paths(geom)
    n_vertices = size(planar.vertices(geom))
    simplify_udf = arrow_udf(
        lambda batch: simplify_lines(batch, tolerance_m),
        "array<array<struct<x: double, y: double>>>",
    )
    # Most rows contain only two-point lines, which cannot be simplified, so keep their geometry in the JVM.
    simplified_lines = coalesce(
        simplify_udf(when(n_vertices > 2 * size(lines), lines)), lines
    )
    new_columns = {
        "n_before": n_vertices,
        "geom": wkt.make_geometry(wkt.MULTILINESTRING, array(simplified_lines)),
    }
    return df.withColumns(new_columns).withColumn("n_after", n_vertices)
