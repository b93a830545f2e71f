"""Recover missing or invalid geometries by linear referencing along each object's section."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from embank.conventions import LINE, POINT, SECTION
from embank.functions import planar, wkt
from embank.functions.binding import let, with_columns_evaluated_once
from embank.operators import shapes, stretches
from embank.operators.defects import SECTION_KEY
from embank.operators.records import of_class
from embank.operators.skew import join_salted
from embank.sources.scratch import stage

COLUMNS = ("geometry", *stretches.COLUMNS)


def _measure_section_segments(records: DataFrame) -> DataFrame:
    """Return ``(tenant, section_id, segments, length_m)``, with each segment's line index and start and end distances."""
    sections = shapes.filter_by_kind(
        of_class(records, SECTION), LINE
    ).withColumnRenamed("_id", "section_id")
    lines = sections.select(
        *SECTION_KEY, posexplode(planar.paths(col("shape"))).alias("line", "path")
    )
    segments = lines.select(
        *SECTION_KEY,
        "line",
        posexplode(planar.segments(col("path"))).alias("at", "ends"),
    )
    window = Window.partitionBy(*SECTION_KEY).orderBy("line", "at")
    with_end_m = segments.withColumn(
        "end_m", F.sum(planar.distance(col("ends.a"), col("ends.b"))).over(window)
    )
    measured = with_end_m.withColumn("start_m", lag("end_m", default=0.0).over(window))
    sorted_segments = sort_array(
        collect_list(struct("line", "at", "ends.a", "ends.b", "start_m", "end_m"))
    )
    return measured.groupBy(*SECTION_KEY).agg(
        sorted_segments.alias("segments"), F.max("end_m").alias("length_m")
    )


def _place(segment: Column, distance: Column) -> Column:
    """Interpolate the point at ``distance`` along the section, clamped to the segment's endpoints."""
    fraction = try_divide(
        distance - segment["start_m"], segment["end_m"] - segment["start_m"]
    )
    fraction = least(greatest(fraction, lit(0.0)), lit(1.0))
    a, b = segment["a"], segment["b"]
    return struct(
        *(((1 - fraction) * a[axis] + fraction * b[axis]).alias(axis) for axis in "xy")
    )


def _shape_between(segments: Column, from_m: Column, to_m: Column) -> Column:
    def build_vertices(line_segments: Column) -> Column:
        return concat(
            array(_place(line_segments[0], from_m)),
            transform(line_segments, lambda segment: _place(segment, to_m)),
        )

    def build_lines(overlapping: Column) -> Column:
        def build_line(line_index: Column) -> Column:
            return let(
                F.filter(overlapping, lambda segment: segment["line"] == line_index),
                build_vertices,
            )

        return transform(array_distinct(overlapping["line"]), build_line)

    start_vertex = let(
        F.filter(segments, lambda segment: segment["end_m"] >= from_m)[0],
        lambda segment: _place(segment, from_m),
    )
    overlapping = F.filter(
        segments,
        lambda segment: least(segment["end_m"], to_m)
        > greatest(segment["start_m"], from_m),
    )
    point = wkt.make_geometry(wkt.POINT, array(array(array(start_vertex))))
    return when(from_m == to_m, point).otherwise(
        wkt.make_geometry(wkt.MULTILINESTRING, array(let(overlapping, build_lines)))
    )


def recover_shapes(records: DataFrame) -> DataFrame:
    """Build a point or multilinestring for each object without a valid geometry, from its stretch along its section.

    Stretches are clamped to the section and never bridge gaps between its lines. ``records`` is read twice.
    """
    missing_geometry = records.filter(
        (col("cls") != SECTION) & shapes.stored_shape().isNull()
    ).drop("geometry")
    located = stage(
        stretches.with_stretch(missing_geometry)
        .withColumnRenamed("linearid", "section_id")
        .dropna()
    )
    from_m, to_m = (
        least(greatest(endpoint, lit(0.0)), "length_m")
        for endpoint in ("min_m", "max_m")
    )
    joined = join_salted(
        located, _measure_section_segments(records), SECTION_KEY, "_id"
    )
    recovered = with_columns_evaluated_once(
        joined,
        from_m=from_m,
        to_m=to_m,
        shape=_shape_between(col("segments"), from_m, to_m),
    )
    shape = col("shape")
    endpoints = {"start": planar.first_vertex(shape), "end": planar.last_vertex(shape)}
    return recovered.select(
        "tenant",
        "cls",
        "_id",
        "section_id",
        when(col("from_m") == col("to_m"), POINT).otherwise(LINE).alias("kind"),
        "from_m",
        "to_m",
        *(
            vertex[axis].alias(f"{endpoint}_{axis}")
            for endpoint, vertex in endpoints.items()
            for axis in "xy"
        ),
        wkt.to_ewkt(shape).alias("geom"),
    )
