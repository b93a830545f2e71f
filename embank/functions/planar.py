"""Planar measures and predicates on the geometries of :mod:`embank.functions.wkt`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    element_at,
    exists,
    flatten,
    greatest,
    hypot,
    least,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from embank.conventions import LINE, POINT, POLYGON
from embank.functions import wkt
from embank.functions.binding import let

# Relative rounding error from parsing a decimal coordinate as a double, with a safety margin.
_COORDINATE_ERROR = 2.0**-52


def total(numbers: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def to_millimetres(metres: Column) -> Column:
    """Round a length to millimetre precision. The result is still in metres."""
    return F.round(metres, 3)


def paths(geometry: Column) -> Column:
    """Return all lines or rings of a geometry, in order."""
    return flatten(geometry["parts"])


def vertices(geometry: Column) -> Column:
    """Return all vertices of a geometry, in order."""
    return flatten(paths(geometry))


def first_vertex(geometry: Column) -> Column:
    """Return the first vertex of a geometry."""
    return geometry["parts"][0][0][0]


def last_vertex(geometry: Column) -> Column:
    """Return the last vertex of a geometry."""
    return element_at(element_at(paths(geometry), -1), -1)


def segments(path: Column) -> Column:
    """Return a ``struct<a, b>`` for each pair of consecutive vertices in a path."""
    return transform(
        F.slice(path, 2, size(path)),
        lambda end, i: struct(path[i].alias("a"), end.alias("b")),
    )


def distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two vertices."""
    return hypot(a["x"] - b["x"], a["y"] - b["y"])


def _sum_over_segments(
    path: Column, segment_fn: Callable[[Column, Column], Column]
) -> Column:
    return total(
        transform(F.slice(path, 2, size(path)), lambda end, i: segment_fn(path[i], end))
    )


def bounding_box(points: Column) -> Column:
    """Return the bounding box of an array of vertices as ``struct<min_x, min_y, max_x, max_y>``."""
    xs, ys = points["x"], points["y"]
    return struct(
        array_min(xs).alias("min_x"),
        array_min(ys).alias("min_y"),
        array_max(xs).alias("max_x"),
        array_max(ys).alias("max_y"),
    )


def box_distance(point: Column, bbox: Column) -> Column:
    """Return the distance from a point to a bounding box, or 0 if the point is inside it."""
    axis_distances = (
        greatest(
            bbox[f"min_{axis}"] - point[axis],
            point[axis] - bbox[f"max_{axis}"],
            lit(0.0),
        )
        for axis in "xy"
    )
    return hypot(*axis_distances)


def _cross(origin: Column, a: Column, b: Column) -> Column:
    """Return twice the signed triangle area, positive if ``b`` is left of the ray from ``origin`` through ``a``."""
    x, y = origin["x"], origin["y"]
    return (a["x"] - x) * (b["y"] - y) - (b["x"] - x) * (a["y"] - y)


def _polygon_area(rings: Column) -> Column:
    def signed_area(ring: Column, i: Column) -> Column:
        # Fan triangulation from the first vertex preserves precision for small rings far from the origin.
        twice_area = F.abs(_sum_over_segments(ring, lambda a, b: _cross(ring[0], a, b)))
        return twice_area * when(i == 0, 0.5).otherwise(-0.5)

    return total(transform(rings, signed_area))


def _area_uncertainty(a: Column, b: Column) -> Column:
    """Return a bound on the area error caused by rounding an edge's coordinates."""
    error_terms = [
        (F.abs(a[axis]) + F.abs(b[axis])) * F.abs(a[other_axis] - b[other_axis])
        for axis, other_axis in ("xy", "yx")
    ]
    return _COORDINATE_ERROR * (error_terms[0] + error_terms[1])


def _area(geometry: Column) -> Column:
    """Return the area of a multipolygon, or exactly 0 if it is degenerate within coordinate rounding error."""
    tolerance = total(
        transform(
            paths(geometry), lambda ring: _sum_over_segments(ring, _area_uncertainty)
        )
    )
    total_area = total(transform(geometry["parts"], _polygon_area))
    return let(
        total_area, lambda area: when(F.abs(area) < tolerance, 0.0).otherwise(area)
    )


def measures(geometry: Column) -> Column:
    """Return ``struct<length_m, area_m2, kind>`` for a geometry, or null if the geometry is null.

    Only lines have a length and only polygons have an area. The kind is derived from the measures rather than the
    type, so zero-length lines and zero-area polygons are classified as points.
    """

    def classify(measurements: Column) -> Column:
        length, area = measurements[0], measurements[1]
        kind = when(area > 0, POLYGON).when(length > 0, LINE).otherwise(POINT)
        return struct(
            length.alias("length_m"), area.alias("area_m2"), kind.alias("kind")
        )

    line_lengths = transform(
        paths(geometry), lambda line: _sum_over_segments(line, distance)
    )
    length_and_area = array(
        when(geometry["type"] == wkt.MULTILINESTRING, total(line_lengths)).otherwise(
            0.0
        ),
        when(geometry["type"] == wkt.MULTIPOLYGON, _area(geometry)).otherwise(0.0),
    )
    return when(geometry.isNotNull(), let(length_and_area, classify))


def nearest_on_segment(point: Column, a: Column, b: Column) -> Column:
    """Return the point on the segment from ``a`` to ``b`` that is nearest to ``point``."""
    ax, ay = a["x"], a["y"]
    dx, dy = b["x"] - ax, b["y"] - ay
    projected = try_divide(
        (point["x"] - ax) * dx + (point["y"] - ay) * dy, dx * dx + dy * dy
    )
    # A zero-length segment yields null, which greatest() skips, so the result is the segment's start point.
    fraction = least(greatest(projected, lit(0.0)), lit(1.0))
    return let(
        fraction, lambda t: struct((ax + t * dx).alias("x"), (ay + t * dy).alias("y"))
    )


def polygon_covers(rings: Column, point: Column) -> Column:
    """Check whether a point is on the polygon's boundary, or inside its shell and outside all of its holes."""

    def touches(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        return (_cross(a, b, point) == 0) & (
            box_distance(point, bounding_box(array(a, b))) == 0
        )

    def crosses_ray(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        ends_above = b["y"] > point["y"]
        return ((a["y"] > point["y"]) != ends_above) & (
            (_cross(a, b, point) > 0) == ends_above
        )

    def covers(edges_by_ring: Column) -> Column:
        on_interior_side = transform(
            edges_by_ring,
            lambda edges, i: (size(F.filter(edges, crosses_ray)) % 2 == 1) == (i == 0),
        )
        return array_min(on_interior_side) | exists(flatten(edges_by_ring), touches)

    return let(transform(rings, segments), covers)
