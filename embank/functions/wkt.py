"""Parsing and serialization of two-dimensional well-known text (WKT).

A geometry is ``struct<type, parts>``, where ``parts`` nests as part, path, vertex and a vertex is ``struct<x, y>``.
Each polygon is a part whose first path is the shell. Lines are the paths of a single part, and points are the
vertices of a single path. Lines and polygons are always promoted to their MULTI type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    forall,
    format_string,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from embank.conventions import SRID
from embank.functions.binding import typed_literal, let
from embank.functions.text import is_finite, matches

POINT = "POINT"
MULTIPOINT = "MULTIPOINT"
MULTILINESTRING = "MULTILINESTRING"
MULTIPOLYGON = "MULTIPOLYGON"

_BRACKET_DEPTHS = {POINT: 1, MULTIPOINT: 1, MULTILINESTRING: 2, MULTIPOLYGON: 3}
_GEOJSON_TYPES = {
    POINT: "Point",
    MULTIPOINT: "MultiPoint",
    MULTILINESTRING: "MultiLineString",
    MULTIPOLYGON: "MultiPolygon",
}


def _list_pattern(item: str, at_least: int = 1) -> str:
    return rf"\s*+\({item}(?:,{item}){{{at_least - 1},}}+\)\s*+"


# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of the vertex count.
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_VERTEX = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_POINT = rf"\s*+\({_VERTEX}\)\s*+"
_LINE = _list_pattern(_VERTEX, at_least=2)
_POLYGON = _list_pattern(_list_pattern(_VERTEX, at_least=4))
_SYNTAX = {
    MULTILINESTRING: f"linestring{_LINE}|multilinestring{_list_pattern(_LINE)}",
    POINT: f"point{_POINT}",
    MULTIPOLYGON: f"polygon{_POLYGON}|multipolygon{_list_pattern(_POLYGON)}",
    MULTIPOINT: "multipoint" + _list_pattern(f"(?:{_POINT}|{_VERTEX})"),
}


def _matches_wkt_syntax(text: Column, geometry_type: str) -> Column:
    return matches(text, rf"(?i)\s*+(?:{_SYNTAX[geometry_type]})")


def _parse_vertices(text: Column) -> Column:
    """Parse the vertices of a WKT fragment whose syntax has already been validated."""

    def pair_coordinates(coords: Column) -> Column:
        x_indices = sequence(lit(0), size(coords) - 2, lit(2))
        return transform(
            x_indices, lambda i: struct(coords[i].alias("x"), coords[i + 1].alias("y"))
        )

    return let(
        regexp_extract_all(text, lit("[-+.0-9][-+.0-9eE]*"), 0).cast("array<double>"),
        pair_coordinates,
    )


def _is_finite_vertex(vertex: Column) -> Column:
    return is_finite(vertex["x"]) & is_finite(vertex["y"])


def _null_if_invalid(geometry: Column) -> Column:
    paths = flatten(geometry["parts"])
    rings_closed = (geometry["type"] != MULTIPOLYGON) | forall(
        paths, lambda ring: ring[0] == element_at(ring, -1)
    )
    return when(rings_closed & forall(flatten(paths), _is_finite_vertex), geometry)


def make_geometry(geometry_type: Column | str, parts: Column) -> Column:
    """Build a geometry struct from a type and parts."""
    return struct(lit(geometry_type).alias("type"), parts.alias("parts"))


def parse_geometry(text: Column) -> Column:
    """Parse a WKT point, line, polygon or one of their MULTI variants, ignoring case and extra whitespace.

    Return null for anything else: other dimensions, EMPTY, infinite coordinates, single-vertex lines or unclosed rings.
    """

    def parse(geometry_type: Column) -> Column:
        body = when(
            geometry_type == MULTIPOINT, replace(text, lit(")"), lit(" "))
        ).otherwise(text)
        parts = transform(
            split(body, r"\)\s*\)\s*,"),
            lambda part: transform(split(part, r"\)\s*,"), _parse_vertices),
        )
        return when(
            geometry_type.isNotNull(),
            let(make_geometry(geometry_type, parts), _null_if_invalid),
        )

    return let(
        coalesce(*(when(_matches_wkt_syntax(text, name), name) for name in _SYNTAX)),
        parse,
    )


def parse_point(text: Column) -> Column:
    """Parse a valid WKT POINT into a vertex, returning null for any other input."""
    finite_vertex = let(
        _parse_vertices(text)[0], lambda vertex: when(_is_finite_vertex(vertex), vertex)
    )
    return when(_matches_wkt_syntax(text, POINT), finite_vertex)


def _format_coordinate(number: Column) -> Column:
    without_negative_zero = when(F.abs(number) > 5e-7, number).otherwise(0.0)
    return call_function("format_number", without_negative_zero, lit("0.######"))


def to_ewkt(geometry: Column, srid: int = SRID) -> Column:
    """The canonical text, like ``SRID=2154;MULTILINESTRING((1 1,4 5.5))``, with at most six decimals."""

    def format_path(path: Column) -> Column:
        return array_join(
            transform(
                path,
                lambda vertex: concat_ws(
                    " ",
                    _format_coordinate(vertex["x"]),
                    _format_coordinate(vertex["y"]),
                ),
            ),
            ",",
        )

    parts = transform(
        geometry["parts"], lambda part: array_join(transform(part, format_path), "),(")
    )
    depth = typed_literal(_BRACKET_DEPTHS, "map<string,int>")[geometry["type"]]
    return concat(
        lit(f"SRID={srid};"),
        geometry["type"],
        repeat(lit("("), depth),
        array_join(parts, ")),(("),
        repeat(lit(")"), depth),
    )


def ewkt_to_geojson(ewkt: Column) -> Column:
    """Convert the output of :func:`to_ewkt` to a GeoJSON geometry object, preserving coordinate digits exactly."""
    geometry_type = regexp_extract(ewkt, ";([A-Z]+)", 1)
    body = substring(ewkt, instr(ewkt, "("), length(ewkt))
    positions = when(geometry_type == POINT, body).otherwise(
        regexp_replace(body, "[^(),]+", "($0)")
    )
    geojson_type = typed_literal(_GEOJSON_TYPES, "map<string,string>")[geometry_type]
    return format_string(
        '{"type":"%s","coordinates":%s}',
        geojson_type,
        translate(positions, "( )", "[,]"),
    )
