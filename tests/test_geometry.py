"""Test geometry parsing, serialisation, measurement and simplification."""

import json
import random

import pyarrow as pa
import pytest

from embank.functions import planar, wkt
from embank.functions.kernels import simplify_lines
from tests.brute_force.layers import douglas_peucker
from tests.frames import evaluate_expression

MEASURE_CASES = {
    "POINT (1 2)": (0, 0, "point"),
    "LINESTRING (5 5, 5 5)": (0, 0, "point"),
    "LINESTRING (0 0, 3 4, 3 10)": (11, 0, "linestring"),
    "LINESTRING (0 0, 3 0, 3 4, 0 0)": (12, 0, "linestring"),
    "multilinestring ((0 0, 3 4), (10 10, 10 12))": (7, 0, "linestring"),
    "MULTIPOLYGON (((0 0,9 0,9 9,0 9,0 0), (2 2,4 2,4 4,2 2)), ((20 20,21 20,21 22,20 20)))": (
        0,
        80,
        "multipolygon",
    ),
    "POLYGON ((0 0, 0 3, 4 0, 0 0))": (0, 6, "multipolygon"),
    "POLYGON ((6e5 6700000.1, 600000.01 6700000.1, 600000.01 6700000.11, 6e5 6700000.1))": (
        0,
        5e-5,
        "multipolygon",
    ),
    "POLYGON ((600000.1 6700000.1, 600010.2 6700010.2, 600030.7 6700030.7, 600000.1 6700000.1))": (
        0,
        0,
        "point",
    ),
}
CANONICAL_WKT_CASES = {
    " point(-0.0000001\t+1.67E7) ": "SRID=2154;POINT(0 16700000)",
    "MULTIPOINT ((1.50 2), .1234567 -4.)": "SRID=2154;MULTIPOINT(1.5 2,0.123457 -4)",
    "LineString (1 1 , 4 5.5)": "SRID=2154;MULTILINESTRING((1 1,4 5.5))",
    "POLYGON ((0 0, 4 0, 0 3, 0.0 -0))": "SRID=2154;MULTIPOLYGON(((0 0,4 0,0 3,0 0)))",
    "POLYGON ((0 0, 4 0, 0 3, 1 1))": None,
    "LINESTRING (0 0, x)": None,
    "POINT EMPTY": None,
    "POINT Z (1 2 3)": None,
    "POINT (1e999 0)": None,
}


def _compute_measures(text):
    return planar.measures(wkt.parse_geometry(text))


def test_computes_measures_and_geometry_types(spark):
    for actual, expected in zip(
        evaluate_expression(spark, _compute_measures, MEASURE_CASES),
        MEASURE_CASES.values(),
    ):
        assert tuple(actual) == pytest.approx(expected, abs=1e-9)


def test_degenerate_polygons_are_classified_as_points_but_slivers_are_not(spark):
    rng = random.Random(2)

    def generate_polygon_wkt(offset_cm):
        x = rng.randint(0, 10**8)
        y = rng.randint(0, 10**9)
        dx = rng.randint(1, 999)
        dy = rng.randint(-999, 999)
        steps = [0, *sorted(rng.sample(range(1, 50), 3)), 0]
        ring = (
            f"{(x + n * dx) / 100} {(y + n * dy + offset_cm * (n == steps[2])) / 100}"
            for n in steps
        )
        return f"POLYGON (({', '.join(ring)}))"

    polygon_wkts = [generate_polygon_wkt(offset_cm) for offset_cm in (0, 1) * 200] + [
        "POLYGON ((0 0, 1e15 0, 0 1, 0 0))"
    ]
    geometry_types = [
        measures.kind
        for measures in evaluate_expression(spark, _compute_measures, polygon_wkts)
    ]
    assert geometry_types == ["point", "multipolygon"] * 200 + ["multipolygon"]


def test_converts_wkt_to_canonical_ewkt(spark):
    assert evaluate_expression(
        spark, lambda text: wkt.to_ewkt(wkt.parse_geometry(text)), CANONICAL_WKT_CASES
    ) == list(CANONICAL_WKT_CASES.values())


def test_parses_long_linestring_without_truncation(spark):
    line = "LINESTRING (" + ", ".join(f"{x} 0" for x in range(100_001)) + ")"
    assert evaluate_expression(spark, _compute_measures, [line])[0].length_m == 100_000


def test_geojson_conversion_preserves_vertices(spark):
    geojson_strings = evaluate_expression(
        spark, wkt.ewkt_to_geojson, filter(None, CANONICAL_WKT_CASES.values())
    )
    assert list(map(json.loads, geojson_strings)) == [
        {"type": "Point", "coordinates": [0, 16700000]},
        {"type": "MultiPoint", "coordinates": [[1.5, 2], [0.123457, -4]]},
        {"type": "MultiLineString", "coordinates": [[[1, 1], [4, 5.5]]]},
        {"type": "MultiPolygon", "coordinates": [[[[0, 0], [4, 0], [0, 3], [0, 0]]]]},
    ]


def test_batch_simplification_matches_recursive_douglas_peucker():
    rng = random.Random(1)

    def generate_line():
        return [
            (float(rng.randint(0, 20)), float(rng.randint(0, 20)))
            for _ in range(rng.randint(2, 30))
        ]

    rows = [
        (
            [generate_line() for _ in range(rng.randint(1, 3))]
            if rng.random() < 0.8
            else None
        )
        for _ in range(200)
    ]
    batch = pa.array(
        rows, pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
    )
    expected = pa.array(
        [row and [douglas_peucker(line) for line in row] for row in rows], batch.type
    )
    assert simplify_lines(batch[7:], 5.0).to_pylist() == expected[7:].to_pylist()
    assert simplify_lines(pa.nulls(2, batch.type), 5.0).to_pylist() == [None, None]
