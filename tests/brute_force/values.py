"""Pure-Python helpers for individual text, JSON and geometry values."""

import datetime
import json
import math
import re
from collections import defaultdict
from fractions import Fraction
from functools import cache
from itertools import pairwise
from typing import NamedTuple

INVALID = object()


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def fold(value):
    if isinstance(value, str):
        return value.encode(errors="replace").lower().decode()
    if isinstance(value, list):
        return [fold(element) for element in value]
    if isinstance(value, dict):
        return {fold(key): fold(member) for key, member in value.items()}
    return value


def _reject_json_constant(constant):
    raise ValueError(constant)


def _deduplicate_keys(pairs):
    fields = {}
    for key, value in pairs:
        fields.pop(key, None)
        fields[key] = value
    return fields


def parse_json(text):
    try:
        return json.loads(
            text,
            parse_constant=_reject_json_constant,
            object_pairs_hook=_deduplicate_keys,
        )
    except (TypeError, ValueError):
        return INVALID


def to_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, ensure_ascii=False, separators=",:")
    )


def to_array(text):
    value = parse_json(text) if text and "[" in text else None
    return value if isinstance(value, list) else None


def is_nested(text):
    array = to_array(text)
    return bool(array) and isinstance(array[0], dict)


def infer_column_kind(texts):
    values = [text for text in texts if text is not None]
    return (
        "empty" if not values else "nested" if any(map(is_nested, values)) else "scalar"
    )


def to_code(text):
    return None if text is None else (text + ":").split(":")[1]


def to_date(text):
    try:
        return (
            datetime.date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def to_number(text):
    is_number = type(parse_json(text)) in (int, float) and text == text.strip()
    return float(text) if is_number and math.isfinite(float(text)) else None


class Shape(NamedTuple):
    type: str
    parts: list
    area: float = 0.0

    @property
    def paths(self):
        return [path for part in self.parts for path in part]

    @property
    def vertices(self):
        return [vertex for path in self.paths for vertex in path]

    @property
    def segments(self):
        return [segment for path in self.paths for segment in pairwise(path)]

    @property
    def length(self):
        return (
            sum(math.dist(a, b) for a, b in self.segments)
            if self.type == "MULTILINESTRING"
            else 0.0
        )

    @property
    def kind(self):
        return (
            "multipolygon"
            if self.area > 0
            else "linestring" if self.length > 0 else "point"
        )

    @property
    def text(self):
        def format_coordinates(item):
            if isinstance(item, list):
                return "(" + ",".join(map(format_coordinates, item)) + ")"
            return " ".join(f"{number:z.6f}".rstrip("0").rstrip(".") for number in item)

        body = {"MULTIPOLYGON": self.parts, "MULTILINESTRING": self.paths}.get(
            self.type, self.vertices
        )
        return f"SRID=2154;{self.type}{format_coordinates(body)}"


def _parse_wkt_item(tokens):
    """Parse a parenthesized WKT list or a vertex, keeping coordinates as exact fractions."""
    token = tokens.pop()
    if token != "(":
        pair = token, tokens.pop()
        if not all(
            re.fullmatch(r"[-+0-9.eE]+", number) and math.isfinite(float(number))
            for number in pair
        ):
            raise ValueError(pair)
        return tuple(map(Fraction, pair))
    items = [_parse_wkt_item(tokens)]
    while (token := tokens.pop()) == ",":
        items.append(_parse_wkt_item(tokens))
    if token != ")":
        raise ValueError(token)
    return items


def _has_depth(item, depth):
    if isinstance(item, tuple):
        return depth == 0
    return depth > 0 and all(_has_depth(child, depth - 1) for child in item)


def _ring_area(ring):
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(ring))) / 2


@cache
def to_shape(text):
    tokens = re.findall(r"[(),]|[^(), \t\r\n\f\v]+", text or "")[::-1]
    try:
        geom_type, body = tokens.pop().upper(), _parse_wkt_item(tokens)
    except (IndexError, ValueError):
        return None
    if geom_type == "MULTIPOINT" and isinstance(body, list):
        body = [
            member[0] if isinstance(member, list) and len(member) == 1 else member
            for member in body
        ]
    parts = {
        "POINT": [[body]],
        "MULTIPOINT": [[body]],
        "LINESTRING": [[body]],
        "MULTILINESTRING": [body],
        "POLYGON": [body],
        "MULTIPOLYGON": body,
    }.get(geom_type)
    if (
        tokens
        or parts is None
        or not _has_depth(parts, 3)
        or (geom_type == "POINT" and len(body) > 1)
    ):
        return None
    paths = [path for part in parts for path in part]
    area = 0
    if geom_type.endswith("LINESTRING") and any(len(path) < 2 for path in paths):
        return None
    if geom_type.endswith("POLYGON"):
        if any(len(ring) < 4 or ring[0] != ring[-1] for ring in paths):
            return None
        area = sum(
            _ring_area(shell) - sum(map(_ring_area, holes)) for shell, *holes in parts
        )
    coords = [
        [[(float(x), float(y)) for x, y in path] for path in part] for part in parts
    ]
    return Shape(
        (
            geom_type
            if geom_type == "POINT"
            else "MULTI" + geom_type.removeprefix("MULTI")
        ),
        coords,
        float(area),
    )


def to_point(text):
    shape = to_shape(text)
    return shape.vertices[0] if shape and shape.type == "POINT" else None


def nearest_on_segment(point, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    fraction = (
        ((point[0] - a[0]) * dx + (point[1] - a[1]) * dy) / (dx * dx + dy * dy)
        if a != b
        else 0
    )
    fraction = min(1, max(0, fraction))
    return a[0] + fraction * dx, a[1] + fraction * dy


def segment_distance(point, a, b):
    return round(math.dist(point, nearest_on_segment(point, a, b)), 3)


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids
