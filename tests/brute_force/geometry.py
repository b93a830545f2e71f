"""Reference implementations of the geometry queries."""

import math
from itertools import accumulate, combinations, pairwise

from tests.brute_force.quality import hierarchy_orphans
from tests.brute_force.values import (
    Shape,
    connected_components,
    group_by,
    nearest_on_segment,
    segment_distance,
    to_number,
    to_point,
)


def normalize_geometry(ctx):
    for r in ctx.records:
        if r.shape:
            yield r.tenant, r.cls, r.id, True, r.shape.type, len(
                r.shape.vertices
            ), r.shape.text
        elif r["geometry"] is not None:
            yield r.tenant, r.cls, r.id, False, None, None, None


def measure_geometry(ctx):
    return [
        (r.tenant, r.cls, r.id, r.shape.length, r.shape.area, r.kind)
        for r in ctx.records
        if r.shape
    ]


def geometry_kinds(ctx):
    groups = group_by(
        (r for r in ctx.records if r.shape),
        lambda r: (r.tenant, r.cls, r.kind, r.layer),
    )
    return [(*key, len(records)) for key, records in groups.items()]


def surveyed_position_offsets(ctx):
    def get_offset(record, column, vertex_index):
        position = to_point(record[column])
        return position and round(
            math.dist(position, record.shape.vertices[vertex_index]), 3
        )

    surveyed = [
        r
        for r in ctx.records
        if r.kind in ("point", "linestring") and to_point(r["positiondebut"])
    ]
    for records in group_by(surveyed, lambda r: r.tenant).values():
        start_offsets = [get_offset(r, "positiondebut", 0) for r in records]
        for r, offset in zip(records, start_offsets):
            yield r.tenant, r.cls, r.id, offset, get_offset(
                r, "positionfin", -1
            ), 1 + sum(other > offset for other in start_offsets)


def _get_line_sections(ctx, tenant):
    return [
        r
        for r in ctx.tables.get((tenant, "troncondigue"), ())
        if r.kind == "linestring"
    ]


def locate_defects_on_sections(ctx):
    for r in ctx.of_class("desordre"):
        section, anchor = ctx.find(r.tenant, "troncondigue", r["linearid"]), r.anchor
        if anchor and section and section.kind == "linestring":
            segments = section.shape.segments
            distance, index = min(
                (segment_distance(anchor, *segment), i)
                for i, segment in enumerate(segments)
            )
            traversed = [
                *segments[:index],
                (segments[index][0], nearest_on_segment(anchor, *segments[index])),
            ]
            yield r.tenant, r.id, section.id, distance, round(
                sum(math.dist(a, b) for a, b in traversed), 3
            )


def nearest_section_for_orphans(ctx):
    segments = {
        t: [
            (s.id, segment)
            for s in _get_line_sections(ctx, t)
            for segment in s.shape.segments
        ]
        for t in ctx.sources
    }
    for tenant, cls, record_id, broken_link, _ in hierarchy_orphans(ctx):
        if broken_link == "section" and (anchor := ctx.by_id[tenant, record_id].anchor):
            candidates = (
                (segment_distance(anchor, *segment), section_id)
                for section_id, segment in segments[tenant]
            )
            distance, section_id = min(
                (pair for pair in candidates if pair[0] <= 500), default=(None, None)
            )
            yield tenant, cls, record_id, section_id, distance


def _ring_contains(ring, point):
    x, y = point
    edges = ((a, b) for a, b in pairwise(ring) if (a[1] > y) != (b[1] > y))
    crossings = (a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in edges)
    return sum(crossing > x for crossing in crossings) % 2 == 1


def _polygon_contains(rings, point):
    if any(
        math.dist(point, nearest_on_segment(point, a, b)) == 0
        for ring in rings
        for a, b in pairwise(ring)
    ):
        return True
    return _ring_contains(rings[0], point) and not any(
        _ring_contains(hole, point) for hole in rings[1:]
    )


def defects_in_vegetation(ctx):
    anchors = group_by(
        ((r.tenant, r.id, r.anchor) for r in ctx.of_class("desordre") if r.anchor),
        lambda row: row[0],
    )
    for stand in ctx.of_class("peuplementvegetation"):
        if stand.kind == "multipolygon":
            min_x = min(stand.shape.vertices)[0]
            max_x = max(stand.shape.vertices)[0]
            for tenant, defect_id, anchor in anchors.get(stand.tenant, ()):
                if min_x <= anchor[0] <= max_x and any(
                    _polygon_contains(rings, anchor) for rings in stand.shape.parts
                ):
                    yield tenant, defect_id, stand.id, stand.shape.area


def get_measure_range(record):
    start = to_number(record["prdebut"])
    end = to_number(record["prfin"])
    return None if start is None else sorted((start, start if end is None else end))


def defects_on_structures(ctx):
    structures = group_by(
        filter(get_measure_range, ctx.of_class("crete", "talusdigue")),
        lambda r: (r.tenant, r["linearid"]),
    )
    for defect in filter(get_measure_range, ctx.of_class("desordre")):
        for structure in structures.get((defect.tenant, defect["linearid"]), ()):
            starts, ends = zip(get_measure_range(defect), get_measure_range(structure))
            if defect["linearid"] is not None and min(ends) >= max(starts):
                yield defect.tenant, defect.id, structure.id, structure.cls, min(
                    ends
                ) - max(starts)


def connected_section_lines(ctx):
    for tenant in ctx.sources:
        sections = _get_line_sections(ctx, tenant)
        endpoints = [
            (s.id, line[i]) for s in sections for line in s.shape.paths for i in (0, -1)
        ]
        edges = [
            (a[0], b[0])
            for a, b in combinations(endpoints, 2)
            if math.dist(a[1], b[1]) <= 1
        ]
        component_ids = connected_components((s.id for s in sections), edges)
        for group_id, members in group_by(
            sections, lambda s: component_ids[s.id]
        ).items():
            length = sum(s.shape.length for s in members)
            yield from ((tenant, s.id, group_id, len(members), length) for s in members)


def _clip_section(section, from_measure, to_measure):
    lines, cumulative_length = [], 0.0
    for path in section.paths:
        line = []
        for a, b in pairwise(path):
            start, cumulative_length = cumulative_length, cumulative_length + math.dist(
                a, b
            )
            fractions = (
                (min(max(m, start), cumulative_length) - start)
                / (cumulative_length - start or 1)
                for m in (from_measure, to_measure)
            )
            endpoints = [
                tuple((1 - fraction) * p + fraction * q for p, q in zip(a, b))
                for fraction in fractions
            ]
            if from_measure == to_measure <= cumulative_length:
                return Shape("POINT", [[endpoints[:1]]])
            if min(cumulative_length, to_measure) > max(start, from_measure):
                line += endpoints[bool(line) :]
        lines += [line] * bool(line)
    return Shape("MULTILINESTRING", [lines])


def recover_missing_geometry(ctx):
    for r in ctx.spatial_records:
        section = ctx.find(r.tenant, "troncondigue", r["linearid"])
        if (
            r.cls != "troncondigue"
            and not r.shape
            and get_measure_range(r)
            and section
            and section.kind == "linestring"
        ):
            *_, length = accumulate(math.dist(a, b) for a, b in section.shape.segments)
            from_measure, to_measure = (
                min(max(m, 0.0), length) for m in get_measure_range(r)
            )
            shape = _clip_section(section.shape, from_measure, to_measure)
            kind = "point" if from_measure == to_measure else "linestring"
            endpoint_coords = (*shape.vertices[0], *shape.vertices[-1])
            yield r.tenant, r.cls, r.id, section.id, kind, from_measure, to_measure, *endpoint_coords, shape.text
