"""Reference implementations of the defect queries."""

import datetime
import math
from collections import Counter, defaultdict
from itertools import groupby, pairwise

from tests.brute_force.geometry import get_measure_range
from tests.brute_force.values import (
    connected_components,
    group_by,
    to_array,
    to_code,
    to_date,
    to_number,
    to_text,
)


def _parse_observations(record):
    return [
        (pos, item)
        for pos, item in enumerate(to_array(record["observations"]) or (), 1)
        if isinstance(item, dict)
    ]


def get_urgency_ratings(record):
    """Return sorted (date, position, level) tuples for observations with a valid date and urgency level."""
    raw = (
        (to_text(item.get("date")), pos, to_text(item.get("urgenceid")))
        for pos, item in _parse_observations(record)
    )
    parsed = ((to_date(date), pos, to_code(value)) for date, pos, value in raw)
    return sorted(
        (date, pos, int(code))
        for date, pos, code in parsed
        if date and code in ("1", "2", "3", "4")
    )


def get_latest_urgency(record):
    ratings = get_urgency_ratings(record)
    return ratings[-1][2] if ratings else None


def is_open(record):
    return to_date(record["date_fin"]) is None


def group_by_section(records):
    return group_by(records, lambda r: (r.tenant, r["linearid"]))


def defect_current_state(ctx):
    for r in ctx.of_class("desordre"):
        date, _, level = (get_urgency_ratings(r) or [(None, None, None)])[-1]
        label = level and ctx.child_label("refurgence", f":{level}")
        yield r.tenant, r.id, len(_parse_observations(r)), level, date, label, is_open(
            r
        )


def unmapped_urgent_defects(ctx):
    for r in ctx.of_class("desordre"):
        if (
            is_open(r)
            and get_latest_urgency(r) in (3, 4)
            and ctx.placement(r) != "mapped"
        ):
            yield r.tenant, r.id, r["designation"], get_latest_urgency(
                r
            ), get_urgency_ratings(r)[-1][0], ctx.placement(r)


def hierarchy_defect_rollup(ctx):
    defects_by_section = group_by_section(ctx.of_class("desordre"))
    sections_by_node = defaultdict(list)
    for section in ctx.of_class("troncondigue"):
        hierarchy_path, _ = ctx.chain(section.tenant, section.id)
        if len(hierarchy_path) == 3:
            for node in zip(
                ("section", "levee", "system", "tenant"),
                [*(r.id for r in hierarchy_path), section.tenant],
            ):
                sections_by_node[section.tenant, *node].append(section)
    for node, sections in sections_by_node.items():
        length = sum(s.shape.length if s.shape else 0.0 for s in sections)
        defects = [
            r for s in sections for r in defects_by_section.get((s.tenant, s.id), ())
        ]
        n_urgent = sum(is_open(r) and get_latest_urgency(r) in (3, 4) for r in defects)
        yield *node, len(sections), length, len(defects), n_urgent, (
            1000 * len(defects) / length if length else None
        )


def urgency_transitions(ctx):
    defects = ctx.of_class("desordre")
    transitions = [
        (r.tenant, a[2], b[2], (b[0] - a[0]).days)
        for r in defects
        for a, b in pairwise(get_urgency_ratings(r))
    ]
    outgoing_counts = Counter(t[:2] for t in transitions)
    for key, group in group_by(transitions, lambda t: t[:3]).items():
        yield *key, len(group), sum(t[3] for t in group) / len(group), len(
            group
        ) / outgoing_counts[key[:2]]


def open_defects_by_month(ctx):
    dated_defects = [r for r in ctx.of_class("desordre") if to_date(r["date_debut"])]
    for tenant, records in group_by(dated_defects, lambda r: r.tenant).items():
        date_ranges = [
            (to_date(r["date_debut"]), to_date(r["date_fin"])) for r in records
        ]
        opened = Counter(start.replace(day=1) for start, _ in date_ranges)
        closed = Counter(
            max(start, end).replace(day=1) for start, end in date_ranges if end
        )
        month = min(opened)
        last_month = max(opened + closed)
        n_open = 0
        while month <= last_month:
            n_open += opened[month] - closed[month]
            yield tenant, month, opened[month], closed[month], n_open
            month = (month + datetime.timedelta(days=31)).replace(day=1)


def section_inspection_gaps(ctx):
    records_by_section = group_by_section(ctx.records)
    for section in ctx.of_class("troncondigue"):
        observations = (
            item
            for r in records_by_section.get((section.tenant, section.id), ())
            for _, item in _parse_observations(r)
        )
        dates = sorted(
            {to_date(to_text(item.get("date"))) for item in observations} - {None}
        )
        last_date = max(dates, default=None)
        max_gap = max(((b - a).days for a, b in pairwise(dates)), default=None)
        yield section.tenant, section.id, len(
            dates
        ), last_date, max_gap, last_date and (
            datetime.date(2025, 12, 31) - last_date
        ).days


def section_defect_coverage(ctx):
    for (tenant, section_id), records in group_by_section(
        filter(get_measure_range, filter(is_open, ctx.of_class("desordre")))
    ).items():
        merged_intervals = []
        for start, end in sorted(map(get_measure_range, records)):
            if merged_intervals and start <= merged_intervals[-1][1]:
                merged_intervals[-1][1] = max(merged_intervals[-1][1], end)
            else:
                merged_intervals.append([start, end])
        if ctx.find(tenant, "troncondigue", section_id):
            lengths = [end - start for start, end in merged_intervals]
            yield tenant, section_id, len(records), len(merged_intervals), sum(
                lengths
            ), max(lengths)


def uniform_section_pieces(ctx):
    def format_material_codes(records, cls):
        return ",".join(
            sorted(
                {to_code(r["materiauid"]) for r in records if r.cls == cls} - {None, ""}
            )
        )

    def get_attributes(interval):
        covering = [
            r
            for start, end, r in record_ranges
            if start <= interval[0] and interval[1] <= end
        ]
        levels = filter(
            None, (get_latest_urgency(r) for r in covering if r.cls == "desordre")
        )
        return (
            format_material_codes(covering, "crete"),
            format_material_codes(covering, "talusdigue"),
            max(levels, default=None),
        )

    candidates = [
        *ctx.of_class("crete", "talusdigue"),
        *filter(is_open, ctx.of_class("desordre")),
    ]
    records_by_section = group_by_section(filter(get_measure_range, candidates))
    for section in (r for r in ctx.of_class("troncondigue") if r.kind == "linestring"):
        record_ranges = [
            (*(round(m, 3) for m in get_measure_range(r)), r)
            for r in records_by_section.get((section.tenant, section.id), ())
        ]
        length = round(section.shape.length, 3)
        breakpoints = sorted(
            {
                0.0,
                length,
                *(m for *bounds, _ in record_ranges for m in bounds if 0 < m < length),
            }
        )
        for piece_number, (attributes, intervals) in enumerate(
            groupby(pairwise(breakpoints), get_attributes), 1
        ):
            piece_start, *_, piece_end = (m for interval in intervals for m in interval)
            n_open = sum(
                r.cls == "desordre" and start <= piece_end and piece_start <= end
                for start, end, r in record_ranges
            )
            yield section.tenant, section.id, piece_number, piece_start, piece_end, *attributes, n_open


def defect_density_grid(ctx):
    located_defects = [r for r in ctx.of_class("desordre") if r.anchor]
    for cell_size in (100, 1000, 10000):
        for cell, records in group_by(
            located_defects,
            lambda r: tuple(math.floor(coord / cell_size) for coord in r.anchor),
        ).items():
            open_defects = list(filter(is_open, records))
            max_urgency = max(
                filter(None, map(get_latest_urgency, open_defects)), default=None
            )
            yield cell_size, *cell, len(records), len(open_defects), max_urgency, len(
                {r.tenant for r in records}
            )


def dbscan(points, radius, min_neighbours):
    """Cluster an id-to-point mapping with DBSCAN, yielding (id, role, cluster id, cluster size) per point."""
    neighbours = {
        a: [b for b, q in points.items() if a != b and math.dist(p, q) <= radius]
        for a, p in points.items()
    }
    core_ids = {a for a in points if len(neighbours[a]) >= min_neighbours}
    component_ids = connected_components(
        core_ids, ((a, b) for a in core_ids for b in neighbours[a] if b in core_ids)
    )
    labels = {
        a: component_ids.get(
            a,
            min(
                (component_ids[b] for b in neighbours[a] if b in core_ids), default=None
            ),
        )
        for a in points
    }
    sizes = Counter(labels.values())
    for a, label in labels.items():
        yield (
            (a, "noise", None, None)
            if label is None
            else (a, "core" if a in core_ids else "border", label, sizes[label])
        )


def defect_hotspots(ctx):
    for tenant, records in group_by(
        ctx.of_class("desordre"), lambda r: r.tenant
    ).items():
        yield from (
            (tenant, *row)
            for row in dbscan({r.id: r.anchor for r in records if r.anchor}, 25, 3)
        )


def linked_defect_work_groups(ctx):
    edges = []
    for cls, column, target_cls in (
        ("desordre", "prestationids", "prestation"),
        ("prestation", "desordreids", "desordre"),
    ):
        for r in ctx.of_class(cls):
            targets = (
                item for item in to_array(r[column]) or () if isinstance(item, str)
            )
            edges += [
                ((r.tenant, r.id), (r.tenant, target))
                for target in targets
                if ctx.find(r.tenant, target_cls, target)
            ]
    component_ids = connected_components(
        {node for edge in edges for node in edge}, edges
    )
    for (_, group_id), keys in group_by(component_ids, component_ids.get).items():
        members = [ctx.by_id[key] for key in keys]
        costs = [to_number(r["cout"]) or 0.0 for r in members if r.cls == "prestation"]
        yield from (
            (
                r.tenant,
                r.cls,
                r.id,
                group_id,
                len(keys) - len(costs),
                len(costs),
                sum(costs),
            )
            for r in members
        )


def repair_follow_up(ctx):
    def get_linked_ids(record, column):
        return [
            item for item in to_array(record[column]) or () if isinstance(item, str)
        ]

    links = {
        (r.tenant, r.id, work_id)
        for r in ctx.of_class("desordre")
        for work_id in get_linked_ids(r, "prestationids")
    }
    links |= {
        (r.tenant, defect_id, r.id)
        for r in ctx.of_class("prestation")
        for defect_id in get_linked_ids(r, "desordreids")
    }
    for tenant, defect_id, work_id in links:
        defect, work = ctx.find(tenant, "desordre", defect_id), ctx.find(
            tenant, "prestation", work_id
        )
        if defect and work and (end_date := to_date(work["date_fin"])):
            before = next(
                (
                    level
                    for date, _, level in reversed(get_urgency_ratings(defect))
                    if date <= end_date
                ),
                None,
            )
            follow_up_date, _, after = next(
                (
                    rating
                    for rating in get_urgency_ratings(defect)
                    if rating[0] > end_date
                ),
                [None] * 3,
            )
            if after and before:
                outcome = (
                    "improved"
                    if after < before
                    else "worsened" if after > before else "unchanged"
                )
            else:
                outcome = "no_baseline" if after else "unchecked"
            yield tenant, defect_id, work_id, end_date, before, after, follow_up_date, outcome, is_open(
                defect
            )
