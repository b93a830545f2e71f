"""Expected results for the data quality queries."""

import re
from collections import Counter

from tests.brute_force.values import (
    group_by,
    parse_json,
    to_array,
    to_code,
    to_point,
    to_text,
)


def hierarchy_orphans(snapshot):
    for r in filter(snapshot.needs_chain, snapshot.spatial_records):
        ancestors, missing_id = snapshot.chain(r.tenant, r["linearid"])
        if len(ancestors) < 3:
            yield r.tenant, r.cls, r.id, ("section", "levee", "system")[
                len(ancestors)
            ], missing_id


def reconcile_layer_counts(snapshot):
    return [
        (*key, n)
        for key, n in Counter(
            (r.tenant, r.cls, snapshot.placement(r)) for r in snapshot.spatial_records
        ).items()
    ]


def _is_object_array(array):
    return array is not None and all(isinstance(element, dict) for element in array)


def _get_quarantine_reason(snapshot, record, column):
    if column == "geometry" and not record.shape:
        return "bad_geometry"
    if column in ("positiondebut", "positionfin") and not to_point(record[column]):
        return "bad_position"
    if not (
        view := snapshot.child_views.get((record.tenant, f"v_{record.cls}{column}"))
    ):
        return None
    array = to_array(record[column])
    if not _is_object_array(array):
        return "not_array" if array is None else "bad_element"
    nested = [to_text(element.get(key)) for element in array for key in view.inner_keys]
    return (
        None
        if all(text is None or _is_object_array(to_array(text)) for text in nested)
        else "bad_inner_array"
    )


def quarantine_invalid_values(snapshot):
    for r in snapshot.spatial_records:
        for column, value in r.cells.items():
            if reason := _get_quarantine_reason(snapshot, r, column):
                yield r.tenant, r.cls, r.id, column, reason, value


def unresolved_codes(snapshot):
    coded_rows = [
        (
            r,
            r.record.cells,
            snapshot.layer_lookups[r.tenant, r.record.cls],
            snapshot.layer_label,
        )
        for r in snapshot.layer_rows
    ]
    coded_rows += [
        (r, r.cells, snapshot.child_lookups[r.tenant, r.view], snapshot.child_label)
        for r in snapshot.children
    ]
    unresolved_counts = Counter()
    for row, cells, lookups, get_label in coded_rows:
        for name, ref in lookups.items():
            if (value := cells.get(name)) is not None and get_label(ref, value) is None:
                reason = (
                    "null_label"
                    if (ref, to_code(value)) in snapshot.codes
                    else "unknown_code"
                )
                unresolved_counts[
                    row.tenant, row.view, name[:-2], value, ref, reason
                ] += 1
    return [(*key, n_rows) for key, n_rows in unresolved_counts.items()]


def undeclared_keys(snapshot):
    undeclared = (
        (r.tenant, r.cls, key)
        for r in snapshot.records
        for key in r.keys - {"_rev", "@class", *snapshot.schemas[r.cls]}
    )
    for (tenant, cls, key), n_records in Counter(undeclared).items():
        distant_ancestors = [
            snapshot.classes[name]
            for name, hops in snapshot.hops[cls].items()
            if hops > 5 and name in snapshot.classes
        ]
        yield tenant, cls, key, n_records, any(
            key in ancestor.attributes for ancestor in distant_ancestors
        )


def dangling_references(snapshot):
    for r in snapshot.records:
        for column, (_, _, kind, type_name) in snapshot.inherited[r.cls].items():
            if kind != "reference" or type_name.startswith("ref") or r[column] is None:
                continue
            array = to_array(r[column])
            for target_id in (
                {r[column]}
                if array is None
                else {item for item in array if isinstance(item, str)}
            ):
                target = snapshot.by_id.get((r.tenant, target_id))
                if not target or type_name not in snapshot.hops[target.cls]:
                    yield r.tenant, r.cls, r.id, column, target_id, (
                        "wrong_class" if target else "missing"
                    )


def extract_revision(doc):
    fields = parse_json(doc)
    return (
        fields["_rev"]
        if isinstance(fields, dict) and isinstance(fields.get("_rev"), str)
        else None
    )


def cross_source_copies(snapshot):
    valid_keys = [
        key
        for key, doc in snapshot.documents.items()
        if isinstance(parse_json(doc), dict)
    ]
    for doc_id, keys in group_by(sorted(valid_keys), lambda key: key[1]).items():
        if len(keys) > 1:
            docs = [snapshot.documents[key] for key in keys]
            matches = (
                re.match("([0-9]{1,9})-", extract_revision(doc) or "") for doc in docs
            )
            revisions = [int(match[1]) if match else 0 for match in matches]
            yield doc_id, len(keys), len(set(docs)), max(revisions), keys[
                revisions.index(max(revisions))
            ][0]


def count_column_values(snapshot):
    """Return value counts per (class, column), excluding columns that are nested in any tenant."""
    nested = {
        (cls, column)
        for (_, cls, column), kind in snapshot.kinds.items()
        if kind == "nested"
    }
    cells = group_by(
        ((r.cls, *cell) for r in snapshot.records for cell in r.cells.items()),
        lambda cell: cell[:2],
    )
    return {
        key: Counter(cell[2] for cell in group)
        for key, group in cells.items()
        if key not in nested
    }
