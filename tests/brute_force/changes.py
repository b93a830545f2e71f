"""Reference implementations of the batch queries on the change feed."""

from collections import defaultdict

from tests.brute_force.quality import extract_revision
from tests.brute_force.values import INVALID, parse_json


def next_night_full_reload(ctx):
    before, after = ctx.tables, ctx.next_night.tables
    return [
        (*table, len(before.get(table, ())), len(after.get(table, ())))
        for table in before | after
    ]


def merge_change_feed(ctx):
    for r in ctx.next_night.records:
        change = ctx.latest_changes.get((ctx.sources[r.tenant], r.doc_id))
        action = (
            "kept"
            if not change
            else "updated" if (r.tenant, r.id) in ctx.by_id else "inserted"
        )
        yield r.tenant, r.cls, r.id, r["designation"], len(
            r.cells
        ), action, change and change.seq


def _json_equal(a, b):
    return a == b or (
        None not in (a, b)
        and parse_json(a) is not INVALID
        and parse_json(a) == parse_json(b)
    )


def changed_cells(ctx):
    old, new = (
        {(r.tenant, r.cls, r.id): r.cells for r in snapshot.records}
        for snapshot in (ctx, ctx.next_night)
    )
    for key in old | new:
        before, after = old.get(key, {}), new.get(key, {})
        change_type = "added" if not before else "removed" if not after else "edited"
        for column in before | after:
            are_strings = change_type == "edited" and all(
                column in s.by_id[key[::2]].strings for s in (ctx, ctx.next_night)
            )
            if (
                before[column] != after[column]
                if are_strings
                else not _json_equal(before.get(column), after.get(column))
            ):
                yield *key, column, change_type, before.get(column), after.get(column)


def incremental_layer_refresh(ctx):
    old, new = (
        {
            (row.tenant, row.view, row.record.id): (row.designation, row.geom.text)
            for row in snapshot.layer_rows
        }
        for snapshot in (ctx, ctx.next_night)
    )
    for key in old | new:
        if old.get(key) != new.get(key):
            action = (
                "insert" if key not in old else "delete" if key not in new else "update"
            )
            yield *key, action, *new.get(key, (None, None))


def record_version_history(ctx):
    histories = defaultdict(
        list, {key: [(None, False, doc)] for key, doc in ctx.documents.items()}
    )
    for change in ctx.changes:
        histories[change.source_db, change.doc_id].append(
            (change.seq, bool(change.deleted), change.doc)
        )
    for key, versions in histories.items():
        for version, (seq, deleted, doc) in enumerate(versions, 1):
            to_seq = versions[version][0] if version < len(versions) else None
            yield *key, version, seq, to_seq, extract_revision(
                doc
            ), deleted, to_seq is None and not deleted
