"""Expected results for the streaming queries after all input has been processed."""

from collections import defaultdict

from tests.brute_force.children import discover_child_keys
from tests.brute_force.defects import get_latest_urgency
from tests.brute_force.values import fold, group_by, to_array
from tests.brute_force.world import TECHNICAL_COLUMNS


def stream_load_exports(snapshot):
    for table, records in snapshot.tables.items():
        ids = [r.id for r in records]
        yield *table, len(records), sum(len(r.cells) for r in records), min(ids), max(
            ids
        )


def stream_upsert_documents(snapshot):
    for key, change in snapshot.latest_changes.items():
        state = (
            (None, None, None)
            if change.deleted
            else (*snapshot.route(change.doc), change.doc)
        )
        yield *key, change.seq, bool(change.deleted), *state


def stream_edit_activity(snapshot):
    timestamped = (change for change in snapshot.changes if change.changed_at)
    windows = group_by(
        timestamped,
        lambda c: (
            c.source_db,
            c.changed_at.replace(minute=0, second=0, microsecond=0),
        ),
    )
    for key, changes in windows.items():
        yield *key, len(changes), sum(bool(c.deleted) for c in changes), len(
            {c.doc_id for c in changes}
        )


def _iter_change_records(snapshot):
    for tenant, change in snapshot.tenant_changes:
        if not change.deleted and (
            record := snapshot.record(tenant, change.doc_id, change.doc)
        ):
            yield change.seq, record


def stream_defect_point_updates(snapshot):
    for seq, r in _iter_change_records(snapshot):
        if (
            r.cls == "desordre"
            and r.kind == "point"
            and (qualified := snapshot.qualify(r))
        ):
            label = snapshot.layer_label(
                snapshot.tableref("desordre", "typedesordreid"), r["typedesordreid"]
            )
            yield r.tenant, seq, r.id, qualified[1], label, r.drawn.text


def stream_urgency_escalations(snapshot):
    def get_urgency(doc):
        record = snapshot.record("", "", doc)
        return (
            get_latest_urgency(record) if record and record.cls == "desordre" else None
        )

    latest = {}
    for tenant, change in snapshot.tenant_changes:
        key = tenant, change.doc_id
        old = (
            latest[key]
            if key in latest
            else get_urgency(snapshot.documents.get((change.source_db, change.doc_id)))
        )
        latest[key] = new = None if change.deleted else get_urgency(change.doc)
        if new in (3, 4) and (old or 0) < new:
            yield tenant, change.seq, fold(change.doc_id), old, new


def stream_new_child_keys(snapshot):
    known_keys = {row[:4] for row in discover_child_keys(snapshot)}
    seqs_by_key = defaultdict(set)
    for seq, r in _iter_change_records(snapshot):
        for column in (
            r.cells.keys() - TECHNICAL_COLUMNS
            if "geometry" in snapshot.schemas[r.cls]
            else ()
        ):
            for key in {
                key
                for item in to_array(r[column]) or ()
                if isinstance(item, dict)
                for key in item
            } - {"_id"}:
                seqs_by_key[r.tenant, r.cls, column, key].add(seq)
    return [
        (*key, min(seqs), len(seqs))
        for key, seqs in seqs_by_key.items()
        if key not in known_keys
    ]
