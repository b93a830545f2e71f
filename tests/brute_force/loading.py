"""Expected results for the document loading queries."""

import re
from collections import Counter

from tests.brute_force.values import group_by, parse_json, to_date, to_number


def _get_source_tenant_pairs(snapshot, table):
    return {
        (row.source_db, row.tenant)
        for row in snapshot.table(table)
        if None not in (row.source_db, row.tenant)
    }


def read_export_files(snapshot):
    by_source = group_by(snapshot.table("source_docs"), lambda row: row.source_db)
    for source, tenant in _get_source_tenant_pairs(snapshot, "source_registry"):
        lines = [
            re.sub("[\r\n]", " ", row.doc)
            for row in by_source.get(source, ())
            if row.doc is not None
        ]
        n_malformed = sum(not isinstance(parse_json(line), dict) for line in lines)
        yield source, tenant, len(lines), len(set(lines)), n_malformed, sum(
            map(len, lines)
        )


def route_documents(snapshot):
    return [(*key, *snapshot.route(doc)) for key, doc in snapshot.documents.items()]


def defect_class_table(snapshot):
    columns = (
        "_id designation linearid geometry positiondebut positionfin prdebut valid typedesordreid commentaire "
        "observations"
    ).split()
    return [
        (r.tenant, *(r[name] for name in columns))
        for r in snapshot.load(snapshot.sources, {"desordre": columns}).values()
    ]


def load_class_tables(snapshot):
    return [
        (r.tenant, r.cls, r.id, *cell)
        for r in snapshot.records
        for cell in r.cells.items()
    ]


def manifest_counts(snapshot):
    doc_counts = Counter(
        (row.source_db, row.doc_id) for row in snapshot.table("source_docs")
    )
    for tenant, source in snapshot.sources.items():
        keys = [key for key in doc_counts if key[0] == source]
        for (cls, status), group in group_by(
            keys, lambda key: snapshot.route(snapshot.documents[key])
        ).items():
            yield tenant, cls or "", status, source, len(group), sum(
                doc_counts[key] - 1 for key in group
            )


def register_sources(snapshot):
    registered = _get_source_tenant_pairs(snapshot, "source_registry")
    return [
        (*pair, pair not in registered)
        for pair in registered | _get_source_tenant_pairs(snapshot, "load_requests")
    ]


def load_requested_source(snapshot):
    new_pairs = _get_source_tenant_pairs(
        snapshot, "load_requests"
    ) - _get_source_tenant_pairs(snapshot, "source_registry")
    requests = [
        row
        for row in snapshot.table("load_requests")
        if (row.source_db, row.tenant) in new_pairs
    ]
    requests.sort(
        key=lambda row: (-row.requested_at.timestamp(), row.source_db, row.tenant)
    )
    requested = {row.tenant: row.source_db for row in requests[:1]}
    sources = snapshot.sources | requested
    counts = Counter(
        (record.tenant, record.cls) for record in snapshot.load(sources).values()
    )
    return [
        (tenant, cls, sources[tenant], n, tenant in requested)
        for (tenant, cls), n in counts.items()
    ]


def typed_class_tables(snapshot):
    validators = {
        "eint": lambda text: bool(re.fullmatch("-?[0-9]{1,18}", text)),
        "edouble": lambda text: to_number(text) is not None,
        "eboolean": lambda text: text in ("true", "false"),
        "edate": lambda text: to_date(text) is not None,
    }
    for (tenant, cls), records in snapshot.tables.items():
        for column, (*_, type_name) in snapshot.inherited[cls].items():
            if type_name in validators:
                valid_flags = [
                    validators[type_name](r[column])
                    for r in records
                    if r[column] is not None
                ]
                yield tenant, cls, column, type_name, valid_flags.count(
                    True
                ), valid_flags.count(False)
