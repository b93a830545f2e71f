"""Expected results for the queries that run end-to-end warehouse jobs."""

import re
from collections import Counter, defaultdict

from tests.brute_force.quality import extract_revision
from tests.brute_force.values import group_by
from tests.compare import canonical_json


def _get_decoded_column_names(names, lookups):
    return {name[:-2] if name in lookups else name for name in names}


def _views(snapshot):
    for (tenant, view), cls in snapshot.layers.items():
        n_rows = sum(
            (row.tenant, row.view) == (tenant, view) for row in snapshot.layer_rows
        )
        names = _get_decoded_column_names(
            snapshot.layer_attributes[tenant, cls], snapshot.layer_lookups[tenant, cls]
        )
        yield tenant, view, 0, n_rows, names | {"gid", "geom"}
    for key, view in snapshot.child_views.items():
        yield *key, 1, len(view.rows), _get_decoded_column_names(
            view.keys, snapshot.child_lookups[key]
        ) | {"gid", "_id", "_pos"}
    for key, view in snapshot.grandchild_views.items():
        yield *key, 2, len(view.rows), {
            *view.keys,
            "gid",
            "id" + view.rows[0].parent.view,
            "_pos",
        }


def build_and_publish_views(snapshot):
    return [(*view, ",".join(sorted(columns))) for *view, columns in _views(snapshot)]


def nightly_refresh_all(snapshot):
    for (tenant, cls), records in snapshot.tables.items():
        yield tenant, "table", cls, len(records), len(snapshot.schemas[cls])
    for tenant, view, level, n_rows, columns in _views(snapshot):
        yield tenant, ("layer", "child", "grandchild")[level], view, n_rows, len(
            columns
        )


def resume_interrupted_refresh(snapshot):
    view_rows = snapshot.layer_rows + snapshot.children + snapshot.grandchildren
    for index, tenant in enumerate(snapshot.sources):
        counts = (
            sum(row.tenant == tenant for row in rows)
            for rows in (snapshot.records, view_rows)
        )
        yield tenant, 1 if index < len(snapshot.sources) // 2 else 2, *counts


def _get_view_cells(snapshot):
    """Return the rows of each (tenant, view) as dictionaries of non-null column values."""

    def decode_cells(cells, lookups, get_label):
        uncoded = {name: value for name, value in cells.items() if name not in lookups}
        return uncoded | {
            name[:-2]: get_label(tableref, cells.get(name))
            for name, tableref in sorted(lookups.items())
        }

    rows = defaultdict(list)
    for row in snapshot.layer_rows:
        table = row.tenant, row.record.cls
        cells = row.record.cells | {"designation": row.designation}
        attributes = {
            name: cells.get(name) for name in snapshot.layer_attributes[table]
        }
        decoded = decode_cells(
            attributes, snapshot.layer_lookups[table], snapshot.layer_label
        )
        rows[row.tenant, row.view].append(
            decoded | {"gid": row.gid, "geom": row.geom.text}
        )
    for row in snapshot.children:
        decoded = decode_cells(
            row.cells,
            snapshot.child_lookups[row.tenant, row.view],
            snapshot.child_label,
        )
        rows[row.tenant, row.view].append(
            decoded | {"gid": row.gid, "_id": row.record.id, "_pos": row.pos}
        )
    for row in snapshot.grandchildren:
        key_cells = {
            "gid": row.gid,
            "id" + row.parent.view: row.parent.cells.get("id"),
            "_pos": row.pos,
        }
        rows[row.tenant, row.view].append(row.cells | key_cells)
    for view in rows.values():
        view[:] = [
            {name: canonical_json(str(v)) for name, v in row.items() if v is not None}
            for row in view
        ]
    return rows


def incremental_view_refresh(snapshot):
    def to_multiset(rows, *ignored_columns):
        return Counter(
            frozenset(cell for cell in row.items() if cell[0] not in ignored_columns)
            for row in rows
        )

    old_schemas, new_schemas = (
        {view[:3]: view[4] for view in _views(s)}
        for s in (snapshot, snapshot.next_night)
    )
    old_rows = _get_view_cells(snapshot)
    new_rows = _get_view_cells(snapshot.next_night)
    for key in old_schemas | new_schemas:
        before = old_rows[key[:2]]
        after = new_rows[key[:2]]
        old_cols, new_cols = old_schemas.get(key, set()), new_schemas.get(key, set())
        changed = old_cols != new_cols or to_multiset(before) != to_multiset(after)
        action = (
            "created"
            if not old_cols
            else "vanished" if not new_cols else "rewritten" if changed else "kept"
        )
        names = (
            ",".join(sorted(columns))
            for columns in (new_cols, new_cols - old_cols, old_cols - new_cols)
        )
        old_counts = to_multiset(before, "gid")
        new_counts = to_multiset(after, "gid")
        yield *key, action, len(after), *names, (new_counts - old_counts).total(), (
            old_counts - new_counts
        ).total()


def publish_tenant_databases(snapshot):
    """Yield the expected rows, omitting the implementation-defined ``database_name`` column."""
    for (tenant, cls), records in snapshot.tables.items():
        for column in snapshot.schemas[cls]:
            yield tenant, "table", cls, column, len(records), sum(
                column in r.cells for r in records
            ), snapshot.sources[tenant]
    rows = _get_view_cells(snapshot)
    for tenant, view, level, n_rows, columns in _views(snapshot):
        for column in columns:
            n_values = sum(column in row for row in rows[tenant, view])
            yield tenant, ("layer", "child", "grandchild")[
                level
            ], view, column, n_rows, n_values, None


def keep_sql_names_current(snapshot):
    catalogs = [
        group_by(publish_tenant_databases(s), lambda row: row[:3])
        for s in (snapshot, snapshot.next_night)
    ]
    published = {}
    for stage, catalog in enumerate([*catalogs, *reversed(catalogs)], 1):
        published |= catalog
        for key, columns in published.items():
            if key in catalog:
                yield stage, *key, columns[0][4], len(columns), sum(
                    column[5] for column in columns
                )
            else:
                yield stage, *key, 0, len(columns) if key[1] == "table" else 0, 0


def consolidate_tenant_layers(snapshot):
    def revision_sort_key(row):
        match = re.match(
            "([0-9]{1,9})-",
            extract_revision(
                snapshot.documents[snapshot.sources[row.tenant], row.record.doc_id]
            )
            or "",
        )
        return int(match[1]) if match else 0, row.tenant

    merged_schemas = defaultdict(set)
    for _, view, level, _, columns in _views(snapshot):
        merged_schemas[view, level] |= columns
    cells = {
        (*view, row["gid"]): row
        for view, rows in _get_view_cells(snapshot).items()
        for row in rows
    }
    rows_by_id = group_by(snapshot.layer_rows, lambda row: row.record.id)
    latest_rows = (
        max(rows_by_id[record_id], key=revision_sort_key)
        for record_id in sorted(rows_by_id)
    )
    for view, rows in group_by(latest_rows, lambda row: row.view).items():
        for gid, row in enumerate(rows, 1):
            row_cells = cells[row.tenant, view, canonical_json(str(row.gid))]
            designation = row.designation if "designation" in row_cells else None
            counts = (
                len(rows_by_id[row.record.id]),
                len(merged_schemas[view, 0]),
                len(row_cells),
            )
            yield view, gid, row.record.id, row.tenant, designation, row.geom.text, *counts
