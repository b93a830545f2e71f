"""Reference implementations of the queries on child and grandchild views."""

from tests.brute_force.values import group_by, to_date


def discover_child_keys(ctx):
    for (tenant, _), view in ctx.child_views.items():
        first_row = view.rows[0]
        for key in view.keys:
            values = [row.cells[key] for row in view.rows if key in row.cells]
            n_values = sum(value is not None for value in values)
            yield tenant, first_row.record.cls, first_row.column, key, len(
                values
            ), n_values, view.kinds[key]


def discover_grandchild_keys(ctx):
    for (tenant, _), view in ctx.grandchild_views.items():
        first_row = view.rows[0]
        for key in view.keys:
            n_elements = sum(key in row.cells for row in view.rows)
            yield tenant, first_row.record.cls, first_row.parent.column, first_row.key, key, n_elements


def explode_children(ctx):
    for view_key, view in ctx.child_views.items():
        yield from (
            (*view_key, r.gid, r.record.id, r.pos, key, r.cells.get(key))
            for r in view.rows
            for key in view.keys
        )


def explode_grandchildren(ctx):
    for view_key, view in ctx.grandchild_views.items():
        yield from (
            (*view_key, r.gid, r.parent_id, r.pos, key, r.cells.get(key))
            for r in view.rows
            for key in view.keys
        )


def resolve_child_lookups(ctx):
    for view_key, lookups in ctx.child_lookups.items():
        for lookup_table, keys in group_by(sorted(lookups), lookups.get).items():
            yield from (
                (*view_key, key, lookup_table, key[:-2], f"{lookup_table}{i}")
                for i, key in enumerate(keys, 1)
            )


def decode_child_lookups(ctx):
    for row in ctx.children:
        for key, lookup_table in ctx.child_lookups[row.tenant, row.view].items():
            yield row.tenant, row.view, row.record.id, row.pos, key[
                :-2
            ], ctx.child_label(lookup_table, row.cells.get(key))


def _filter_by_view(rows, view):
    return [row for row in rows if row.view == view]


def defect_observation_display(ctx):
    for row in _filter_by_view(ctx.children, "v_desordreobservations"):
        lookups, date = ctx.child_lookups[row.tenant, row.view], row.cells.get("date")
        urgency, follow_up = (
            ctx.child_label(lookups.get(key), row.cells.get(key))
            for key in ("urgenceid", "suiviid")
        )
        raw_values = (
            row.cells.get(key) for key in ("id", "date", "evolution", "nombre")
        )
        label = None if None in (date, urgency) else f"{date} : {urgency}"
        yield row.tenant, row.gid, row.record.id, row.pos, *raw_values, urgency, follow_up, label


def follow_defect_relations(ctx):
    observations = group_by(
        _filter_by_view(ctx.children, "v_desordreobservations"),
        lambda row: (row.tenant, row.record.id),
    )
    photos = group_by(
        _filter_by_view(ctx.grandchildren, "v_desordreobservationsphotos"),
        lambda row: (row.tenant, row.parent_id),
    )
    for row in ctx.layer_rows:
        if row.record.cls != "desordre":
            continue
        matched_observations = [
            (o.pos, o.cells.get("id"))
            for o in observations.get((row.tenant, row.record.id), ())
        ]
        for pos, observation_id in matched_observations or [(None, None)]:
            matched_photos = (
                photos.get((row.tenant, observation_id), ())
                if observation_id is not None
                else ()
            )
            for photo in [(p.gid, p.cells.get("chemin")) for p in matched_photos] or [
                (None, None)
            ]:
                yield row.tenant, row.view, row.record.id, pos, observation_id, *photo


def published_view_relations(ctx):
    layer_row_keys = {(row.tenant, row.view, row.record.id) for row in ctx.layer_rows}
    for (tenant, layer), cls in ctx.layers.items():
        for (child_tenant, child), view in ctx.child_views.items():
            if (child_tenant, view.rows[0].record.cls) == (tenant, cls):
                n_matched = sum(
                    (tenant, layer, row.record.id) in layer_row_keys
                    for row in view.rows
                )
                yield tenant, layer, child, f"r1-{layer}-{child}", "_id", "_id", n_matched, len(
                    view.rows
                ) - n_matched
    for (tenant, child), view in ctx.grandchild_views.items():
        parent = view.rows[0].parent.view
        parent_ids = {
            row.cells.get("id") for row in ctx.child_views[tenant, parent].rows
        } - {None}
        n_matched = sum(row.parent_id in parent_ids for row in view.rows)
        yield tenant, parent, child, f"r2-{parent}-{child}", "id", f"id{parent}", n_matched, len(
            view.rows
        ) - n_matched


def photo_file_inventory(ctx):
    photo_rows = (
        row for row in ctx.children + ctx.grandchildren if row.cells.get("chemin")
    )
    for key, rows in group_by(
        photo_rows, lambda row: (row.tenant, row.cells["chemin"].replace("\\", "/"))
    ).items():
        first_date = min(
            filter(None, (to_date(row.cells.get("date")) for row in rows)), default=None
        )
        yield *key, len(rows), len({row.record.id for row in rows}), first_date


def ambiguous_child_ids(ctx):
    for key, rows in group_by(
        ctx.children, lambda row: (row.tenant, row.view, row.cells.get("id"))
    ).items():
        if key[2] is not None and len(rows) > 1:
            record_ids = {row.record.id for row in rows}
            yield *key, len(rows), len(record_ids), min(record_ids)
