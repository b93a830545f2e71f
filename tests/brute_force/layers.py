"""Reference implementations of the map layer queries."""

from tests.brute_force.values import Shape, group_by, is_nested, segment_distance


def profile_columns(ctx):
    for (tenant, cls, column), kind in ctx.kinds.items():
        values = [r[column] for r in ctx.tables[tenant, cls] if r[column] is not None]
        yield tenant, cls, column, len(values), sum(map(is_nested, values)), kind


def layer_attribute_columns(ctx):
    return [
        (*table, name, pos)
        for table, names in ctx.layer_attributes.items()
        for pos, name in enumerate(names, 1)
    ]


def qualify_designations(ctx):
    return [
        (r.tenant, r.cls, r.id, system_id, designation)
        for r, system_id, designation in ctx.qualified
    ]


def _layers(ctx, kind):
    rows = (row for row in ctx.layer_rows if row.record.kind == kind)
    return [
        (row.tenant, row.view, row.gid, row.record.id, row.designation, row.geom.text)
        for row in rows
    ]


def point_layers(ctx):
    return _layers(ctx, "point")


def line_layers(ctx):
    return _layers(ctx, "linestring")


def polygon_layers(ctx):
    return _layers(ctx, "multipolygon")


def layer_counts_and_extents(ctx):
    rows_by_layer = group_by(ctx.layer_rows, lambda row: (row.tenant, row.view))
    for key in ctx.layers:
        rows = rows_by_layer.get(key, [])
        coords_by_axis = [
            [vertex[axis] for row in rows for vertex in row.geom.vertices]
            for axis in (0, 1)
        ]
        yield *key, len(rows), *(
            agg(values, default=None) for agg in (min, max) for values in coords_by_axis
        )


def douglas_peucker(line, tolerance=5):
    distances = [segment_distance(vertex, line[0], line[-1]) for vertex in line[1:-1]]
    if max(distances, default=0) <= tolerance:
        return [line[0], line[-1]]
    split_index = distances.index(max(distances)) + 1
    return (
        douglas_peucker(line[: split_index + 1], tolerance)
        + douglas_peucker(line[split_index:], tolerance)[1:]
    )


def simplify_line_layers(ctx):
    for row in ctx.layer_rows:
        if row.record.kind == "linestring":
            simplified = Shape(
                "MULTILINESTRING", [[douglas_peucker(line) for line in row.geom.paths]]
            )
            yield row.tenant, row.view, row.record.id, len(row.geom.vertices), len(
                simplified.vertices
            ), simplified.text


def resolve_layer_lookups(ctx):
    return [
        (*table, name, lookup_table, name[:-2])
        for table, lookups in ctx.layer_lookups.items()
        for name, lookup_table in lookups.items()
    ]


def decode_layer_lookups(ctx):
    for row in ctx.layer_rows:
        for column, lookup_table in ctx.layer_lookups[
            row.tenant, row.record.cls
        ].items():
            yield row.tenant, row.view, row.record.id, column[:-2], ctx.layer_label(
                lookup_table, row.record[column]
            )


def defect_point_view(ctx):
    for row in ctx.layer_rows:
        if row.view == "v_desordre_p":
            r, lookups = row.record, ctx.layer_lookups[row.tenant, "desordre"]
            raw_values = r["linearid"], r["date_debut"], r["commentaire"]
            labels = (
                ctx.layer_label(lookups.get(c), r[c])
                for c in ("typedesordreid", "categoriedesordreid", "coteid")
            )
            yield row.tenant, row.gid, r.id, row.designation, *raw_values, *labels, row.geom.text


def export_layer_features(ctx):
    for row in ctx.layer_rows:
        table = row.tenant, row.record.cls
        cells, lookups = (
            row.record.cells | {"designation": row.designation},
            ctx.layer_lookups[table],
        )
        properties = {
            name: cells.get(name)
            for name in ctx.layer_attributes[table]
            if name not in lookups
        }
        properties |= {
            name[:-2]: ctx.layer_label(lookup_table, cells.get(name))
            for name, lookup_table in lookups.items()
        } | {"gid": row.gid}
        n_properties = sum(
            value is not None and name not in ("_id", "geom")
            for name, value in properties.items()
        )
        geojson_type = {
            "POINT": "Point",
            "MULTILINESTRING": "MultiLineString",
            "MULTIPOLYGON": "MultiPolygon",
        }[row.geom.type]
        yield row.tenant, row.view, row.record.id, geojson_type, len(
            row.geom.vertices
        ), n_properties, properties.get("designation")
