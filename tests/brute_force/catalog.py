"""Reference implementations of the catalog metadata queries."""

from itertools import product

from tests.brute_force.values import group_by


def _listing(ctx):
    tables = group_by(
        ctx.table("catalog_columns"), lambda row: (row.tenant, row.table_name)
    )
    return {key: {row.column_name for row in tables[key]} for key in sorted(tables)}


def catalog_spatial_tables(ctx):
    return [
        (*key, len(columns))
        for key, columns in _listing(ctx).items()
        if "geometry" in columns and key[1][:2] != "v_"
    ]


def classify_catalog_views(ctx):
    for (tenant, name), columns in _listing(ctx).items():
        if (
            name.startswith("v_")
            and len(name) > 4
            and name.endswith(("_p", "_l", "_m"))
        ):
            yield tenant, name, "niv0", name[2:-2]
        elif name.startswith("v_"):
            yield tenant, name, "niv1" if "_id" in columns else "niv2", None


def fill_view_owners(ctx):
    owners = {}
    for tenant, name, level, object_name in classify_catalog_views(ctx):
        owners[tenant] = object_name or owners.get(tenant)
        yield tenant, name, level, owners[tenant]


def link_catalog_relations(ctx):
    columns_by_table = _listing(ctx)
    for (tenant, owner), views in group_by(
        fill_view_owners(ctx), lambda view: (view[0], view[3])
    ).items():
        for (_, parent, parent_level, _), (_, child, child_level, _) in (
            product(views, views) if owner else ()
        ):
            if (parent_level, child_level) == ("niv0", "niv1"):
                yield tenant, parent, child, f"r1-{parent}-{child}", "_id", "_id"
            if (parent_level, child_level) == (
                "niv1",
                "niv2",
            ) and f"id{parent}" in columns_by_table[tenant, child]:
                yield tenant, parent, child, f"r2-{parent}-{child}", "id", f"id{parent}"


def catalog_schema_drift(ctx):
    for table, columns in _listing(ctx).items():
        if table[1].startswith("v_"):
            continue
        declared_columns = set(ctx.schemas.get(table[1], ()))
        for column in columns - declared_columns:
            yield *table, column, (
                "stale_column" if declared_columns else "unknown_table"
            ), None
        for column in declared_columns - columns:
            yield *table, column, "missing_column", sum(
                r[column] is not None for r in ctx.tables.get(table, ())
            )
