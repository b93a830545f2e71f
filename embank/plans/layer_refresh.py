"""Build and incrementally update base layers: map layers with only ``gid``, ``_id``, ``designation`` and ``geom``.

They are stored separately from the published layers, which :mod:`embank.plans.view_refresh` maintains.
The functions take *assets*: stored or staged records with :data:`embank.operators.layers.COLUMNS` pivoted to columns.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from embank.functions.binding import is_in
from embank.functions.maps import to_cells
from embank.operators import hierarchy, layers
from embank.operators.layers import VIEW_KEY
from embank.operators.records import RECORD_KEY, TABLE_KEY, pivot_cells
from embank.plans.run import Run
from embank.sources.listing import STRING_TYPE, Table
from embank.sources.scratch import collect_distinct_keys, stage
from embank.sources.warehouse import Warehouse

_COLUMNS = {
    "gid": "bigint",
    "_id": STRING_TYPE,
    "designation": STRING_TYPE,
    "geom": STRING_TYPE,
}
_DISPLAY_COLUMNS = ("designation", "geom")
_ROW_KEY = [*VIEW_KEY, "_id"]


def _build_layer_rows(
    objects: DataFrame, chains: DataFrame, chained_tables: DataFrame
) -> DataFrame:
    with_chains = hierarchy.attach_chains(
        layers.draw(objects).filter(isnotnull("view_name")), chains, chained_tables
    )
    return hierarchy.qualify(with_chains).select(
        *_ROW_KEY, "designation", layers.geom_text()
    )


def _overwrite_layers(
    warehouse: Warehouse,
    rows: DataFrame,
    layer_keys: Iterable[tuple[str, str]],
    run: Run,
) -> None:
    tables = [
        Table(tenant, name, _COLUMNS, "records", run.day)
        for tenant, name in sorted(layer_keys)
    ]
    numbered = layers.number_layers(rows).select(*VIEW_KEY, to_cells(_COLUMNS))
    with warehouse.updating({table.tenant for table in tables}) as update:
        update.replace(warehouse.base_layers, numbered, tables, in_order=True)


def store_layers(
    warehouse: Warehouse, assets: DataFrame, spatial_classes: Iterable[str], run: Run
) -> None:
    """Build and write all base layers for the assets."""
    objects = assets.filter(is_in("cls", spatial_classes))
    rows = stage(
        _build_layer_rows(
            objects,
            hierarchy.build_section_chains(assets),
            hierarchy.find_chained_tables(objects),
        )
    )
    _overwrite_layers(warehouse, rows, collect_distinct_keys(rows, *VIEW_KEY), run)


def update_layers(
    warehouse: Warehouse,
    old_assets: DataFrame,
    new_assets: DataFrame,
    edited_keys: DataFrame,
    spatial_classes: Iterable[str],
    run: Run,
) -> DataFrame:
    """Incrementally update layers built from ``old_assets`` to match ``new_assets``, and return the changes.

    ``edited_keys`` lists the ``(tenant, _id)`` of records that may have changed. Other objects are rebuilt only if
    their section's system was added, removed or renamed, or their table started or stopped requiring chains.
    Unchanged layers are not rewritten.
    """
    store = warehouse.base_layers
    key = list(RECORD_KEY)
    is_spatial = is_in("cls", spatial_classes)
    objects = new_assets.filter(is_spatial)
    chains = stage(hierarchy.build_complete_chains(new_assets))
    chained_tables = hierarchy.find_chained_tables(objects)
    changed_sections = hierarchy.find_changed_sections(old_assets, new_assets)
    changed_tables = hierarchy.symmetric_difference(
        hierarchy.find_chained_tables(old_assets.filter(is_spatial)), chained_tables
    )
    affected_keys = stage(
        edited_keys.select(*key)
        .union(
            objects.join(changed_sections, ["tenant", "linearid"], "left_semi").select(
                *key
            )
        )
        .union(objects.join(changed_tables, list(TABLE_KEY), "left_semi").select(*key))
    )

    def read_layer_rows(tables: Iterable[Table]) -> DataFrame:
        return pivot_cells(
            store.rows(tables, ["_id", *_DISPLAY_COLUMNS]), ["_id", *_DISPLAY_COLUMNS]
        )

    catalog = store.catalog(
        tenant for (tenant,) in collect_distinct_keys(affected_keys, "tenant")
    )
    old_rows = (
        read_layer_rows(catalog)
        .join(affected_keys, key, "left_semi")
        .select(*_ROW_KEY, struct(*_DISPLAY_COLUMNS).alias("before"))
    )
    new_rows = _build_layer_rows(
        objects.join(affected_keys, key, "left_semi"), chains, chained_tables
    )
    joined = old_rows.join(
        new_rows.select(*_ROW_KEY, struct(*_DISPLAY_COLUMNS).alias("after")),
        _ROW_KEY,
        "full",
    )
    action = (
        when(isnull("before"), "insert")
        .when(isnull("after"), "delete")
        .otherwise("update")
        .alias("action")
    )
    is_changed = ~col("before").eqNullSafe(col("after"))
    changes = stage(joined.filter(is_changed).select(*_ROW_KEY, action, "after.*"))

    stale_layers = collect_distinct_keys(changes, *VIEW_KEY)
    unchanged_rows = read_layer_rows(
        table for table in catalog if table.key in stale_layers
    ).join(changes, _ROW_KEY, "left_anti")
    _overwrite_layers(
        warehouse,
        unchanged_rows.unionByName(
            changes.filter(col("action") != "delete").drop("action")
        ),
        stale_layers,
        run,
    )
    return changes
