"""Queries on child and grandchild views and their relations to layers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from embank.conventions import DEFECT
from embank.functions.binding import is_in
from embank.functions.json_text import looks_like_array
from embank.operators import children, layers, lookups, relations, views
from embank.operators.layers import VIEW_KEY
from embank.operators.records import assign_tenants, build_records, pivot_cells
from embank.plans.load import sources_by_tenant
from embank.plans.publish import replace_views, store_relations
from embank.plans.run import Run
from embank.queries.layers import load_assets_with_geometry
from embank.queries.snapshot import Snapshot

_OBSERVATION_TEXT_COLUMNS = ("id", "date", "evolution", "nombre")
_OBSERVATION_LABEL_COLUMNS = {"urgenceid": "urgence", "suiviid": "suivi"}


def _load_parent_records(snapshot: Snapshot) -> DataFrame:
    documents = assign_tenants(snapshot.documents, snapshot.registry)
    return build_records(
        documents,
        snapshot.schemas,
        snapshot.spatial,
        snapshot.view_columns,
        looks_like_array,
    )


def load_child_rows(snapshot: Snapshot, only_links: bool = False) -> DataFrame:
    """Load every tenant's child view rows. With ``only_links``, keep only the cells needed for grandchild rows."""
    return children.build_child_rows(_load_parent_records(snapshot), only_links)


def _build_spatial_child_rows(
    assets: DataFrame, spatial_classes: Iterable[str]
) -> DataFrame:
    return children.build_child_rows(
        assets.filter(is_in("cls", spatial_classes)).select(
            "tenant", "cls", "_id", "cells"
        )
    )


def _resolve_lookups(snapshot: Snapshot, child_rows: DataFrame) -> DataFrame:
    return lookups.resolve_child_keys(
        children.profile_child_keys(child_rows), snapshot.table("lookup_mapping")
    )


def decode_child_values(snapshot: Snapshot) -> DataFrame:
    """Return one row per child row and coded key, with its raw value and label."""
    rows = load_child_rows(snapshot)
    labels = lookups.child_labels(snapshot.coding.codes)
    return lookups.decode_long(
        rows.drop("column_name"), _resolve_lookups(snapshot, rows), VIEW_KEY, labels
    )


def discover_child_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each child view's keys from the data and flag those with nested values."""
    return children.profile_child_keys(load_child_rows(Snapshot(spark, data_dir))).drop(
        "view_name"
    )


def discover_grandchild_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the keys of each grandchild view, such as observation photos."""
    parents = load_child_rows(Snapshot(spark, data_dir), only_links=True)
    return children.profile_grandchild_keys(children.build_grandchild_rows(parents))


def _write_views(snapshot: Snapshot, object_type: str, new_views: views.Views) -> None:
    warehouse = snapshot.new_warehouse()
    with warehouse.updating(sources_by_tenant(snapshot.registry)) as update:
        replace_views(update, warehouse.stores[object_type], new_views, Run())


def explode_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every array column as a child view with raw codes, and return one row per view row and key."""
    snapshot = Snapshot(spark, data_dir)
    numbered = children.build_numbered_children(_load_parent_records(snapshot))
    keys = children.get_view_keys(numbered, "cls")
    _write_views(snapshot, "child", views.child_views(numbered, keys))
    return children.unpivot_view_rows(numbered, keys, "gid", "_id", "_pos")


def explode_grandchildren(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the arrays nested in child rows as grandchild views, and return one row per view row and key."""
    snapshot = Snapshot(spark, data_dir)
    numbered = children.build_numbered_grandchildren(
        load_child_rows(snapshot, only_links=True)
    )
    keys = children.get_view_keys(numbered, "parent_view")
    _write_views(snapshot, "grandchild", views.grandchild_views(numbered, keys))
    return children.unpivot_view_rows(numbered, keys, "gid", "parent_id", "_pos")


def resolve_child_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the lookup table and role of each child key that holds coded values."""
    snapshot = Snapshot(spark, data_dir)
    return _resolve_lookups(snapshot, load_child_rows(snapshot)).withColumnRenamed(
        "column_name", "key_name"
    )


def decode_child_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each coded value in the child views to its long label."""
    return decode_child_values(Snapshot(spark, data_dir)).select(
        *VIEW_KEY, "_id", "_pos", "output_name", "label"
    )


def defect_observation_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode defect observations and label them by date and urgency for display to inspectors."""
    snapshot = Snapshot(spark, data_dir)
    observations = children.build_child_rows(
        snapshot.records({DEFECT} & set(snapshot.spatial), ["observations"])
    )
    rows = children.number_children(
        pivot_cells(
            observations, _OBSERVATION_TEXT_COLUMNS, keep=_OBSERVATION_LABEL_COLUMNS
        )
    )
    decoded = lookups.decode_cells(
        rows,
        _resolve_lookups(snapshot, rows),
        VIEW_KEY,
        lookups.child_labels(snapshot.coding.codes),
    )
    label_columns = _OBSERVATION_LABEL_COLUMNS.values()
    view = pivot_cells(decoded, label_columns).select(
        "tenant", "gid", "_id", "_pos", *_OBSERVATION_TEXT_COLUMNS, *label_columns
    )
    return views.format_for_display(view)


def follow_defect_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each mapped defect to its observations and their photos."""
    assets = load_assets_with_geometry(
        Snapshot(spark, data_dir), [DEFECT], cells=["observations"]
    )
    observations = _build_spatial_child_rows(assets, [DEFECT])
    photos = children.build_numbered_grandchildren(observations).filter(
        col("child_key") == "photos"
    )
    return relations.photo_paths(
        layers.layer_rows(assets, [DEFECT]), observations, photos
    )


def published_view_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the relations between each tenant's views, with matched and unmatched child row counts."""
    snapshot = Snapshot(spark, data_dir)
    assets = load_assets_with_geometry(
        snapshot, snapshot.spatial, cells=snapshot.view_columns
    )
    layer_rows = layers.layer_rows(assets, snapshot.spatial)
    child_rows = _build_spatial_child_rows(assets, snapshot.spatial)
    grandchild_rows = children.build_grandchild_rows(child_rows)
    view_relations = relations.counted_relations(
        layers.list_layers(assets), layer_rows, child_rows, grandchild_rows
    )
    return store_relations(
        snapshot.new_warehouse(),
        view_relations,
        sources_by_tenant(snapshot.registry),
        Run(),
    )


def photo_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the photo files referenced by each tenant's views, with reference counts."""
    child_rows = load_child_rows(Snapshot(spark, data_dir))
    return children.summarize_photo_files(
        child_rows, children.build_grandchild_rows(child_rows)
    )


def ambiguous_child_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate child IDs within a view, which cause photos to join to the wrong observations."""
    return children.find_duplicate_ids(load_child_rows(Snapshot(spark, data_dir)))
