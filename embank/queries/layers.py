"""Queries on map layers: their columns, rows, labels and exports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count, size

from embank.conventions import DEFECT, LAYER_SUFFIXES, LINE, POINT, POLYGON
from embank.operators import hierarchy, layers, lookups, profile, spatial
from embank.operators.layers import VIEW_KEY
from embank.operators.records import TABLE_KEY, pivot_cells
from embank.operators.views import LayerBuilder
from embank.plans.load import sources_by_tenant
from embank.queries.snapshot import Snapshot
from embank.sources.geojson import FeatureExport
from embank.sources.scratch import scratch_folder, stage

_DEFECT_TEXT_COLUMNS = ("date_debut", "commentaire")
_DEFECT_LABEL_COLUMNS = {
    "typedesordreid": "typedesordre",
    "categoriedesordreid": "categoriedesordre",
    "coteid": "cote",
}


def load_assets_with_geometry(
    snapshot: Snapshot,
    classes: Iterable[str],
    kinds: Iterable[str] = tuple(LAYER_SUFFIXES),
    cells: Iterable[str] = (),
) -> DataFrame:
    """Load and stage the records of ``classes`` and the hierarchy classes, with their layer geometry.

    Only the cells named in ``cells`` are kept.
    """
    cells = list(cells)
    records = snapshot.records(
        [*classes, *hierarchy.CLASSES], [*layers.COLUMNS, *cells]
    )
    return stage(layers.draw(pivot_cells(records, layers.COLUMNS, keep=cells), kinds))


def _coded_columns(snapshot: Snapshot) -> list[str]:
    return lookups.filter_coded_columns(
        snapshot.table("lookup_mapping"), snapshot.view_columns
    )


def _resolve_lookups(snapshot: Snapshot, records: DataFrame) -> DataFrame:
    attributes = profile.layer_attributes(
        profile.profile_populated_columns(records), snapshot.spatial
    )
    return lookups.resolve_layer_columns(attributes, snapshot.table("lookup_mapping"))


def decode_layer_values(snapshot: Snapshot) -> DataFrame:
    """Return one row per layer row and coded column, with its raw value and label."""
    assets = load_assets_with_geometry(
        snapshot, snapshot.spatial, cells=_coded_columns(snapshot)
    )
    rows = layers.layer_rows(assets, snapshot.spatial)
    return lookups.decode_long(
        rows,
        _resolve_lookups(snapshot, assets),
        TABLE_KEY,
        lookups.layer_labels(snapshot.coding.codes),
    )


def _build_layers_of_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    rows = layers.layer_rows(
        load_assets_with_geometry(snapshot, snapshot.spatial, [kind]), snapshot.spatial
    )
    numbered = layers.number_layers(
        rows.select(*VIEW_KEY, "_id", "designation", "geom")
    )
    return numbered.select(*VIEW_KEY, "gid", "_id", "designation", layers.geom_text())


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column of every tenant's class tables as empty, scalar or nested."""
    snapshot = Snapshot(spark, data_dir)
    return profile.profile_declared_columns(snapshot.records(), snapshot.schemas)


def layer_attribute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attribute columns exposed by each tenant's layers."""
    snapshot = Snapshot(spark, data_dir)
    records = snapshot.records(snapshot.spatial, snapshot.view_columns)
    return profile.layer_attributes(
        profile.profile_populated_columns(records), snapshot.spatial
    )


def qualify_designations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix each spatial object's designation with that of its levee system."""
    snapshot = Snapshot(spark, data_dir)
    linked = hierarchy.link_objects(
        stage(snapshot.wide(snapshot.asset_classes, hierarchy.COLUMNS)),
        snapshot.spatial,
    )
    return hierarchy.qualify(linked).select(
        "tenant", "cls", "_id", "system_id", "designation"
    )


def point_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point layer of each spatial table, using surveyed positions where available."""
    return _build_layers_of_kind(spark, data_dir, POINT)


def line_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line layer of each spatial table, using surveyed endpoints where both are available."""
    return _build_layers_of_kind(spark, data_dir, LINE)


def polygon_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the polygon layer of each spatial table."""
    return _build_layers_of_kind(spark, data_dir, POLYGON)


def layer_counts_and_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each layer's row count and bounding box, so a map can skip empty layers and zoom to the others."""
    snapshot = Snapshot(spark, data_dir)
    return layers.compute_extents(
        load_assets_with_geometry(snapshot, snapshot.spatial), snapshot.spatial
    )


def simplify_line_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the geometries of all line layers with a five-metre tolerance."""
    snapshot = Snapshot(spark, data_dir)
    simplified = spatial.simplify(
        layers.layer_rows(
            load_assets_with_geometry(snapshot, snapshot.spatial, [LINE]),
            snapshot.spatial,
        )
    )
    return simplified.select(
        *VIEW_KEY, "_id", "n_before", "n_after", layers.geom_text()
    )


def resolve_layer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the lookup table of each layer column that holds coded values."""
    snapshot = Snapshot(spark, data_dir)
    return _resolve_lookups(
        snapshot, snapshot.records(snapshot.spatial, _coded_columns(snapshot))
    )


def decode_layer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each coded value in the layers to its short and long label."""
    return decode_layer_values(Snapshot(spark, data_dir)).select(
        *VIEW_KEY, "_id", "output_name", "label"
    )


def defect_point_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main map layer: point defects with their qualified name, decoded type and resolved position."""
    snapshot = Snapshot(spark, data_dir)
    text_columns = [*layers.COLUMNS, *_DEFECT_TEXT_COLUMNS]
    records = snapshot.records(
        [DEFECT, *hierarchy.CLASSES], [*text_columns, *_DEFECT_LABEL_COLUMNS]
    )
    assets = stage(
        layers.draw(
            pivot_cells(records, text_columns, keep=_DEFECT_LABEL_COLUMNS), [POINT]
        )
    )
    output_columns = ["_id", "designation", "linearid", *_DEFECT_TEXT_COLUMNS]
    points = layers.number_layers(
        layers.layer_rows(assets, [DEFECT]).select(
            *VIEW_KEY, "cls", *output_columns, "cells", "geom"
        )
    )
    decoded = lookups.decode_cells(
        points,
        _resolve_lookups(snapshot, assets),
        TABLE_KEY,
        lookups.layer_labels(snapshot.coding.codes),
    )
    label_columns = _DEFECT_LABEL_COLUMNS.values()
    return pivot_cells(decoded, label_columns).select(
        "tenant", "gid", *output_columns, *label_columns, layers.geom_text()
    )


def export_layer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all layers as line-delimited GeoJSON and return a summary of each feature read back from the files."""
    snapshot = Snapshot(spark, data_dir)
    records = stage(snapshot.records(snapshot.asset_classes, snapshot.view_columns))
    views = LayerBuilder(
        records, profile.profile_populated_columns(records), snapshot.spatial
    ).views(snapshot.coding)
    export = FeatureExport(spark, scratch_folder(spark, "features"))
    export.replace(views.rows, sources_by_tenant(snapshot.registry))
    return export.read().select(
        "tenant",
        col("layer").alias("view_name"),
        col("id").alias("_id"),
        col("geometry.type").alias("geometry_type"),
        regexp_count("geometry.coordinates", lit(r"\[[^\[]")).alias("n_vertices"),
        size("properties").alias("n_properties"),
        col("properties")["designation"].alias("designation"),
    )
