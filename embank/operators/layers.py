"""Point, line and polygon layers.

A record's stored geometry determines its layer. Its surveyed positions, if present, determine its display geometry.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    transform,
    when,
)

from embank.conventions import LAYER_SUFFIXES, LINE, POINT, VIEW_PREFIX
from embank.functions import planar, wkt
from embank.functions.binding import cache_expression, typed_literal, let
from embank.operators import hierarchy, shapes
from embank.operators.ordering import number_rows
from embank.operators.records import TABLE_KEY

COLUMNS = (*hierarchy.COLUMNS, *shapes.COLUMNS)
VIEW_KEY = ("tenant", "view_name")
MAPPED = "mapped"


def layer_name() -> Column:
    """Build ``view_name`` from a row's ``cls`` and ``kind``, e.g. ``v_desordre_p``."""
    suffix = typed_literal(LAYER_SUFFIXES, "map<string,string>")[col("kind")]
    return concat(lit(VIEW_PREFIX), "cls", suffix).alias("view_name")


@cache_expression
def _build_display_geometry() -> Column:
    shape, kind = col("shape"), col("kind")

    def build_geometry(endpoints: Column) -> Column:
        point_coords = array(coalesce(endpoints[0], planar.first_vertex(shape)))
        is_surveyed_line = (
            (kind == LINE) & endpoints[0].isNotNull() & endpoints[1].isNotNull()
        )
        return (
            when(
                kind == POINT, wkt.make_geometry(wkt.POINT, array(array(point_coords)))
            )
            .when(
                is_surveyed_line,
                wkt.make_geometry(wkt.MULTILINESTRING, array(array(endpoints))),
            )
            .otherwise(shape)
        )

    return let(
        transform(array("positiondebut", "positionfin"), wkt.parse_point),
        build_geometry,
    )


def draw(assets: DataFrame, kinds: Iterable[str] = tuple(LAYER_SUFFIXES)) -> DataFrame:
    """Replace the raw geometry columns with ``view_name`` and the display ``geom``, both null for kinds not in ``kinds``.

    No rows are dropped, because records without a geometry are still needed to resolve the hierarchy.
    """
    is_selected_kind = col("kind").isin(*kinds)
    return shapes.with_shape(assets).select(
        *(name for name in assets.columns if name not in shapes.COLUMNS),
        when(is_selected_kind, layer_name()).alias("view_name"),
        when(is_selected_kind, _build_display_geometry()).alias("geom"),
    )


def layer_rows(features: DataFrame, spatial_classes: Iterable[str]) -> DataFrame:
    """Return the rows of :func:`draw` that appear in a layer, with qualified designations. Stage ``features`` first."""
    return hierarchy.qualify(hierarchy.link_objects(features, spatial_classes)).filter(
        isnotnull("view_name")
    )


def number_layers(df: DataFrame) -> DataFrame:
    """Add ``gid``, the row number within each tenant and layer, ordered by ``_id``."""
    return number_rows(df, VIEW_KEY, ["_id"])


@cache_expression
def geom_text() -> Column:
    """Serialize the display ``geom`` as canonical EWKT."""
    return wkt.to_ewkt(col("geom")).alias("geom")


def count_geometry_kinds(records: DataFrame) -> DataFrame:
    """Count records per table and geometry kind, and add the corresponding layer name."""
    with_geometry = shapes.with_shape(records).filter(isnotnull("kind"))
    counts = with_geometry.groupBy(*TABLE_KEY, "kind").agg(
        count("*").alias("n_records")
    )
    return counts.select(*TABLE_KEY, "kind", layer_name(), "n_records")


def list_layers(features: DataFrame) -> DataFrame:
    """Return ``(tenant, cls, view_name)`` for every layer, including those whose records are all orphans."""
    return (
        features.filter(isnotnull("view_name"))
        .select(*TABLE_KEY, "view_name")
        .distinct()
    )


def compute_extents(features: DataFrame, spatial_classes: Iterable[str]) -> DataFrame:
    """Compute the row count and bounding box of every layer. Empty layers have null bounds."""
    boxes = layer_rows(features, spatial_classes).withColumn(
        "box", planar.bounding_box(planar.vertices(col("geom")))
    )
    extents = boxes.groupBy(*VIEW_KEY).agg(
        count("*").alias("n_rows"),
        *(F.min(f"box.{bound}").alias(bound) for bound in ("min_x", "min_y")),
        *(F.max(f"box.{bound}").alias(bound) for bound in ("max_x", "max_y")),
    )
    return (
        list_layers(features)
        .drop("cls")
        .join(extents, list(VIEW_KEY), "left")
        .fillna({"n_rows": 0})
    )


def with_placement(assets: DataFrame) -> DataFrame:
    """Replace ``geometry`` with a ``placement`` status: mapped, no_geometry or invalid_geometry."""
    geometry = col("geometry")
    placement = (
        when(geometry.isNull(), "no_geometry")
        .when(shapes.stored_shape().isNull(), "invalid_geometry")
        .otherwise(MAPPED)
    )
    return assets.withColumn("placement", placement).drop(geometry)


def flag_orphan_placements(
    placements: DataFrame, spatial_classes: Iterable[str]
) -> DataFrame:
    """Return the spatial records of :func:`with_placement`, marking mapped ones that lack a required chain as orphan."""
    is_orphan = (col("placement") == MAPPED) & hierarchy.is_orphan()
    linked_objects = hierarchy.link_objects(placements, spatial_classes)
    return linked_objects.withColumn(
        "placement", when(is_orphan, "orphan").otherwise(col("placement"))
    )
