"""Parse, validate and measure record geometries, and derive their anchor points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    struct,
)

from embank.conventions import LINE, POINT
from embank.functions import planar, wkt
from embank.functions.binding import (
    cache_expression,
    let,
    with_struct_fields,
    with_columns_evaluated_once,
)
from embank.operators.ordering import sort_and_slice, with_running_aggregate
from embank.operators.skew import join_salted
from embank.sources.scratch import stage

ANCHOR_COLUMNS = ("geometry", "positiondebut")
COLUMNS = (*ANCHOR_COLUMNS, "positionfin")


@cache_expression
def stored_shape() -> Column:
    """Parse the ``geometry`` column, returning null for invalid geometries."""
    return wkt.parse_geometry(col("geometry"))


@cache_expression
def _measured_shape() -> Column:
    return let(
        stored_shape(),
        lambda shape: struct(
            shape.alias("shape"), planar.measures(shape).alias("measures")
        ),
    )


def with_shape(records: DataFrame) -> DataFrame:
    """Add the parsed ``shape`` of ``geometry`` and its ``length_m``, ``area_m2`` and ``kind``; all null if invalid."""
    return with_struct_fields(records, _measured_shape()).select(
        *records.columns, "shape", "measures.*"
    )


def filter_by_kind(records: DataFrame, *kinds: str) -> DataFrame:
    """Filter records to the given geometry kinds and add the columns from :func:`with_shape`."""
    return with_shape(records).filter(col("kind").isin(*kinds))


def normalize_shapes(records: DataFrame) -> DataFrame:
    """Return ``is_valid`` per non-null geometry, plus ``geom_type``, ``n_vertices`` and canonical ``geom`` if valid."""
    shape = col("shape")
    parsed = with_columns_evaluated_once(
        records.filter(isnotnull("geometry")), shape=stored_shape()
    )
    return parsed.select(
        "tenant",
        "cls",
        "_id",
        shape.isNotNull().alias("is_valid"),
        shape["type"].alias("geom_type"),
        array_size(planar.vertices(shape)).alias("n_vertices"),
        wkt.to_ewkt(shape).alias("geom"),
    )


def with_anchor(records: DataFrame) -> DataFrame:
    """Add ``x`` and ``y`` from the surveyed start, falling back to the first vertex. Drop records with neither."""
    first_vertex = planar.first_vertex(stored_shape())
    anchored = with_struct_fields(
        records, coalesce(wkt.parse_point(col("positiondebut")), first_vertex)
    )
    return anchored.filter(isnotnull("x")).drop(*ANCHOR_COLUMNS)


def compute_position_offsets(records: DataFrame) -> DataFrame:
    """Compute the distances between the surveyed and stored endpoints of points and lines.

    Rows are ranked within each tenant by descending start offset.
    """
    shape = col("shape")
    with_start = with_columns_evaluated_once(
        records, start=wkt.parse_point(col("positiondebut"))
    ).filter(isnotnull("start"))
    with_endpoints = with_columns_evaluated_once(
        filter_by_kind(with_start, POINT, LINE), end=wkt.parse_point(col("positionfin"))
    )
    offsets = stage(
        with_endpoints.select(
            "tenant",
            "cls",
            "_id",
            planar.to_millimetres(
                planar.distance(col("start"), planar.first_vertex(shape))
            ).alias("start_offset_m"),
            planar.to_millimetres(
                planar.distance(col("end"), planar.last_vertex(shape))
            ).alias("end_offset_m"),
        )
    )
    rank_key = ["tenant", "start_offset_m"]
    offset_counts = sort_and_slice(
        offsets.groupBy(*rank_key).count(), ["tenant"], [desc("start_offset_m")]
    )
    ranks = with_running_aggregate(
        offset_counts, ["tenant"], "n_worse", "sum", col("count")
    )
    rank = (coalesce("n_worse", lit(0)) + 1).alias("offset_rank")
    return join_salted(offsets, ranks.select(*rank_key, rank), rank_key, "_id").select(
        *offsets.columns, "offset_rank"
    )
