"""Grouping of related records: connected sections, defect hotspots, and cases of linked defects and works."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    flatten,
    get,
    inline,
    lit,
    transform,
    try_element_at,
    when,
)

from embank.conventions import DEFECT, LINE, WORK
from embank.functions import planar
from embank.functions.binding import with_columns_evaluated_once
from embank.functions.json_text import parse_string_array
from embank.functions.text import as_date, as_number
from embank.operators import defects, shapes
from embank.operators.components import connected_components
from embank.operators.ordering import with_group_totals
from embank.operators.proximity import grid_cell_id, cluster_by_density, find_cell_edges
from embank.operators.records import RECORD_KEY, of_class
from embank.operators.skew import join_salted
from embank.sources.scratch import stage

CASE_COLUMNS = ("prestationids", "desordreids", "cout")
_COMPONENT_KEY = ("tenant", "component")


def group_connected_sections(sections: DataFrame, max_gap_m: float = 1.0) -> DataFrame:
    """Group sections whose endpoints are within ``max_gap_m``, adding each group's minimum id, size and total length."""
    path_ends = transform(
        planar.paths(col("shape")), lambda line: array(line[0], element_at(line, -1))
    )
    # Sections and grid cells are nodes in the same graph. Cell ids never start with "#", so the prefix avoids collisions.
    node = concat(lit("#"), "_id").alias("node")
    lines = stage(
        shapes.filter_by_kind(sections, LINE).select(
            *RECORD_KEY, node, "length_m", flatten(path_ends).alias("ends")
        )
    )
    endpoints = lines.select("tenant", "node", inline("ends")).select(
        "*", grid_cell_id(max_gap_m)
    )
    cell_edges = find_cell_edges(endpoints.drop("node").distinct(), max_gap_m)
    edges = cell_edges.unionByName(
        endpoints.select("tenant", col("node").alias("a"), col("cell").alias("b"))
    )
    with_components = stage(
        lines.drop("ends").join(connected_components(edges), ["tenant", "node"])
    )
    aggregations = {
        "group_id": ("min", "_id"),
        "n_sections": ("sum", lit(1)),
        "group_length_m": ("sum", "length_m"),
    }
    return with_group_totals(
        with_components, _COMPONENT_KEY, ["_id"], **aggregations
    ).select(*RECORD_KEY, *aggregations)


def find_hotspots(
    defect_records: DataFrame, radius_m: float = 25.0, min_neighbours: int = 3
) -> DataFrame:
    """Cluster defect anchor points by density, returning ``(tenant, _id, role, hotspot_id, hotspot_size)``."""
    clusters = cluster_by_density(
        shapes.with_anchor(defect_records), radius_m, min_neighbours
    )
    return clusters.withColumnsRenamed(
        {"cluster_id": "hotspot_id", "cluster_size": "hotspot_size"}
    )


def group_into_cases(records: DataFrame) -> DataFrame:
    """Group defects and works linked by a reference in either direction, adding each group's counts and total cost."""
    is_defect = col("cls") == DEFECT
    nodes = stage(
        of_class(records, DEFECT, WORK).select(
            *RECORD_KEY,
            "cls",
            parse_string_array(
                when(is_defect, col("prestationids")).otherwise(col("desordreids"))
            ).alias("targets"),
            coalesce(when(~is_defect, as_number(col("cout"))), lit(0.0)).alias("cost"),
        )
    )
    target_class = when(is_defect, WORK).otherwise(DEFECT).alias("cls")
    references = nodes.select(
        "tenant", col("_id").alias("a"), explode("targets").alias("b"), target_class
    )
    edges = references.join(
        nodes.withColumnRenamed("_id", "b"), ["tenant", "b", "cls"], "left_semi"
    )
    components = connected_components(edges).withColumnRenamed("node", "_id")
    with_components = stage(nodes.drop("targets").join(components, list(RECORD_KEY)))
    aggregations = {
        "group_id": ("min", "_id"),
        "n_defects": ("sum", is_defect.cast("int")),
        "n_works": ("sum", (~is_defect).cast("int")),
        "total_cost": ("sum", "cost"),
    }
    return with_group_totals(
        with_components, _COMPONENT_KEY, ["_id"], **aggregations
    ).select("tenant", "cls", "_id", *aggregations)


def compute_repair_outcomes(records: DataFrame) -> DataFrame:
    """Compare each defect's urgency before and after each finished work linked to it in either direction.

    ``records`` is read several times, so stage it first.
    """
    defect_records = of_class(records, DEFECT).withColumnRenamed("_id", "defect_id")
    works = of_class(records, WORK).withColumnRenamed("_id", "work_id")
    work_id = explode(parse_string_array(col("prestationids"))).alias("work_id")
    defect_links = defect_records.select("tenant", "defect_id", work_id)
    work_links = works.select(
        "tenant",
        explode(parse_string_array(col("desordreids"))).alias("defect_id"),
        "work_id",
    )
    finished_works = works.select(
        "tenant", "work_id", as_date(col("date_fin")).alias("finished_on")
    ).dropna()
    repairs = join_salted(
        stage(defect_links.union(work_links).distinct()),
        finished_works,
        ["tenant", "work_id"],
        "defect_id",
    )
    history = defects.get_rated_observations(defects.parse_observations()).alias(
        "history"
    )
    states = defect_records.select(
        "tenant", "defect_id", history, defects.is_open().alias("is_open")
    )
    last_rating_before = try_element_at(
        F.filter("history", lambda rating: rating["day"] <= col("finished_on")), lit(-1)
    )
    first_rating_after = get(
        F.filter("history", lambda rating: rating["day"] > col("finished_on")), 0
    )
    urgency_before = col("last.level")
    urgency_after = col("check.level")
    outcome = (
        when(urgency_after.isNull(), "unchecked")
        .when(urgency_before.isNull(), "no_baseline")
        .when(urgency_after < urgency_before, "improved")
        .when(urgency_after > urgency_before, "worsened")
        .otherwise("unchanged")
    )
    return with_columns_evaluated_once(
        join_salted(repairs, states, ["tenant", "defect_id"], "work_id"),
        last=last_rating_before,
        check=first_rating_after,
    ).select(
        "tenant",
        "defect_id",
        "work_id",
        "finished_on",
        urgency_before.alias("urgency_before"),
        urgency_after.alias("urgency_after"),
        col("check.day").alias("checked_on"),
        outcome.alias("outcome"),
        "is_open",
    )
