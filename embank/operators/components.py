"""Connected components of each tenant's graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from embank.functions.kernels import label_components
from embank.sources.scratch import stage

MAX_EDGES_PER_TASK = 50_000


def _fits_in_tasks(edges: DataFrame, max_edges: int) -> bool:
    return edges.groupBy("tenant").count().filter(col("count") > max_edges).isEmpty()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(tenant, node, leader)``, where the leader has the smallest hash among the node and its neighbours."""
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("rank"),
                col(endpoint).alias("leader"),
            )
            for endpoint in "ab"
        )
    )
    candidates = edges.select(
        "tenant", explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("tenant", "node").agg(
        F.min("offer")["leader"].alias("leader")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    normalized = edges.select(
        "tenant", least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return normalized.filter(col("a") != col("b")).distinct()


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = edges.join(
            leaders.withColumnRenamed("node", endpoint), ["tenant", endpoint]
        )
        edges = joined.withColumn(endpoint, col("leader")).drop("leader")
    return _simplify_edges(edges)


def connected_components(
    edges: DataFrame, max_edges_per_task: int | None = None
) -> DataFrame:
    """Return ``(tenant, node, component)`` for each node connected to another node in ``edges(tenant, a, b)``.

    Each component is identified by one of its nodes. While any tenant exceeds the per-task edge limit, every node is
    contracted into a randomly chosen leader from its neighbourhood (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). This shrinks both chain and star graphs by a constant factor per iteration, using only
    joins and partial aggregation. Each tenant's remaining graph is then labelled in memory.
    """
    edges = stage(_simplify_edges(edges))
    leader_mappings = []
    while not _fits_in_tasks(
        edges, MAX_EDGES_PER_TASK if max_edges_per_task is None else max_edges_per_task
    ):
        leader_mappings.append(stage(_select_leaders(edges, seed=len(leader_mappings))))
        edges = stage(_contract_edges(edges, leader_mappings[-1]))
    node_type = edges.schema["a"].dataType.simpleString()
    labels = edges.groupBy("tenant").applyInArrow(
        label_components, f"tenant string, node {node_type}, component {node_type}"
    )
    for leaders in reversed(leader_mappings):
        joined = leaders.join(
            labels.withColumnRenamed("node", "leader"), ["tenant", "leader"], "left"
        )
        labels = joined.select(
            "tenant", "node", coalesce("component", "leader").alias("component")
        )
    return labels
