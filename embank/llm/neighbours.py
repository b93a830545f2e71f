"""Approximate nearest-neighbour search by cosine similarity, using forests of random-projection trees.

The top levels of the trees are fitted on a sample and assign every vector to one *region*. Each region is
hash-partitioned into *shards* of bounded size, so dense clusters and duplicate vectors cause no skew, and each shard
builds its own forest. A query searches only the first regions in its priority queue. The candidates from their leaves
are reranked exactly, and the top results of all shards are merged.
"""

import dataclasses
import math
from collections.abc import Container, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from embank.llm.frames import broadcast_with_code
from embank.llm.projection_forest import (
    Forest,
    Router,
    normalize_vectors,
    rescale_vectors,
)
from embank.session import apply_tuning_defaults
from embank.sources.scratch import create_metadata_df, stage

QUERY_BLOCK_ROWS = 2_048
ROUTING_PROBES = 256

_REGION_KEY = ["dimensions", "region"]
_SAMPLING_RANGE = 1 << 48

# Routers keyed by vector dimension. Vectors whose dimension has no router are assigned to region zero.
_Routers = dict[int, Router]
_Probes = dict[int, np.ndarray]


@dataclasses.dataclass(frozen=True)
class ForestSettings:
    """Index build settings. ``shard_values`` is the approximate maximum number of vector components per shard.

    The top levels are fitted on a sample of at most about ``sample_values`` components, which also bounds the number
    of regions. A brute-force search for some of the sampled vectors then calibrates how many regions a query must
    search to reach ``routing_recall`` on its ``k`` nearest neighbours. Unclustered data requires searching most regions.

    In the same way, each shard calibrates how many leaves a search must visit to reach ``recall`` within that shard.
    """

    trees: int = 32
    leaf_size: int = 64
    shard_values: int = 1 << 20
    sample_values: int = 1 << 21
    k: int = 5
    recall: float = 0.97
    routing_recall: float = 0.98
    seed: int = 0


@dataclasses.dataclass(frozen=True)
class Index:
    """Reusable index tables: ``routers(dimensions, router)`` and ``forests(dimensions, region, shard, forest)``."""

    routers: DataFrame
    forests: DataFrame


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding, dimensions)`` for rows with a non-null id and a finite, non-zero vector."""
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = typed.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.withColumn("dimensions", size("embedding"))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _group_by_dimensions(
    embeddings: pa.Array, dims: Container[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(dimension, row indices, unit vectors)`` for each dimension in ``dims`` that occurs in ``embeddings``."""
    row_dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(row_dims).tolist():
        if dim in dims:
            indices = np.flatnonzero(row_dims == dim)
            yield dim, indices, normalize_vectors(
                embeddings.take(indices).flatten().to_numpy().reshape(len(indices), dim)
            )


def _fit_routers(
    vectors: DataFrame, settings: ForestSettings
) -> tuple[_Routers, _Probes]:
    """Fit a router and select probes for each dimension that needs several shards, using a deduplicated sample."""
    component_counts = vectors.groupBy("dimensions").agg(
        F.sum("dimensions").alias("n_values")
    )
    if not (
        large_dims := dict(
            component_counts.filter(col("n_values") > settings.shard_values).collect()
        )
    ):
        return {}, {}
    sample_hash = pmod(xxhash64(lit(settings.seed), "embedding"), lit(_SAMPLING_RANGE))
    is_sampled = col("dimensions").isin(*large_dims) & (
        sample_hash
        < _SAMPLING_RANGE * settings.sample_values / sum(large_dims.values())
    )
    sample = (
        vectors.filter(is_sampled)
        .select("embedding", sample_hash.alias("draw"))
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    routers, probes = {}, {}
    for dim, _, unit_vectors in _group_by_dimensions(
        sample["embedding"].combine_chunks(), large_dims
    ):
        routers[dim] = Router.fit(
            unit_vectors,
            math.ceil(large_dims[dim] / settings.shard_values),
            settings.seed,
        )
        probes[dim] = unit_vectors[:ROUTING_PROBES]
    return routers, probes


def _assign_regions(vectors: DataFrame, routers: _Routers) -> DataFrame:
    broadcast_routers = broadcast_with_code(vectors.sparkSession, routers)

    def find_regions(embeddings: pa.Array) -> pa.Array:
        regions = np.zeros(len(embeddings), np.int32)
        for dim, indices, unit_vectors in _group_by_dimensions(
            embeddings, broadcast_routers.value
        ):
            regions[indices] = broadcast_routers.value[dim].homes(unit_vectors)
        return pa.array(regions)

    return vectors.withColumn("region", arrow_udf(find_regions, "int")("embedding"))


def _calibrate_routers(
    routers: _Routers,
    probes: _Probes,
    with_regions: DataFrame,
    settings: ForestSettings,
) -> _Routers:
    """Set each router's region sizes, and a search budget from how many regions probes need to reach true neighbours."""
    if not routers:
        return {}
    broadcast_probes = broadcast_with_code(with_regions.sparkSession, probes)
    n_nearest = settings.k + 1

    def find_exact_neighbours(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, indices, unit_vectors in _group_by_dimensions(
                batch["embedding"], broadcast_probes.value
            ):
                scores = broadcast_probes.value[dim] @ unit_vectors.T
                top_indices = scores.argpartition(-min(n_nearest, len(indices)))[
                    :, -n_nearest:
                ]
                probe = np.arange(len(top_indices)).repeat(top_indices.shape[1])
                row = top_indices.ravel()
                hits = (
                    batch.select(_REGION_KEY)
                    .take(indices[row])
                    .append_column("probe", pa.array(probe))
                )
                yield hits.append_column("score", pa.array(scores[probe, row]))

    scored = with_regions.mapInArrow(
        find_exact_neighbours, "dimensions int, region int, probe bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("dimensions", "probe").orderBy(desc("score"), "region")
    )
    # Skip rank 1, which is the probe itself.
    neighbours = scored.withColumn("rank", rank).filter(
        col("rank").between(2, n_nearest)
    )
    region_ranks = {dim: [1] for dim in routers}
    for dim, probe, regions in (
        neighbours.groupBy("dimensions", "probe").agg(collect_list("region")).collect()
    ):
        route = routers[dim].route(probes[dim][probe])
        region_ranks[dim] += [route.index(region) + 1 for region in regions]
    budgets = {
        dim: math.ceil(np.quantile(region_ranks[dim], settings.routing_recall))
        for dim in routers
    }
    sizes = {dim: np.zeros_like(router.sizes) for dim, router in routers.items()}
    for dim, region, n_rows in (
        with_regions.filter(col("dimensions").isin(*routers))
        .groupBy(*_REGION_KEY)
        .count()
        .collect()
    ):
        sizes[dim][region] = n_rows
    return {
        dim: Router(router.planes, router.cuts, sizes[dim], budgets[dim])
        for dim, router in routers.items()
    }


def build_index(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> Index:
    """Build a nearest-neighbour index of ``vectors(vec_id, embedding)``.

    Rows with a null id, and vectors that are null, empty or zero or have a null or non-finite component, are skipped.
    Rows are deduplicated. Other columns are ignored, and an empty table gives an empty index.
    """
    spark = apply_tuning_defaults(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    routers, probes = _fit_routers(valid_vectors, settings)
    with_regions = stage(_assign_regions(valid_vectors.distinct(), routers))

    def build_forest(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        forest = Forest.grow(
            ids, _to_matrix(table), settings.trees, settings.leaf_size, settings.seed
        )
        serialized = forest.calibrated(
            settings.k, settings.recall, settings.seed
        ).to_bytes()
        return (
            table.select([*_REGION_KEY, "shard"])
            .slice(0, 1)
            .append_column("forest", pa.array([serialized]))
        )

    shard_counts = with_regions.groupBy(*_REGION_KEY).agg(
        ceil(F.sum("dimensions") / settings.shard_values).alias("shards")
    )
    shard = pmod(F.hash("vec_id", "embedding"), "shards")
    shard_groups = (
        with_regions.join(broadcast(shard_counts), _REGION_KEY)
        .withColumn("shard", shard)
        .groupBy(*_REGION_KEY, "shard")
    )
    forests = shard_groups.applyInArrow(
        build_forest, "dimensions int, region int, shard bigint, forest binary"
    )
    calibrated = _calibrate_routers(routers, probes, with_regions, settings)
    router_rows = (
        {"dimensions": dim, "router": router.to_bytes()}
        for dim, router in calibrated.items()
    )
    return Index(
        create_metadata_df(spark, router_rows, "dimensions int, router binary"),
        stage(forests),
    )


def route_queries(index: Index, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(vec_id, embedding, dimensions, regions)``: the regions to search for each distinct valid query's top ``k``."""
    routers = {
        dim: Router.from_bytes(serialized)
        for dim, serialized in index.routers.collect()
    }
    broadcast_routers = broadcast_with_code(queries.sparkSession, routers)

    def route(embeddings: pa.Array) -> pa.Array:
        routes = {}
        for dim, indices, unit_vectors in _group_by_dimensions(
            embeddings, broadcast_routers.value
        ):
            routes.update(
                zip(
                    indices.tolist(),
                    (
                        broadcast_routers.value[dim].route(vector, k + 1)
                        for vector in unit_vectors
                    ),
                )
            )
        return pa.array(
            [routes.get(i, [0]) for i in range(len(embeddings))], pa.list_(pa.int32())
        )

    return (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("regions", arrow_udf(route, "array<int>")("embedding"))
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def find_nearest_neighbours(
    index: Index,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate top ``k`` for each of ``queries(vec_id, embedding)`` as ``(query_id, rank, vec_id, score)``.

    ``score`` is the exact cosine similarity in double precision, and ties are broken by ascending ``vec_id``. A query
    matches only vectors of the same dimension, and returns all of them if there are fewer than ``k``. Queries that
    :func:`build_index` would skip return no rows. A query or neighbour id with several vectors counts once, with its
    best score. An empty index or query table returns no rows. Build the index with a ``k`` at least as large as this one.

    Each region's queries are split into blocks of about ``block_rows``, so a hot region is searched by many tasks.
    """
    apply_tuning_defaults(queries.sparkSession)
    routed_queries = (
        stage(route_queries(index, queries, k))
        .withColumn("region", explode("regions"))
        .drop("regions")
    )
    shard_counts = index.forests.groupBy(*_REGION_KEY).agg(
        (F.max("shard") + 1).alias("shards")
    )
    block_counts = routed_queries.groupBy(*_REGION_KEY).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    grid_sizes = broadcast(stage(shard_counts.join(block_counts, _REGION_KEY)))
    query_blocks = routed_queries.join(grid_sizes, _REGION_KEY).withColumn(
        "block", pmod(F.hash("embedding", "vec_id"), "blocks")
    )
    replicated_queries = query_blocks.withColumn("shard", _explode_range("shards"))
    replicated_forests = index.forests.join(grid_sizes, _REGION_KEY).withColumn(
        "block", _explode_range("blocks")
    )
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = []
        if len(shard) and len(block):
            forest = Forest.from_bytes(shard["forest"][0].as_py())
            for query_id, query in zip(
                block["vec_id"].to_pylist(), rescale_vectors(_to_matrix(block))
            ):
                hits += [
                    (query_id, *hit)
                    for hit in forest.search(
                        query, k, query_id if exclude_self else None
                    )
                ]
        return pa.Table.from_struct_array(pa.array(hits, pa.struct(schema)))

    cogroup_key = [*_REGION_KEY, "shard", "block"]
    forest_groups, query_groups = (
        df.drop("shards", "blocks").groupBy(*cogroup_key)
        for df in (replicated_forests, replicated_queries)
    )
    candidates = forest_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
