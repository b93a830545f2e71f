"""Test approximate nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from embank.llm import queries
from embank.llm.neighbours import (
    ForestSettings,
    Index,
    build_index,
    find_nearest_neighbours,
    route_queries,
)
from embank.llm.projection_forest import Forest, Router, normalize_vectors
from tests.compare import assert_rows
from tests.llm.corpus import documents, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def _assert_recall_and_exact_scores(result_df, ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = sorted(result_df.collect()), []
    assert {row.query_id for row in rows} == {
        vec_id for vec_id in ids if vec_id % 50 == 0
    }
    for query_id in {row.query_id for row in rows}:
        scores = dict(
            zip(ids, (unit_vectors * unit_vectors[ids.index(query_id)]).sum(axis=1))
        )
        nearest_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        neighbours = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours], abs=1e-14
        )
        hits += [row.vec_id in nearest_ids for row in neighbours]
    assert np.mean(hits) >= 0.9


def test_recall_across_shards_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).standard_normal((6_000, 32))
    vectors[::3] = vectors[0]
    vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(
        vectors_df, ForestSettings(trees=8, leaf_size=32, shard_values=64_000)
    )
    shards = [Forest.from_bytes(row.forest).ids for row in index.forests.collect()]
    assert sorted(np.concatenate(shards)) == list(range(6_000))
    assert max(map(len, shards)) * 32 <= 1.05 * 64_000
    result_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 50 = 0"), block_rows=50
    )
    _assert_recall_and_exact_scores(result_df, list(range(6_000)), vectors)


def test_clustered_vectors_need_small_leaf_budget():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((200, 32)), 40, axis=0
    ) + 0.2 * rng.standard_normal((8_000, 32))
    forest = Forest.grow(
        np.arange(8_000), vectors, trees=8, leaf_size=32, seed=0
    ).calibrated(5, 0.97, seed=0)
    assert forest.leaf_budget * 32 < 0.1 * len(vectors)
    assert np.bincount(np.concatenate(list(forest.leaves(vectors[0])))).tolist() == [
        8
    ] * len(vectors)


def test_probed_shard_fraction_decreases_as_index_grows(spark):
    rng = np.random.default_rng(0)
    probed_fractions = []
    for size in (2_000, 16_000):
        vectors = np.repeat(
            rng.standard_normal((size // 40, 32)), 40, axis=0
        ) + 0.2 * rng.standard_normal((size, 32))
        vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
        queries_df = vectors_df.filter("vec_id % 50 = 0")
        index = build_index(
            vectors_df,
            ForestSettings(
                trees=8, leaf_size=32, shard_values=10_000, sample_values=100_000
            ),
        )
        probes_df = (
            route_queries(index, queries_df)
            .selectExpr("explode(regions) AS region")
            .join(index.forests, "region")
        )
        probed_fractions.append(
            probes_df.count() / (size // 50 * index.forests.count())
        )
        _assert_recall_and_exact_scores(
            find_nearest_neighbours(index, queries_df), list(range(size)), vectors
        )
    assert probed_fractions[1] < min(0.25, probed_fractions[0] / 2)


def test_route_starts_at_assigned_region_and_covers_all_regions():
    unit_vectors = normalize_vectors(np.random.default_rng(0).standard_normal((400, 8)))
    router = Router.fit(unit_vectors, n_regions=1_000, seed=0)
    routes = list(map(router.route, unit_vectors))
    assert [route[0] for route in routes] == router.homes(unit_vectors).tolist()
    assert all(sorted(route) == list(range(16)) for route in routes)


def test_stored_mixed_dimension_index_is_independent_of_partitioning(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = [rng.standard_normal(dim).tolist() for dim in [4, 6] * 300 + [5] * 3] + [
        [1.0] * 3
    ] * 300
    vectors_df = documents(spark, enumerate(vectors), SCHEMA)
    settings = ForestSettings(trees=4, shard_values=400)
    for name, table in vars(
        build_index(vectors_df.union(vectors_df).repartition(3), settings)
    ).items():
        table.write.parquet(str(tmp_path / name))
    stored_index = Index(
        *(spark.read.parquet(str(tmp_path / name)) for name in ("routers", "forests"))
    )
    neighbours = sorted(find_nearest_neighbours(stored_index, vectors_df).collect())
    assert len(neighbours) == 900 * 5 + 3 * 2
    assert neighbours == sorted(
        find_nearest_neighbours(
            build_index(vectors_df.union(vectors_df), settings), vectors_df
        ).collect()
    )


def test_query_in_singleton_region_returns_five_neighbours(spark):
    vectors_df = documents(
        spark,
        [(0, [-1.0]), *((vec_id, [float(vec_id)]) for vec_id in range(1, 600))],
        SCHEMA,
    )
    index = build_index(vectors_df, ForestSettings(trees=2, shard_values=40))
    assert index.forests.select("region").distinct().count() == 2
    assert_rows(
        find_nearest_neighbours(index, vectors_df.filter("vec_id = 0")),
        [(0, rank, rank, -1.0) for rank in range(1, 6)],
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, 1e300]),
        (2, [0.0, 1e300]),
        (2, [-1.0, 0.0]),
        (4, [3.0, 4.0]),
    ]
    other_dim_rows = [(5, [1.0] * 3_000), (6, [-1.0] * 3_000), (7, [1.0])]
    vectors_df = documents(
        spark,
        [
            *valid_rows,
            *other_dim_rows,
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 0.0]),
        ],
        SCHEMA,
    )
    vectors_df = with_clashing_columns(vectors_df)
    result_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 3, 4, 6)")
    )
    assert_rows(
        result_df, [(0, 1, 4, 0.6), (0, 2, 2, 0.0), (0, 3, 3, 0.0), (5, 1, 6, -1.0)]
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [], SCHEMA)
    single_row_df = documents(spark, [(0, [1.0])], SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), single_row_df).collect() == []
    assert find_nearest_neighbours(build_index(single_row_df), empty_df).collect() == []


def test_embedding_neighbours_on_full_table(spark, data_dir, given):
    rows = given("embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    _assert_recall_and_exact_scores(
        queries.embedding_neighbours(spark, data_dir), ids, vectors
    )
