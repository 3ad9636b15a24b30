"""Tests for NN-descent nearest neighbour search, validated against brute force."""

import math

import numpy as np
import pytest

from panelspark.llm.jobs import embedding_neighbours
from panelspark.llm.nn_descent import NNDescentConfig, build_index, nearest_neighbours
from panelspark.runtime import create_local_df
from tests.llm.corpus import collect_rows, read_parquet_rows, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(neighbours_df, vectors, query_ids, k=20):
    """Validate ranks and scores, then return recall@k against the exact neighbours."""
    rows, hits = sorted(neighbours_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        scores, query_rows = vectors @ vectors[query_id], rows[i * k : i * k + k]
        scores[query_id] = -np.inf
        assert all(
            row.score == pytest.approx(scores[row.vec_id], rel=1e-12)
            for row in query_rows
        )
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        hits += len(
            {row.vec_id for row in query_rows}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(rows)


def test_recall_across_segments_with_varying_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 24)) * rng.uniform(0.5, 1.5, (6000, 1))
    vectors[::3] = vectors[0] + rng.normal(scale=0.01, size=(2000, 24))
    vectors = vectors.astype(np.float32).astype(float)
    embeddings_df = create_local_df(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    index = build_index(embeddings_df, NNDescentConfig(segment_vectors=3000))
    neighbours_df = nearest_neighbours(index, embeddings_df.filter("vec_id % 20 = 0"))

    assert (index.n_segments, index.nodes.count()) == (2, 6000)
    assert compute_recall(neighbours_df, vectors, range(0, 6000, 20)) >= 0.9


def test_graph_links_nodes_to_exact_neighbours(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = build_index(
        create_local_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )
    nodes = collect_rows(index.nodes.orderBy("node"))
    node_vectors = np.array([node["vector"] for node in nodes])
    exact_neighbours = np.argsort(-node_vectors @ node_vectors.T, axis=1)[:, 1:11]

    assert (
        np.mean(
            [
                np.isin(expected, node["links"])
                for expected, node in zip(exact_neighbours, nodes)
            ]
        )
        > 0.98
    )


def test_many_iterations_do_not_inflate_plan_size_estimate(spark):
    vectors = np.random.default_rng(0).normal(size=(60, 4))
    no_early_stop_config = NNDescentConfig(min_change=-1, max_iterations=10)
    index = build_index(
        create_local_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA),
        no_early_stop_config,
    )

    assert (
        index.nodes._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**30
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    tied_rows = [(vec_id, [1.0, 0.0]) for vec_id in range(100, 400)]
    other_rows = [
        (50, [1.0, 5.0]),
        (50, [1.0, 5.0]),
        (None, [9.0, 9.0]),
        (60, [1.0]),
        (61, [-2.0]),
    ]
    df = create_local_df(
        spark, [*enumerate(invalid_vectors), *tied_rows, *other_rows], EMBEDDINGS_SCHEMA
    )
    df = add_conflicting_columns(df, "vector", "digest", "rank")
    neighbours_df = nearest_neighbours(build_index(df), df.filter("vec_id <= 100"), k=3)

    assert sorted(neighbours_df.collect()) == [
        *((50, rank + 1, 100 + rank, 1.0) for rank in range(3)),
        (60, 1, 61, -2.0),
        (61, 1, 60, -2.0),
        *((100, rank + 1, vec_id, 1.0) for rank, vec_id in enumerate([50, 101, 102])),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_local_df(spark, [], EMBEDDINGS_SCHEMA)

    assert nearest_neighbours(build_index(empty_df), empty_df).count() == 0


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(
        read_parquet_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    neighbours_df = embedding_neighbours(spark, sample_dir)

    assert compute_recall(neighbours_df, vectors, range(0, len(rows), 20)) >= 0.9
