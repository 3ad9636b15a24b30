"""Tests for the Jaccard join and connected components against brute-force all-pairs results."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from panelspark.llm import jaccard
from panelspark.llm.components import connected_components
from panelspark.llm.jaccard import drop_near_duplicates, jaccard_join
from panelspark.llm.jobs import near_duplicate_classes
from panelspark.llm.minhash import (
    SimilarityConfig,
    prune_candidate_pairs,
    compute_signatures,
)
from panelspark.runtime import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    read_parquet_rows,
    add_conflicting_columns,
    tokenize,
)


def smallest_connected(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict):
    shingles = {}
    for key, words in ((key, tokenize(text)) for key, text in texts.items()):
        shingles[key] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 9 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    class_ids = smallest_connected(texts, edges)
    endpoints = [node for edge in edges for node in edge]
    return {
        key: {
            "doc_id": key,
            "class_id": class_ids[key],
            "n_links": endpoints.count(key),
        }
        for key in texts
    }


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def test_finds_all_edges_of_clusters_chains_and_duplicates_across_tiles(spark):
    rng = random.Random(1)
    cluster = [
        apply_random_edits(prose(0, 120), rng.randrange(4), rng) for _ in range(150)
    ]
    chain = [
        " ".join(prose(1, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts = [
        *cluster,
        *chain,
        *(prose(2, 60) + " " + prose(seed, 12) for seed in range(3, 30)),
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))

    assert (
        collect_by_id(jaccard_join(documents(spark, texts), cell_texts=16)) == expected
    )
    assert len({expected[texts.index(text)]["class_id"] for text in chain}) == 1


def select_class_ids(expected: dict) -> dict:
    return {
        key: {"doc_id": key, "class_id": row["class_id"]}
        for key, row in expected.items()
    }


def test_resolved_clusters_stay_connected_to_outliers_and_each_other(spark):
    rng = random.Random(2)
    words = prose(0, 260).split()
    # The two clusters are too dissimilar to match directly and connect only through a bridge text.
    first, bridge, second = (
        " ".join(words[start : start + 200]) for start in (0, 15, 30)
    )
    clusters = [
        apply_random_edits(text, 1, rng) for text in (first, second) for _ in range(50)
    ]
    outliers = [apply_random_edits(first, rng.randrange(3, 8), rng) for _ in range(40)]
    texts = [
        *clusters,
        bridge,
        *outliers,
        *(apply_random_edits(text, 1, rng) for text in outliers[:20]),
    ]
    rng.shuffle(texts)
    expected = brute_force_clusters(dict(enumerate(texts)))
    result_df = jaccard_join(documents(spark, texts), cell_texts=8, count_links=False)

    assert collect_by_id(result_df) == select_class_ids(expected)
    assert len({expected[texts.index(text)]["class_id"] for text in clusters}) == 1
    assert len({row["class_id"] for row in expected.values()}) > 10


def test_tile_count_is_linear_in_cluster_size(spark, monkeypatch):
    rng = random.Random(3)
    link_texts = jaccard._link_texts
    tile_counts = []
    texts = [apply_random_edits(prose(0, 200), 1, rng) for _ in range(800)]

    def link_texts_spy(docs_df, members_df, tiles_df, config):
        tile_counts.append(tiles_df.count())
        return link_texts(docs_df, members_df, tiles_df, config)

    monkeypatch.setattr(jaccard, "_link_texts", link_texts_spy)
    result_df = jaccard_join(documents(spark, texts), cell_texts=8, count_links=False)

    assert sorted(result_df.collect()) == [(key, 0) for key in range(len(texts))]
    assert sum(tile_counts) < 4 * len(texts) / 8


def test_outlier_is_compared_only_with_cell_members_sharing_a_bucket(
    spark, monkeypatch
):
    cluster = [(key, 0, 0, [-1, key]) for key in range(40)]
    outliers = [(100 + key, 1 + key, 1 + key, [key]) for key in range(40)]
    members_df = create_local_df(
        spark,
        cluster + outliers,
        "text_id long, cell long, crowd long, buckets array<long>",
    ).selectExpr("*", "false AS settled", "1L AS copies", "X'00' AS signature")
    monkeypatch.setattr(
        GroupedData, "applyInArrow", lambda grouped, *_: grouped.count()
    )
    tiles_df = jaccard._candidate_cell_pairs(members_df)
    tile_sizes_df = jaccard._link_texts(
        documents(spark, ["text"] * 140), members_df, tiles_df, SimilarityConfig()
    )

    assert sorted(row["count"] for row in tile_sizes_df.collect()) == [1] * 40 + [
        2
    ] * 40 + [40]


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    words = prose(0, 104).split()
    long_text = prose(1, 300_000)
    at_threshold = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts = [
        *at_threshold,
        None,
        None,
        "",
        " \n",
        "a b",
        "a\tb ",
        "A b",
        long_text,
        f"{long_text} more",
    ]
    docs_df = documents(spark, texts)
    null_id_df = create_local_df(spark, [(None, "a b")], docs_df.schema)
    input_df = add_conflicting_columns(
        docs_df.union(docs_df).union(null_id_df), "digest", "class_id", "cell"
    )
    actual = collect_by_id(jaccard_join(input_df))

    assert actual == brute_force_clusters(dict(enumerate(texts)))
    assert [actual[key]["class_id"] for key in (1, 2, 4, 8, 9, 11)] == [
        0,
        2,
        4,
        7,
        9,
        10,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [prose(0, 50), prose(1, 50), prose(0, 50)]), "class_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df)).select(
        "doc_id", "class_id"
    )

    assert sorted(deduplicated_df.collect()) == [(0, "own"), (1, "own")]


def test_near_duplicate_classes_match_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }

    assert collect_by_id(
        near_duplicate_classes(spark, sample_dir)
    ) == brute_force_clusters(texts)


def test_pruning_cutoff_is_where_posterior_falls_below_tolerance():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for n, min_matches in SimilarityConfig(tolerance=1e-3).least_matches().items():
        densities = [
            grid**m * (1 - grid) ** (n - m) for m in (min_matches - 1, min_matches)
        ]
        prob_below, prob_at = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )

        assert prob_below < 1e-3 <= prob_at


def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs():
    words = prose(0, 3000).split()
    texts = [" ".join(words[shift : shift + 1004]) for shift in (0, 100, 600)]
    signatures = compute_signatures(pa.array(texts), SimilarityConfig()).to_pylist()
    minhashes = np.array(
        [np.frombuffer(signature, np.uint16) for signature in signatures]
    )
    candidates = prune_candidate_pairs(
        np.array([[0, 1], [0, 2]]), minhashes, SimilarityConfig().least_matches()
    )

    assert (minhashes[0] == minhashes[1]).mean() == pytest.approx(900 / 1100, abs=0.1)
    assert candidates.tolist() == [[0, 1]]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = [(n, n + 1) for n in range(60)]
    star = [(199, n) for n in range(100, 199)]
    edges = [*path, *star, *(rng.sample(range(200, 400), 2) for _ in range(120))]
    result_df = connected_components(create_local_df(spark, edges, "a long, b long"))

    assert dict(result_df.collect()) == smallest_connected(
        {n for edge in edges for n in edge}, edges
    )


def test_long_chain_is_contracted_without_inflating_plan_size_estimate(spark):
    result_df = connected_components(spark.range(5_000).selectExpr("id", "id + 1"))
    estimated_bytes = (
        result_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )

    assert result_df.groupBy("component").count().collect() == [(0, 5_001)]
    assert estimated_bytes < 10**200
