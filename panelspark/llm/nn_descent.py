"""Approximate nearest neighbour search by inner product, using graphs built with NN-descent.

NN-descent (Dong, Charikar and Li 2011) starts from a random graph and refines it iteratively, using
each node's neighbours of neighbours as candidates. Distinct vectors are hash-partitioned into
*segments* that fit in one task, with a separate graph per segment. As a result, joins shuffle only
node ids, greedy search needs no shuffle per hop, and recall does not degrade as the table grows.
Each query searches every segment.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    md5,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from panelspark.batches import as_matrix
from panelspark.functions.lottery import random_hash
from panelspark.llm.batches import split_batches
from panelspark.llm.graph_search import (
    greedy_search,
    nearest_candidates,
    to_padded_matrix,
    unpadded,
)
from panelspark.llm.tables import checkpoint_to_table
from panelspark.runtime import checkpoint, shuffle_partitions

_NODE_KEYS = ["segment", "node"]
_QUERIES_PER_TASK = 1024
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "digest": pa.string(), "score": pa.float64()}
)


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for graph construction.

    Each node keeps ``degree`` neighbours. In each iteration it expands the nearest ``asked`` of
    those it has not expanded yet, taking their links as candidates. Iteration stops when the
    fraction of new neighbours is at most ``min_change``, or after ``max_iterations``.
    """

    segment_vectors: int = 10_000
    degree: int = 24
    asked: int = 12
    min_change: float = 0.1
    max_iterations: int = 8
    seed: int = 0


@dataclass(frozen=True)
class NeighbourIndex:
    """A materialized nearest neighbour index with one graph per segment.

    ``nodes`` has one row per distinct vector: ``segment``, ``node``, ``digest``, ``first_id``,
    ``vector`` and its adjacency list ``links``. ``members`` maps each ``vec_id`` to its ``digest``.
    """

    nodes: DataFrame
    members: DataFrame
    n_segments: int


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with an id and a finite, non-zero vector."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _segment_id(bucket: Column, n_segments: int) -> Column:
    """Compute the segment id. Vectors of different dimensions never share a segment."""
    return size("vector").cast("long") * n_segments + bucket


def _group_by_segment(df: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by segment with a fixed partition count, so AQE won't coalesce small, costly tasks."""
    keys = ["segment", *extra_keys]
    n_partitions = shuffle_partitions(df.sparkSession)
    return df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)


def _assign_node_ids(vectors: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Add each vector's ``segment``, its 0-based ``node`` id and the segment size ``n_nodes``."""
    bucket = pmod(random_hash(["digest"], seed, "segment"), lit(n_segments))
    segment_window = Window.partitionBy("segment")
    return vectors.withColumn("segment", _segment_id(bucket, n_segments)).withColumns(
        {
            "node": row_number().over(segment_window.orderBy("digest")) - 1,
            "n_nodes": count("*").over(segment_window),
        }
    )


def _init_random_graph(nodes: DataFrame, config: NNDescentConfig) -> DataFrame:
    random_neighbours = transform(
        sequence(lit(1), lit(config.degree)),
        lambda i: pmod(
            random_hash(["digest", i], config.seed, "neighbour"), "n_nodes"
        ).cast("int"),
    )
    return nodes.select(
        *_NODE_KEYS,
        array_distinct(random_neighbours).alias("neighbours"),
        array().cast("array<int>").alias("asked"),
    )


def _build_adjacency_lists(graph: DataFrame, degree: int) -> DataFrame:
    """Return each node's neighbours, followed by its top ``degree`` reverse neighbours by rank."""
    edges = graph.select(
        "segment",
        col("node").alias("admirer"),
        posexplode("neighbours").alias("rank", "node"),
    )
    by_rank = sort_array(collect_list(struct("rank", "admirer"))).admirer
    reverse_neighbours = edges.groupBy(*_NODE_KEYS).agg(
        F.slice(by_rank, 1, degree).alias("admirers")
    )
    links = array_union("neighbours", coalesce("admirers", array()))
    return graph.join(reverse_neighbours, _NODE_KEYS, "left").select(
        *_NODE_KEYS, links.alias("links")
    )


def _refine_graph(
    graph: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Run one NN-descent iteration and add each node's count of ``new`` neighbours.

    The graph stores only node ids, so the vectors in ``nodes`` are read but never rewritten.
    """
    links = _build_adjacency_lists(graph, config.degree)
    to_expand = F.slice(array_except("neighbours", "asked"), 1, config.asked)
    # Expand the node itself too, so that its current neighbours remain candidates.
    hops = graph.select(
        *_NODE_KEYS, explode(array_append(to_expand, col("node"))).alias("via")
    )
    candidates_df = hops.join(
        links.withColumnRenamed("node", "via"), ["segment", "via"]
    ).drop("via")

    def rank_candidates(node_table: pa.Table, link_table: pa.Table) -> pa.Table:
        node_table = node_table.sort_by("node")
        link_table = link_table.sort_by("node")
        vectors = as_matrix(node_table["vector"], len(node_table["vector"][0]))
        link_lists = link_table["links"].combine_chunks()
        node_offsets = np.searchsorted(
            link_table["node"].to_numpy(), np.arange(len(node_table) + 1)
        )
        candidates = pa.ListArray.from_arrays(
            link_lists.offsets.take(node_offsets), link_lists.values
        )
        batch = pa.record_batch(
            {"node": np.arange(len(node_table)), "candidates": candidates}
        )
        nearest = [
            nearest_candidates(
                vectors, chunk[0].to_numpy(), to_padded_matrix(chunk[1]), config.degree
            )
            for chunk in split_batches([batch])
        ]
        ranking = pa.chunked_array(map(unpadded, nearest))
        return node_table.select(_NODE_KEYS).append_column("nearest", ranking)

    segments = _group_by_segment(nodes.select(*_NODE_KEYS, "vector")).cogroup(
        _group_by_segment(candidates_df)
    )
    ranked = segments.applyInArrow(
        rank_candidates, "segment long, node int, nearest array<int>"
    )
    return graph.join(ranked, _NODE_KEYS).select(
        *_NODE_KEYS,
        size(array_except("nearest", "neighbours")).alias("new"),
        concat("asked", to_expand).alias("asked"),
        col("nearest").alias("neighbours"),
    )


def build_index(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourIndex:
    """Build an index from a possibly empty DataFrame with columns ``vec_id`` and ``embedding``.

    Identical vectors share one node, so duplicates do not fill up neighbour lists. Rows with a null
    id are skipped, as are vectors that are null, empty or zero, or contain a null or non-finite
    value. Duplicate rows are indexed once.
    """
    valid_df = _filter_valid_vectors(embeddings).withColumn(
        "digest", md5(to_json("vector"))
    )
    vectors = checkpoint(
        valid_df.groupBy("digest", "vector").agg(F.min("vec_id").alias("first_id"))
    )
    n_vectors = vectors.count()
    n_segments = max(math.ceil(n_vectors / config.segment_vectors), 1)
    node_vectors = checkpoint(_assign_node_ids(vectors, n_segments, config.seed))
    graph = checkpoint_to_table(_init_random_graph(node_vectors, config), "graph")
    for _ in range(config.max_iterations):
        graph = checkpoint_to_table(_refine_graph(graph, node_vectors, config), "graph")
        (n_updates,) = graph.agg(zeroifnull(F.sum("new"))).first()
        if n_updates <= config.min_change * config.degree * n_vectors:
            break
    joined = node_vectors.join(_build_adjacency_lists(graph, config.degree), _NODE_KEYS)
    nodes = checkpoint(
        joined.select(*_NODE_KEYS, "digest", "first_id", "vector", "links")
    )
    return NeighbourIndex(
        nodes, checkpoint(valid_df.select("digest", "vec_id").distinct()), n_segments
    )


def _search_segments(
    index: NeighbourIndex, queries: DataFrame, top_k: int, beam_width: int
) -> DataFrame:
    """Return each query's ``top_k`` nodes per segment, grouping work by segment and query block."""

    def search(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return _HITS_SCHEMA.empty_table()
        nodes, dim = nodes.sort_by("node"), len(nodes["vector"][0])
        matrices = as_matrix(query_block["vector"], dim), as_matrix(
            nodes["vector"], dim
        )
        links = to_padded_matrix(nodes["links"])
        ids = nodes["first_id"].to_numpy()
        hit_nodes, scores = greedy_search(*matrices, links, ids, top_k, beam_width)
        query_ids = np.repeat(query_block["vec_id"].to_numpy(), hit_nodes.shape[1])
        columns = [query_ids, nodes["digest"].take(hit_nodes.ravel()), scores.ravel()]
        return pa.table(columns, schema=_HITS_SCHEMA)

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n - 1)))

    n_blocks = max(math.ceil(queries.count() / _QUERIES_PER_TASK), 1)
    replicated_queries = queries.withColumn(
        "part", explode_range(index.n_segments)
    ).select(
        _segment_id(col("part"), index.n_segments).alias("segment"),
        pmod(xxhash64("vec_id"), lit(n_blocks)).alias("block"),
        "vec_id",
        "vector",
    )
    replicated_nodes = index.nodes.withColumn("block", explode_range(n_blocks))
    grouped = _group_by_segment(replicated_nodes, "block").cogroup(
        _group_by_segment(replicated_queries, "block")
    )
    return grouped.applyInArrow(search, "query_id long, digest string, score double")


def nearest_neighbours(
    index: NeighbourIndex, queries: DataFrame, k: int = 20, beam_width: int = 128
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query, using greedy search.

    ``queries`` has columns ``vec_id`` and ``embedding``, and is filtered like the indexed rows. The
    result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    Ties are broken by the smaller id. The query's own id and vectors of a different dimension are
    excluded; if fewer than ``k`` rows remain, all are returned. A larger ``beam_width`` improves
    recall at the cost of run time.
    """

    def keep_top_n(df: DataFrame, n: int, rank: Column) -> DataFrame:
        return df.withColumn("rank", rank).filter(col("rank") <= n)

    valid_queries = checkpoint(
        _filter_valid_vectors(queries).dropDuplicates(["vec_id"])
    )
    query_window = Window.partitionBy("query_id")
    vector_window = Window.partitionBy("digest")
    # Keep k + 1 rows at each step, since one of them may be the query's own row.
    hits = _search_segments(index, valid_queries, k + 1, beam_width)
    hits = keep_top_n(
        hits, k + 1, F.rank().over(query_window.orderBy(desc("score")))
    ).drop("rank")
    members = keep_top_n(
        index.members, k + 1, row_number().over(vector_window.orderBy("vec_id"))
    )
    candidates = hits.join(members.drop("rank"), "digest").filter(
        col("vec_id") != col("query_id")
    )
    ranked = keep_top_n(
        candidates, k, row_number().over(query_window.orderBy(desc("score"), "vec_id"))
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
