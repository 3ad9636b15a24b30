"""N-gram Jaccard join with Bayesian candidate pruning (Satuluri and Parthasarathy 2012).

Candidate pairs are never shuffled. Texts that share a MinHash bucket are partitioned into *cells*
of bounded size, and each pair of cells with a common bucket forms a *tile*. A task prunes and
verifies the candidates in a tile and returns one row per linked text. Each text belongs to one
cell, so each pair is counted in exactly one tile, and a hot bucket is spread over many tiles.

When only cluster ids are needed, hot buckets are first preclustered along a tree of their cells.
Texts already in the same cluster (``settled``) are not compared again, which keeps the cost of a
large group of near duplicates linear.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from panelspark.llm.batches import split_batches
from panelspark.llm.components import connected_components
from panelspark.llm.groups import SALT_MASK, join_salted, salt_mask_agg
from panelspark.llm.minhash import (
    SimilarityConfig,
    exact_jaccard,
    prune_candidate_pairs,
    has_matching_band,
    compute_signatures,
)
from panelspark.runtime import checkpoint, shuffle_partitions

MAX_TEXTS_PER_CELL = 512
_MAX_CELL_BYTES = 2 * 2**20
_SIGNATURE_VALUE_BYTES = 2
_TREE_FANOUT = 16


def _add_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = batch["text"].fill_null("").cast(pa.large_binary()).to_pylist()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary()),
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "signature": compute_signatures(batch["text"], similarity),
                }
            )

    return docs.mapInArrow(
        hash_batches, "doc_id long, digest binary, n_bytes long, signature binary"
    )


def _deduplicate_texts(signed: DataFrame) -> DataFrame:
    """Return each distinct text that has words, with its minimum id and number of ``copies``."""
    return (
        signed.filter(isnotnull("signature"))
        .groupBy("digest", "n_bytes", "signature")
        .agg(
            F.min("doc_id").alias("text_id"),
            count("*").alias("copies"),
            salt_mask_agg("doc_id"),
        )
    )


def _assign_leaders(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts that share LSH ``buckets`` with others, with ``settled`` set to false.

    ``leader`` is the minimum id in a text's largest bucket, and is used to co-locate similar
    texts. ``size`` is the number of texts in that bucket.
    """
    band_bytes = similarity.band_values * _SIGNATURE_VALUE_BYTES
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    text_buckets = texts.select("text_id", explode(array(*bucket_keys)).alias("bucket"))
    bucket_stats = text_buckets.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("text_id").alias("leader"),
        salt_mask_agg("text_id"),
    )
    collisions = join_salted(
        text_buckets, bucket_stats.filter(col("size") > 1), "bucket", "text_id"
    )
    candidates = collisions.groupBy("text_id").agg(
        F.max(struct("size", "leader")).leader.alias("leader"),
        F.max("size").alias("size"),
        collect_list("bucket").alias("buckets"),
        lit(False).alias("settled"),
    )
    return candidates.join(texts.drop("digest", SALT_MASK), "text_id")


def _assign_cells(candidates: DataFrame, cell_texts: int) -> DataFrame:
    """Hash-partition each group of texts into cells, based on its text count and total bytes.

    The group key, ``crowd``, is a hash of ``leader`` and ``settled``. A group's cells form a tree
    through ``parent``, and the root is its own parent.
    """
    candidates = candidates.withColumn("crowd", xxhash64("leader", "settled"))
    n_cells = ceil(
        greatest(count("*") / cell_texts, F.sum("n_bytes") / _MAX_CELL_BYTES)
    )
    cell_counts = candidates.groupBy("crowd").agg(
        n_cells.alias("n_cells"), salt_mask_agg("text_id")
    )
    cell_index = pmod(xxhash64("text_id"), "n_cells")
    return (
        join_salted(candidates.drop("size", "n_bytes"), cell_counts, "crowd", "text_id")
        .withColumn("cell", xxhash64("crowd", cell_index))
        .withColumn("parent", xxhash64("crowd", floor(cell_index / _TREE_FANOUT)))
        .drop("n_cells")
    )


def _candidate_cell_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``cell`` with every ``other_cell`` that shares a bucket with it, including itself.

    For two different cells, ``common`` lists the shared buckets. Cells are first joined to whole
    groups (``crowd``), so that pairs within a preclustered group are never generated.
    """
    bucket = explode("buckets").alias("bucket")
    cell_buckets = members.select("cell", "crowd", "settled", bucket).distinct()
    other_buckets = cell_buckets.drop("settled").toDF(
        "other_cell", "other_crowd", "bucket"
    )
    common_buckets = collect_list(when(col("cell") != col("other_cell"), col("bucket")))
    return (
        cell_buckets.join(other_buckets.drop("other_cell").distinct(), "bucket")
        .filter(~col("settled") | (col("crowd") != col("other_crowd")))
        .join(other_buckets, ["bucket", "other_crowd"])
        .groupBy("cell", "other_cell")
        .agg(common_buckets.alias("common"))
    )


def _tree_cell_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``cell`` with its parent and children, and each root with roots sharing a bucket."""
    root_pairs = _candidate_cell_pairs(members.filter(col("cell") == col("parent")))
    tree_edges = (
        members.select("cell", "parent").distinct().withColumn("common", array())
    )
    return (
        root_pairs.union(tree_edges)
        .union(tree_edges.select("parent", "cell", "common"))
        .distinct()
    )


def _component_labels(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(n_nodes)
    while (labels[edges[:, 0]] != labels[edges[:, 1]]).any():
        np.minimum.at(labels, edges.ravel(), labels[edges[:, ::-1]].ravel())
        labels = labels[labels]
    return labels


def _cluster_tile(
    tile: pa.Table, similarity: SimilarityConfig, min_matches: dict[int, int]
) -> pa.Table:
    """Return each linked text's component root (minimum id) and link count within the tile."""
    ids, first_indices = np.unique(tile["text_id"].to_numpy(), return_index=True)
    tile = tile.take(first_indices)
    cells = tile["cell"].to_numpy()
    copies = tile["copies"].to_numpy()
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint16
    ).reshape(len(ids), -1)
    left = np.flatnonzero(cells == cells.min())
    right = np.flatnonzero(cells == cells.max())
    is_candidate = has_matching_band(
        signatures[left], signatures[right], similarity.bands
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_candidate, 1) if len(left) == len(ids) else is_candidate
    )
    links = prune_candidate_pairs(
        np.column_stack([left[left_idx], right[right_idx]]), signatures, min_matches
    )
    if len(links):
        scores = exact_jaccard(
            links, tile["text"].combine_chunks(), similarity.shingle_words
        )
        links = links[scores >= similarity.threshold]
    n_links = np.bincount(
        links.ravel(), copies[links[:, ::-1]].ravel(), len(ids)
    ).astype(np.int64)
    roots = ids[_component_labels(links, len(ids))]
    return pa.table({"text_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _link_texts(
    docs: DataFrame, members: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Repartition texts by tile and link the similar ones within each tile.

    If a tile lists ``common`` buckets, only texts in those buckets can form candidate pairs. The
    rest are filtered out, which avoids shuffling a whole cell to compare it with a single outlier.
    """
    min_matches = similarity.least_matches()

    def process_tile(tile: pa.Table) -> pa.Table:
        return _cluster_tile(tile, similarity, min_matches)

    cell_cols = ["cell", "other_cell"]
    is_candidate = (size("common") == 0) | arrays_overlap("buckets", "common")
    return (
        members.select("text_id", "copies", "signature", "cell", "buckets")
        .join(docs.withColumnRenamed("doc_id", "text_id"), "text_id")
        .join(tiles, "cell")
        .filter(is_candidate)
        .drop("buckets", "common")
        .withColumns({"low": least(*cell_cols), "high": greatest(*cell_cols)})
        .repartition(shuffle_partitions(docs.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(process_tile, "text_id long, root long, n_links long")
    )


def _precluster_hot_buckets(
    docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    cell_texts: int,
) -> DataFrame:
    """Cluster the texts in hot buckets along their cell trees, and mark large clusters ``settled``.

    The ``leader`` of a settled text becomes the minimum id in its cluster.
    """
    hot_texts = candidates.filter(col("size") > 2 * cell_texts)
    if hot_texts.isEmpty():
        return candidates
    members = checkpoint(_assign_cells(hot_texts, cell_texts))
    linked = checkpoint(
        _link_texts(docs, members, _tree_cell_pairs(members), similarity)
    )
    clusters = connected_components(linked.select("text_id", "root")).toDF(
        "text_id", "class_id"
    )
    sizes = clusters.groupBy("class_id").agg(
        count("*").alias("n_texts"), salt_mask_agg("text_id")
    )
    large_clusters = join_salted(
        clusters, sizes.filter(col("n_texts") > cell_texts), "class_id", "text_id"
    )
    updated = candidates.join(large_clusters, "text_id", "left").withColumns(
        {"leader": coalesce("class_id", "leader"), "settled": isnotnull("class_id")}
    )
    return checkpoint(updated.select(candidates.columns))


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_texts: int = MAX_TEXTS_PER_CELL,
    count_links: bool = True,
) -> DataFrame:
    """Link similar documents (``doc_id, text``) and cluster them into connected components.

    Returns one row per document: ``doc_id``, ``class_id`` (the minimum id in its cluster) and
    ``n_links`` (the number of other documents linked to it, including exact duplicates). Every
    link is verified on the full texts. With the default settings, the false negative rate is about
    five per million for pairs exactly at the threshold, and far lower for more similar pairs.

    If ``count_links`` is false, ``n_links`` is omitted. The clusters are the same, but pairs in a
    large group of near duplicates are skipped once they are known to be connected.

    Matching is case-sensitive. A text shorter than one shingle is linked to texts with the same
    words. Texts that are null or have no words are never linked. Rows with a null id are dropped,
    duplicate rows count once, and empty input gives empty output. ``cell_texts`` only affects task
    size.
    """
    valid_docs = docs.filter(isnotnull("doc_id"))
    docs = valid_docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    signed = checkpoint(_add_signatures(docs, similarity).dropDuplicates(["doc_id"]))
    texts = checkpoint(_deduplicate_texts(signed))
    candidates = checkpoint(_assign_leaders(texts, similarity))
    if not count_links:
        candidates = _precluster_hot_buckets(docs, candidates, similarity, cell_texts)
    members = checkpoint(_assign_cells(candidates, cell_texts))
    linked = checkpoint(
        _link_texts(docs, members, _candidate_cell_pairs(members), similarity)
    )

    precluster_edges = members.filter("settled").select("text_id", "leader")
    edges = linked.select("text_id", "root").union(precluster_edges)
    clusters = connected_components(edges).toDF("text_id", "class_id")
    link_counts = linked.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    per_text = texts.join(
        clusters.join(link_counts, "text_id", "left"), "text_id", "left"
    ).select(
        "digest",
        SALT_MASK,
        coalesce("class_id", "text_id").alias("class_id"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    nonempty_docs = join_salted(
        signed.select("doc_id", "digest"), per_text, "digest", "doc_id"
    )
    empty_docs = signed.filter(isnull("signature")).select("doc_id", "doc_id", lit(0))
    result = nonempty_docs.drop("digest").union(empty_docs)
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row of ``docs`` with the minimum id in each :func:`jaccard_join` cluster."""
    clusters = jaccard_join(docs, similarity, count_links=False)
    canonical_ids = clusters.filter(col("doc_id") == col("class_id")).select("doc_id")
    return docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
