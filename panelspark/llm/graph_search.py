"""Candidate ranking and greedy search on the nearest-neighbour graph of one vector segment.

Nodes are row indices into a matrix of vectors. Node lists are padded with ``NO_NODE``.
"""

import numpy as np
import pyarrow as pa

from panelspark.llm.batches import offsets

NO_NODE = -1
_MAX_GATHER_ELEMENTS = 2**17
_QUERY_BATCH_SIZE = 128


def to_padded_matrix(node_lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert node lists to a matrix with one row per list, padded with ``NO_NODE``."""
    list_array = (
        node_lists.combine_chunks()
        if isinstance(node_lists, pa.ChunkedArray)
        else node_lists
    )
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.full((len(list_array), lengths.max(initial=1)), NO_NODE, np.int32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def unpadded(matrix: np.ndarray) -> pa.Array:
    list_offsets = offsets((matrix != NO_NODE).sum(axis=1)).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, matrix[matrix != NO_NODE])


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with its row of nodes; padding scores ``-inf``."""
    products = np.empty(nodes.shape)
    batch_size = _MAX_GATHER_ELEMENTS // (nodes.shape[1] * vectors.shape[1]) + 1
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(nodes), batch_size)
    ):
        products[rows] = (vectors.take(nodes[rows], axis=0) @ queries[rows, :, None])[
            :, :, 0
        ]
    return np.where(nodes == NO_NODE, -np.inf, np.nan_to_num(products))


def nearest_candidates(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return each node's top ``k`` candidates, nearest first, excluding duplicates and itself."""
    candidates = np.sort(candidates, axis=1)
    is_duplicate = np.diff(candidates, axis=1, prepend=NO_NODE) == 0
    candidates[is_duplicate | (candidates == nodes[:, None])] = NO_NODE
    order = np.argsort(-_inner_products(vectors[nodes], vectors, candidates), axis=1)
    return np.take_along_axis(candidates, order[:, :k], axis=1)


def _beam_search(
    queries: np.ndarray, vectors: np.ndarray, adjacency: np.ndarray, width: int
) -> np.ndarray:
    """Run a best-first search per query, keeping a beam of the top ``width`` nodes.

    Each step expands the best unexpanded node in the beam, until none remain. Nodes are numbered
    randomly, so the first ones serve as entry points.
    """
    rows = np.arange(len(queries))[:, None]
    beam = np.tile(np.arange(min(width, len(vectors))), (len(queries), 1))
    scores = _inner_products(queries, vectors, beam)
    is_unexpanded = np.ones(beam.shape, bool)
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[rows, beam] = True
    while len(vectors) > width and is_unexpanded.any():
        best_index = np.where(is_unexpanded, scores, -np.inf).argmax(axis=1)[:, None]
        is_unexpanded[rows, best_index] = False
        neighbours = adjacency[beam[rows, best_index][:, 0]]
        neighbours[visited[rows, neighbours]] = NO_NODE
        visited[rows, neighbours] = True
        scores = np.hstack([scores, _inner_products(queries, vectors, neighbours)])
        top_indices = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        beam = np.hstack([beam, neighbours])[rows, top_indices]
        scores = scores[rows, top_indices]
        is_unexpanded = np.hstack([is_unexpanded, neighbours != NO_NODE])[
            rows, top_indices
        ]
    return beam


def greedy_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    adjacency: np.ndarray,
    ids: np.ndarray,
    k: int,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` nodes found for each query and their scores; ties go to the smaller id.

    Scores are summed in a fixed order so that they are reproducible across machines.
    """
    nodes, scores = [], []
    for batch in np.array_split(queries, -(-len(queries) // _QUERY_BATCH_SIZE)):
        beam = _beam_search(batch, vectors, adjacency, max(width, k))
        exact_scores = np.zeros(beam.shape)
        for dim in range(vectors.shape[1]):
            exact_scores += batch[:, dim, None] * vectors[beam, dim]
        top_indices = np.lexsort((ids[beam], -exact_scores), axis=1)[:, :k]
        nodes.append(np.take_along_axis(beam, top_indices, axis=1))
        scores.append(np.take_along_axis(exact_scores, top_indices, axis=1))
    return np.concatenate(nodes), np.concatenate(scores)
