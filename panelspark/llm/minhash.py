"""Word shingling, MinHash signatures, LSH candidate pruning and exact Jaccard similarity."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from panelspark.llm.batches import offsets, split_words

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)
_COMPARISON_CHUNK_WORDS = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and pruning parameters for the Jaccard join.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive words
    is at least ``threshold``. They are candidates if their signatures match in any of ``bands``
    bands of ``band_values`` values. The signatures are then compared ``step`` values at a time, and
    the pair is pruned once the probability that it reaches the threshold is below ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    step: int = 32
    tolerance: float = 1e-6
    seed: int = 0

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    def least_matches(self) -> dict[int, int]:
        """Map each number of compared values to the minimum matches needed to keep a pair.

        Under a uniform prior, m matches among n values give a Beta(m + 1, n - m + 1) posterior for
        the similarity, so P(similarity >= t) equals the Binomial(n + 1, t) CDF at m.
        """
        min_matches, t = {}, self.threshold
        for n in [*range(self.step, self.values, self.step), self.values]:
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                posterior < self.tolerance for posterior in accumulate(pmf)
            )
        return min_matches


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit shingle hashes, concatenated in text order, and the count per text.

    A text shorter than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = split_words(texts)
    text_idx = words.owners()
    word_hashes = np.pad(words.hashes(), (0, width))
    positions = np.arange(len(text_idx))
    remaining = words.bounds[text_idx + 1] - positions
    hashes = np.zeros(len(text_idx), np.uint64)
    for shift in range(width):
        hashes = (
            hashes + word_hashes[shift : shift + len(text_idx)] * (remaining > shift)
        ) * _GOLDEN_RATIO_64
        hashes ^= hashes >> _HALF_WORD_BITS
    is_shingle_start = (remaining >= width) | (positions == words.bounds[text_idx])
    return hashes[is_shingle_start], np.bincount(
        text_idx[is_shingle_start], minlength=len(texts)
    )


def compute_signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute each text's MinHash signature at 16 bits per value, or null if it has no words."""
    hashes, counts = hash_shingles(texts, similarity.shingle_words)
    starts = offsets(counts)[:-1][counts > 0]
    hashes32 = hashes.astype(np.uint32)
    permutations = np.random.default_rng(similarity.seed).integers(
        0, 2**32, (similarity.values, 2), "u4"
    )
    signatures = np.zeros((len(texts), similarity.values), np.uint16)
    permuted = np.empty_like(hashes32)
    for i, (mask, factor) in enumerate(permutations):
        np.multiply(
            np.bitwise_xor(hashes32, mask, out=permuted),
            factor | np.uint32(1),
            out=permuted,
        )
        signatures[counts > 0, i] = np.minimum.reduceat(permuted, starts)
    return pa.array(
        [row.tobytes() for row in signatures], pa.binary(), mask=counts == 0
    )


def has_matching_band(left: np.ndarray, right: np.ndarray, bands: int) -> np.ndarray:
    """Return a boolean matrix of which left and right signatures match in at least one band."""
    signatures = np.concatenate([left, right]).astype(np.uint64)
    factors = np.cumprod(np.full(signatures.shape[1] // bands, _GOLDEN_RATIO_64))
    band_keys = signatures.reshape(len(signatures), bands, -1) @ factors
    return (band_keys[: len(left), None] == band_keys[None, len(left) :]).any(axis=2)


def prune_candidate_pairs(
    pairs: np.ndarray, signatures: np.ndarray, min_matches: dict[int, int]
) -> np.ndarray:
    """Compare signatures incrementally and keep the pairs that may still reach the threshold."""
    matches, start = np.zeros(len(pairs), np.int64), 0
    for end, required in min_matches.items():
        chunk = signatures[:, start:end]
        matches += np.count_nonzero(chunk[pairs[:, 0]] == chunk[pairs[:, 1]], axis=1)
        pairs = pairs[matches >= required]
        matches = matches[matches >= required]
        start = end
    return pairs


def exact_jaccard(pairs: np.ndarray, texts: pa.Array, width: int) -> np.ndarray:
    """Compute each pair's Jaccard similarity, using bitsets of the shingles shared between texts."""
    paired_idx, pairs = np.unique(pairs, return_inverse=True)
    hashes, counts = hash_shingles(texts.take(paired_idx), width)
    shingle_ids = np.unique(hashes, return_inverse=True)[1]
    keys = np.sort(
        shingle_ids * len(paired_idx) + np.repeat(np.arange(len(paired_idx)), counts)
    )
    shingle_ids, text_idx = np.divmod(
        keys[np.diff(keys, prepend=-1) > 0], len(paired_idx)
    )
    sizes = np.bincount(text_idx)
    is_shared = np.bincount(shingle_ids) > 1
    word_idx, bit_idx = np.divmod(np.cumsum(is_shared)[shingle_ids], 64)
    bitsets = np.zeros((len(paired_idx), word_idx.max() + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (text_idx, word_idx),
        is_shared[shingle_ids].astype("u8") << bit_idx.astype("u8"),
    )
    chunks = np.array_split(
        pairs, len(pairs) * bitsets.shape[1] // _COMPARISON_CHUNK_WORDS + 1
    )
    popcounts = [
        np.bitwise_count(bitsets[chunk[:, 0]] & bitsets[chunk[:, 1]]).sum(1)
        for chunk in chunks
    ]
    intersection = np.concatenate(popcounts).astype(np.int64)
    return intersection / (sizes[pairs].sum(axis=1) - intersection)
