"""Subword segmentation by left-to-right edge relaxation over each word's lattice.

An edge is an occurrence of a vocabulary piece. Relaxation stores a backpointer at every position:
the last piece in the best segmentation of that prefix. The model type determines which is best.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelspark.llm.batches import offsets
from panelspark.llm.suffix_array import SEPARATOR_CODE, PatternSet, from_codes, to_codes

# A prime number of cache slots. Each stores one pair of pieces and whether the pair is valid.
_PAIR_CACHE_SIZE = 2_097_143


class Vocabulary(NamedTuple):
    """A model's pieces indexed by id, with literal spaces. Pieces that match no text are empty."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    unknown_id: int
    merges: bool
    leading_space: bool


class BpePairValidator:
    """Checks whether two pieces can be adjacent in a BPE encoding.

    A segmentation matches the result of merging by score if and only if each adjacent pair,
    encoded on its own, yields that same pair (Berglund and van der Merwe 2023). Of the edges that
    end at a position, one is therefore compatible with its preceding piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = vocabulary.pieces
        self._scores = dict(zip(vocabulary.pieces, vocabulary.scores, strict=True))
        self._histories: dict[str, list[tuple[str, str, float]]] = {}
        self._verdicts = np.zeros(_PAIR_CACHE_SIZE, np.int64)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging a piece."""
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while True:
                scores = [
                    self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                steps.append(
                    (
                        symbols[0],
                        symbols[-1],
                        best_score := max(scores, default=-math.inf),
                    )
                )
                if best_score == -math.inf:
                    break
                idx = scores.index(best_score)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            self._histories[piece] = steps
        return self._histories[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both merge histories by score, leftmost first; check that none crosses the boundary."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                head, _, right_score = next(right_steps)
            elif left_score > -math.inf:
                _, tail, left_score = next(left_steps)
            else:
                return True

    def _judge(self, left_id: int, right_id: int) -> bool:
        left = self._pieces[left_id]
        right = self._pieces[right_id]
        is_reachable = self._history(right)[-1][0] == right
        return is_reachable and (not left or self._stay_apart(left, right))

    def fits(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return, for each pair of ids, whether the right piece may follow the left one."""
        keys = left_ids * len(self._pieces) + right_ids
        cached = self._verdicts[keys % _PAIR_CACHE_SIZE]
        if (is_miss := cached >> 1 != keys).any():
            new_keys, inverse = np.unique(keys[is_miss], return_inverse=True)
            results = map(
                self._judge,
                *(ids.tolist() for ids in np.divmod(new_keys, len(self._pieces))),
            )
            self._verdicts[new_keys % _PAIR_CACHE_SIZE] = entries = (
                new_keys << 1 | np.fromiter(results, bool)
            )
            cached[is_miss] = entries[inverse]
        return cached & 1 == 1


class WordSegmenter:
    """Segments batches of words by highest total score (Viterbi), or by merge order for BPE."""

    def __init__(self, vocabulary: Vocabulary):
        self._unknown = vocabulary.unknown_id
        self._patterns = PatternSet(vocabulary.pieces)
        self._lengths = np.maximum(self._patterns.lengths, 1)
        self._scores = np.array(vocabulary.scores)
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._merge_order = BpePairValidator(vocabulary) if vocabulary.merges else None

    def _relax(self, codes: np.ndarray, position_in_word: np.ndarray) -> np.ndarray:
        """Return the piece ending at each position, or unknown after an out-of-vocabulary character.

        Edges are sorted by their position in the word, so that one step advances all words.
        """
        last_piece = np.full(len(codes) + 1, self._unknown, np.int64)
        best_scores = np.zeros(len(last_piece))
        for starts, pieces in self._patterns.occurrences(codes):
            order = np.argsort(position_in_word[starts])
            starts, pieces = starts[order], pieces[order]
            step_bounds = np.flatnonzero(
                np.diff(position_in_word[starts], prepend=-1, append=-1)
            )
            for lo, hi in pairwise(step_bounds.tolist()):
                start, piece = starts[lo:hi], pieces[lo:hi]
                end = start + self._lengths[piece]
                if self._merge_order is None:
                    score = best_scores[start] + self._scores[piece]
                    is_better = (last_piece[end] == self._unknown) | (
                        score > best_scores[end]
                    )
                    best_scores[end[is_better]] = score[is_better]
                else:
                    is_better = self._merge_order.fits(last_piece[start], piece)
                last_piece[end[is_better]] = piece[is_better]
        return last_piece

    def _trace_back(
        self, last_piece: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Follow the backpointers and return the end position of each piece, in ascending order."""
        is_end = np.zeros(len(last_piece), bool)
        while len(ends):
            is_end[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return np.flatnonzero(is_end)

    def split(self, words: list[str]) -> pa.Array:
        """Return the token ids of each non-empty word. Unknown characters fall back to UTF-8 bytes."""
        padded_lengths = np.fromiter(map(len, words), np.int64) + 1
        bounds = offsets(padded_lengths)
        codes = to_codes(" ".join([*words, ""]))
        codes[bounds[1:] - 1] = SEPARATOR_CODE
        position_in_word = (
            np.arange(len(codes)) - np.repeat(bounds[:-1], padded_lengths)
        ).astype(np.int32)
        last_piece = self._relax(codes, position_in_word)
        ends = self._trace_back(last_piece, bounds[:-1], bounds[1:] - 1)

        is_unknown = last_piece[ends] == self._unknown
        fallback_bytes = [
            char.encode() for char in from_codes(codes[ends[is_unknown] - 1])
        ]
        token_counts = np.ones(len(ends), np.int64)
        token_counts[is_unknown] = list(map(len, fallback_bytes))
        ids = np.repeat(last_piece[ends], token_counts).astype(np.int32)
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        list_offsets = offsets(token_counts)[np.searchsorted(ends, bounds)]
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), ids)
