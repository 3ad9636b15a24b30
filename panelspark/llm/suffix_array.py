"""Find all occurrences of many short patterns in a text using a suffix array."""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelspark.llm.batches import offsets

_CODE_BITS = 21
# Sentinel that sorts after every character and never appears in a pattern.
SEPARATOR_CODE = 2**_CODE_BITS - 1
# Limit the chunk size so that suffix ranks fit in _CODE_BITS bits.
_MAX_INDEXED_CHARS = 2**18


def to_codes(text: str) -> np.ndarray:
    """Return the code points plus one, reserving 0 for the end of the text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint32(1)


def from_codes(codes: np.ndarray) -> str:
    return (codes - np.uint32(1)).tobytes().decode("utf-32-le")


def build_suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least the first ``depth`` characters.

    Three ranks are packed into one integer key, so each pass triples the sorted prefix length.
    """
    ranks, prefix_len = codes.astype(np.int64), 1
    while True:
        padded = np.pad(ranks, (0, 2 * prefix_len))
        keys = (
            ranks << 2 * _CODE_BITS
            | padded[prefix_len:-prefix_len] << _CODE_BITS
            | padded[2 * prefix_len :]
        )
        prefix_len *= 3
        if prefix_len >= depth:
            return np.argsort(keys)
        ranks = np.unique(keys, return_inverse=True)[1] + 1


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"U{matrix.shape[1]}")[:, 0]


class PatternSet:
    """Patterns stored as lower and upper bounds for suffix search. Empty patterns never match."""

    def __init__(self, patterns: Sequence[str]):
        self.lengths = np.fromiter(map(len, patterns), np.int32)
        self.depth = int(self.lengths.max())
        char_mask = np.arange(self.depth) < self.lengths[:, None]
        lower_bounds = np.zeros(char_mask.shape, np.uint32)
        lower_bounds[char_mask] = to_codes("".join(patterns))
        order = np.argsort(_as_strings(lower_bounds))
        self._numbers = order[self.lengths[order] > 0].astype(np.int32)
        self._lowest = _as_strings(lower_bounds[self._numbers])
        self._highest = _as_strings(
            np.where(char_mask, lower_bounds, np.uint32(SEPARATOR_CODE))[self._numbers]
        )

    def _search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        suffix_array = build_suffix_array(codes, self.depth)
        prefixes = sliding_window_view(np.pad(codes, (0, self.depth - 1)), self.depth)
        suffixes = _as_strings(prefixes[suffix_array])
        first_match = np.searchsorted(suffixes, self._lowest, "left")
        counts = np.searchsorted(suffixes, self._highest, "right") - first_match
        match_indices = np.repeat(
            first_match - offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        return suffix_array[match_indices], np.repeat(self._numbers, counts)

    def occurrences(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and pattern ids of all matches, one text chunk at a time."""
        for chunk_start in range(0, len(codes), _MAX_INDEXED_CHARS):
            starts, pattern_ids = self._search(
                codes[chunk_start : chunk_start + _MAX_INDEXED_CHARS + self.depth]
            )
            in_chunk = starts < _MAX_INDEXED_CHARS
            yield starts[in_chunk] + chunk_start, pattern_ids[in_chunk]
