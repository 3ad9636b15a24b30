"""Bloom filter cascades: exact set membership within a known universe (Larisch et al. 2017).

The first level stores the member keys. The second stores the first level's false positives among
the rest of the universe, the third stores the members that the second accepts, and so on until a
level has no false positives. A key in the universe is a member if an odd number of consecutive
levels, starting from the first, accept it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bit_get,
    bit_or,
    call_function,
    col,
    collect_list,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from panelspark.runtime import checkpoint

_WORD_BITS = 64
# A false positive rate of 1/2 per level uses the fewest bits, but each level costs Spark jobs.
ERROR_RATE = 1 / 64


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter of ``n_words`` 64-bit words, serialized as a space-separated ``words`` string."""

    level: int
    n_hashes: int
    n_words: int
    words: str = ""

    def _hash_numbers(self) -> Column:
        return sequence(lit(1), lit(self.n_hashes))

    def _position(self, key: Column, hash_id: Column) -> Column:
        return pmod(
            xxhash64(lit(self.level), hash_id, key), lit(self.n_words * _WORD_BITS)
        )

    def positions(self, key: Column) -> Column:
        return transform(
            self._hash_numbers(), lambda hash_id: self._position(key, hash_id)
        )

    def accepts(self, key: Column) -> Column:
        # A single string reaches the JVM in one call, where it is constant-folded into an array.
        words = split(lit(self.words), " ").cast("array<long>")

        def is_bit_set(hash_id: Column) -> Column:
            position = self._position(key, hash_id)
            return bit_get(words[_word_index(position)], _bit_index(position)) == 1

        return forall(self._hash_numbers(), is_bit_set)


def _word_index(position: Column) -> Column:
    return shiftright(position, 6).cast("int")


def _bit_index(position: Column) -> Column:
    return (position % _WORD_BITS).cast("int")


def _build_filter(
    keys_df: DataFrame, n_keys: int, error_rate: float, level: int
) -> BloomFilter:
    n_hashes = math.ceil(-math.log2(error_rate))
    bloom = BloomFilter(
        level, n_hashes, math.ceil(n_keys * n_hashes / math.log(2) / _WORD_BITS)
    )
    position = col("position")
    mask = call_function("shiftleft", lit(1).cast("long"), _bit_index(position))
    masks_df = keys_df.select(
        explode(bloom.positions(col("key"))).alias("position")
    ).select(_word_index(position).alias("word"), mask.alias("bits"))
    zeros_df = keys_df.sparkSession.range(bloom.n_words, numPartitions=1).select(
        "id", lit(0)
    )
    words_df = (
        masks_df.union(zeros_df).groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    ordered_words = sort_array(collect_list(struct("word", "bits"))).bits
    (serialized,) = words_df.agg(
        array_join(ordered_words.cast("array<string>"), " ")
    ).first()
    return replace(bloom, words=serialized)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, error_rate: float = ERROR_RATE
) -> list[BloomFilter]:
    """Build a cascade that distinguishes the keys in ``members_df`` from the rest of the universe.

    Both inputs have a ``key`` column and may contain duplicates. The first level is sized to
    produce fewer false positives than there are members. The levels, which are collected to the
    driver, therefore take a few bytes per member and grow only logarithmically with the universe.
    """
    include_df = checkpoint(members_df.select("key").distinct())
    if not (n_keys := include_df.count()):
        return []
    levels = [
        _build_filter(
            include_df,
            n_keys,
            error_rate * n_keys / max(universe_df.count(), n_keys),
            0,
        )
    ]
    accepted_df = (
        universe_df.select("key").filter(levels[0].accepts(col("key"))).distinct()
    )
    include_df, exclude_df = (
        checkpoint(accepted_df.join(include_df, "key", "left_anti")),
        include_df,
    )
    while n_keys := include_df.count():
        levels.append(_build_filter(include_df, n_keys, error_rate, len(levels)))
        include_df, exclude_df = (
            checkpoint(exclude_df.filter(levels[-1].accepts(col("key")))),
            include_df,
        )
    return levels


def cascade_contains(key: Column, cascade: Sequence[BloomFilter]) -> Column:
    """Return whether ``key`` is a member. The result is undefined for keys outside the universe."""
    is_member = lit(False)
    for level in reversed(cascade):
        is_member = level.accepts(key) & ~is_member
    return is_member
