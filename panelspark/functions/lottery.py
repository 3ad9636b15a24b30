"""Deterministic, hash-based random numbers.

Each value is a hash of the seed, a salt and the row's key. It does not depend on partitioning or
row order, so a task retried after an executor failure samples the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from panelspark.functions.columns import ColumnOrName


def random_hash(keys: Sequence[ColumnOrName], seed: int, salt: str) -> Column:
    """Return a pseudorandom 64-bit integer per key. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(keys: Sequence[ColumnOrName], seed: int, salt: str) -> Column:
    """Return a uniform pseudorandom number in [0, 1) per key."""
    return shiftrightunsigned(random_hash(keys, seed, salt), 11) / float(2**53)
