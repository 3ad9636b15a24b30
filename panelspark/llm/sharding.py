"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, expr, lit, log1p, struct, transform, when

from panelspark.functions.columns import ColumnOrName, doubles_literal
from panelspark.functions.lottery import uniform
from panelspark.llm.groups import with_cumulative_offset


def rendezvous_shard(
    key: ColumnOrName, weights: Sequence[float], seed: int = 0
) -> Column:
    """Return the shard for a key, as an index into ``weights``.

    Each shard scores the key with an exponential variate whose rate is the shard's weight, and the
    lowest score is selected, so shards receive keys in proportion to their weights. Scores are
    independent across shards, so adding or reweighting a shard only moves keys to or from that
    shard. A weight of 0 disables a shard.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("shard weights may not be negative, and one must be positive")

    def score_shard(weight: Column, shard: Column) -> Column:
        score = when(weight > 0, -log1p(-uniform([shard, key], seed, "shard")) / weight)
        return struct(score.otherwise(float("inf")).alias("wait"), shard.alias("shard"))

    return array_min(transform(expr(doubles_literal(weights)), score_shard)).shard


def assign_shards(
    df: DataFrame, weights: Sequence[float], key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous 0-based position in the shuffled shard.

    Assignment depends only on the key column, and every row is assigned. Rows with the same key,
    including a null key, get consecutive slots in one shard. Empty input yields empty output.
    """
    sharded = df.withColumn("shard", rendezvous_shard(key_col, weights, seed))
    return with_cumulative_offset(sharded, "slot", "shard", key_col, lit(1), seed)


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with a sorted slot range per file."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
