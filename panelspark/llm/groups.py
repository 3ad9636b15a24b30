"""Joins and cumulative sums over skewed groups."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from panelspark.functions.columns import ColumnOrName, as_column
from panelspark.functions.lottery import random_hash
from panelspark.llm.expressions import columns_except, unique_column_name
from panelspark.runtime import MAX_SMALL_TABLE_ROWS, shuffle_partitions

SALT_MASK = "_salts"
_SALT_COUNT = 64


def _salt(member_col: str) -> Column:
    return pmod(xxhash64(member_col), lit(_SALT_COUNT)).cast("int")


def salt_mask_agg(member_col: str) -> Column:
    """Aggregate the salts that occur in a group into the bitmask :func:`join_salted` requires."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), _salt(member_col))
    ).alias(SALT_MASK)


def join_salted(
    df: DataFrame, groups_df: DataFrame, join_key: str, member_col: str
) -> DataFrame:
    """Join rows to their group's aggregates, salting the key to spread skewed groups across tasks.

    ``groups_df`` must have one row per ``join_key`` and include :func:`salt_mask_agg` of
    ``member_col``. A group is replicated only for the salts that occur in its rows, so small groups
    cost no more than in a plain join.
    """
    all_salts = sequence(lit(0), lit(_SALT_COUNT - 1))
    used_salts = F.filter(all_salts, lambda salt: bit_get(SALT_MASK, salt) == 1)
    replicated_df = groups_df.withColumn("_salt", explode(used_salts)).drop(SALT_MASK)
    return (
        df.withColumn("_salt", _salt(member_col))
        .join(replicated_df, [join_key, "_salt"])
        .drop("_salt")
    )


def broadcast_if_small(materialised_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table of narrow rows if its row count is small."""
    return (
        broadcast(materialised_df)
        if materialised_df.count() <= MAX_SMALL_TABLE_ROWS
        else materialised_df
    )


def exclusive_cumsum(amount: ColumnOrName, window: WindowSpec) -> Column:
    """Sum ``amount`` over the preceding rows of an ordered window, excluding the current row."""
    return F.sum(amount).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - as_column(amount)


def with_cumulative_offset(
    df: DataFrame,
    output_col: str,
    group_col: str,
    key_col: str,
    amount: Column,
    seed: int,
) -> DataFrame:
    """Add the exclusive cumulative sum of ``amount`` per group, in seeded ``key_col`` hash order.

    The hash space is split into range buckets that are summed in parallel, so no task processes a
    whole group. The bucket count does not affect the result. ``group_col`` must not contain nulls,
    and ``df`` is scanned twice.
    """
    bucket_col = unique_column_name(df, "_part")
    start_col = unique_column_name(df, "_start")
    sort_key = random_hash([key_col], seed, output_col)
    bucket_bits = shuffle_partitions(df.sparkSession).bit_length() + 1
    bucketed_df = df.withColumn(bucket_col, shiftright(sort_key, 64 - bucket_bits))
    bucket_totals = bucketed_df.groupBy(group_col, bucket_col).agg(
        F.sum(amount).alias(start_col)
    )
    bucket_offsets = bucket_totals.withColumn(
        start_col,
        exclusive_cumsum(start_col, Window.partitionBy(group_col).orderBy(bucket_col)),
    )
    offset = col(start_col) + exclusive_cumsum(
        amount, Window.partitionBy(group_col, bucket_col).orderBy(sort_key, key_col)
    )
    return bucketed_df.join(bucket_offsets, [group_col, bucket_col]).select(
        *columns_except(df, [output_col]), offset.alias(output_col)
    )
