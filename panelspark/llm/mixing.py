"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated and packed into blocks. For every output shard, the number
of slots per source is sampled at random. Blocks are assigned by a pseudorandom permutation that is
computed on the fly, so each slot can derive its block index and use it as a join key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from panelspark.functions.columns import ColumnOrName
from panelspark.functions.lottery import random_hash
from panelspark.llm.expressions import (
    array_sum,
    bind_once,
    indices,
    columns_except,
    words_with_whitespace,
    unique_column_name,
    words,
)
from panelspark.llm.groups import (
    broadcast_if_small,
    exclusive_cumsum,
    with_cumulative_offset,
)
from panelspark.runtime import checkpoint, shuffle_partitions

_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class Mix:
    """A data mix stored as references to word ranges, without the text.

    ``sources`` has ``source``, ``source_nr``, ``source_size``, ``weight`` and ``target``. ``sizes``
    has ``doc_id``, ``source_nr`` and ``size``. Each row of ``pieces`` maps ``n_words`` words of
    ``doc_id``, starting at ``first_word``, to ``offset`` in the block at ``slot`` of ``shard``.
    ``epoch`` is the pass over the source that sampled them. All indices are zero-based.
    """

    sources: DataFrame
    sizes: DataFrame
    pieces: DataFrame


def permute_index(
    index: Column, count: Column, keys: Sequence[ColumnOrName], seed: int
) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``count - 1``, keyed by ``keys``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway 2012), which works for any count.
    """

    def swap_or_not(position: Column, round_idx: Column) -> Column:
        partner = pmod(
            pmod(random_hash([*keys, round_idx], seed, "pivot"), count) - position,
            count,
        )
        should_swap = (
            random_hash([*keys, round_idx, greatest(position, partner)], seed, "swap")
            < 0
        )
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _int_div(dividend + (divisor - 1), divisor)


def _compute_source_targets(
    sizes: DataFrame, weight: Column, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing whatever exceeds a source's cap.

    Sources reach their caps in order of size-to-weight ratio. Each source yields a candidate rate
    of words per unit weight by assuming that only its predecessors are capped, and the true rate is
    the maximum of these. The unpartitioned windows only process one row per source.
    """
    size = col("source_size")
    global_window = Window.partitionBy()
    by_name = Window.orderBy(asc_nulls_last("source"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_nr", row_number().over(by_name) - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    sort_keys = [try_divide(size, "weight"), col("source_nr")]
    eligible_size = when(col("weight") > 0, size).otherwise(0)
    capped_words = max_epochs * exclusive_cumsum(
        eligible_size, Window.orderBy(*sort_keys)
    )
    uncapped_weight = F.sum("weight").over(
        Window.orderBy(*(key.desc() for key in sort_keys))
    )
    rate = try_divide(
        budget_share * F.sum(size).over(global_window) - capped_words, uncapped_weight
    )
    allocation = coalesce(F.max("rate").over(global_window) * col("weight"), lit(0.0))
    target = least(allocation, (max_epochs * size).cast("double"))
    return sources.withColumn("rate", rate).withColumn("target", target).drop("rate")


def _pack_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's documents and split them at ``block`` boundaries."""
    start, size = col("start"), col("size")
    with_offsets = with_cumulative_offset(
        sizes.filter(size > 0), "start", "source_nr", "doc_id", size, seed
    )
    blocks = sequence(
        _int_div(start, block_words), _int_div(start + size - 1, block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    piece_end = least(start + size, block_start + block_words)
    return with_offsets.withColumn("block", explode(blocks)).select(
        "source_nr",
        "block",
        (piece_start - block_start).alias("offset"),
        "doc_id",
        (piece_start - start).alias("first_word"),
        (piece_end - piece_start).alias("n_words"),
    )


def _compute_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Round each source's target to whole words (``quota``) and count the slots it requires."""
    size = col("source_size")
    quota = F.round("target").cast("long")
    n_blocks = _ceil_div(size, block_words)
    n_slots = _int_div(quota, size) * n_blocks + _ceil_div(quota % size, block_words)
    quota_cols = {"quota": quota, "n_blocks": n_blocks, "n_slots": n_slots}
    return (
        sources.filter(quota > 0)
        .withColumns(quota_cols)
        .select("source_nr", size, *quota_cols)
    )


def _sample_slot_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the ``count`` of slots that each source fills in each ``shard``.

    Shards sample without replacement from the slots of all sources (an urn model with one ``ball``
    per slot). This is a multinomial draw per shard conditioned on the totals, so shard composition
    varies randomly while every source meets its target.
    """
    slot_ranges = quotas.select(
        "source_nr",
        "n_slots",
        exclusive_cumsum("n_slots", Window.orderBy("source_nr")).alias("first_ball"),
        F.sum("n_slots").over(Window.partitionBy()).alias("n_balls"),
    )
    chunks = slot_ranges.withColumn(
        "heap", explode(indices(_ceil_div(col("n_slots"), shard_blocks)))
    )
    chunk_start = col("heap") * shard_blocks
    chunk_end = least(chunk_start + shard_blocks, "n_slots")
    slots = chunks.repartition(
        shuffle_partitions(quotas.sparkSession), "source_nr", "heap"
    ).select("*", explode(sequence(chunk_start, chunk_end - 1)).alias("ball"))
    permuted_idx = permute_index(
        col("first_ball") + col("ball"), col("n_balls"), [lit("urn")], seed
    )
    return slots.groupBy(
        "source_nr", _int_div(permuted_idx, shard_blocks).alias("shard")
    ).count()


def _assign_blocks_to_slots(
    slot_counts: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each slot its source's next ``block`` and the number of words ``used`` from it.

    Blocks are sampled without replacement and reshuffled each ``epoch``. A source's partial block
    always comes last in an epoch, and the final sampled block is truncated to meet the quota.
    """
    by_source = Window.partitionBy("source_nr")
    by_shard = Window.partitionBy("shard")
    slot_ranges = (
        slot_counts.withColumn(
            "first_draw", exclusive_cumsum("count", by_source.orderBy("shard"))
        )
        .join(quotas, "source_nr")
        .repartition(shuffle_partitions(slot_counts.sparkSession), "shard")
        .withColumn(
            "first_slot", exclusive_cumsum("count", by_shard.orderBy("source_nr"))
        )
        .withColumn("shard_slots", F.sum("count").over(by_shard))
    )
    sample_idx = col("first_draw") + col("nr")
    size = col("source_size")
    samples = slot_ranges.withColumn("nr", explode(indices(col("count")))).withColumns(
        {
            "epoch": _int_div(sample_idx, col("n_blocks")),
            "turn": sample_idx % col("n_blocks"),
        }
    )
    idx_in_epoch = col("turn")
    n_full_blocks = _int_div(size, block_words)
    shuffled_block = permute_index(
        idx_in_epoch, n_full_blocks, ["source_nr", "epoch"], seed
    )
    slot = permute_index(
        col("first_slot") + col("nr"), col("shard_slots"), ["shard"], seed
    )
    remaining_quota = col("quota") - col("epoch") * size - idx_in_epoch * block_words
    return samples.select(
        "shard",
        slot.alias("slot"),
        "source_nr",
        "epoch",
        when(idx_in_epoch < n_full_blocks, shuffled_block)
        .otherwise(idx_in_epoch)
        .alias("block"),
        least(remaining_quota, lit(block_words)).alias("used"),
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    shard_blocks: int = 16_384,
    seed: int = 0,
) -> Mix:
    """Mix documents (``doc_id, text, source``) so that sources contribute words by weight.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_nr``, the source's
    zero-based index in code point order. Null is treated as a separate source and sorts last. Null
    and negative weights count as 0. The mix contains ``budget_share`` times the total word count,
    unless limited by the caps: no source contributes more than ``max_epochs`` times its size, and
    any shortfall is redistributed by weight. Each source meets its target to the nearest word.

    Null and empty texts have size 0 and are never sampled. Long texts span multiple blocks. Rows
    with a null id are dropped, duplicate ids count once, and empty input gives an empty mix. The
    result depends on the seed, but not on partitioning.
    """
    doc_stats = struct(F.size(words("text")).cast("long").alias("size"), "source")
    valid_docs = docs.filter(isnotnull("doc_id")).select(
        "doc_id", doc_stats.alias("row")
    )
    deduplicated = valid_docs.groupBy("doc_id").agg(F.max("row").alias("row"))
    sizes = checkpoint(deduplicated.select("doc_id", "row.*"))
    sources = checkpoint(
        _compute_source_targets(sizes, weight, budget_share, max_epochs)
    )

    source_lookup = broadcast_if_small(
        sources.select(col("source").alias("name"), "source_nr")
    )
    sizes = sizes.join(source_lookup, col("source").eqNullSafe(col("name"))).drop(
        "source", "name"
    )
    quotas = _compute_quotas(sources, block_words)
    slots = _assign_blocks_to_slots(
        _sample_slot_counts(quotas, shard_blocks, seed), quotas, block_words, seed
    )
    # Force a sort-merge join: Spark estimates slots from the pre-explode rows and would broadcast it.
    pieces = (
        slots.hint("merge")
        .join(_pack_blocks(sizes, block_words, seed), ["source_nr", "block"])
        .filter(col("offset") < col("used"))
        .withColumn("n_words", least("n_words", col("used") - col("offset")))
        .select(
            "shard",
            "slot",
            "offset",
            "source_nr",
            "epoch",
            "doc_id",
            "first_word",
            "n_words",
        )
    )
    return Mix(sources, sizes, pieces)


def count_sampled_words(mix: Mix) -> DataFrame:
    """Return each document's ``size``, ``source_size``, ``target`` and words sampled (``taken``)."""
    sampled_counts = mix.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    targets = broadcast_if_small(
        mix.sources.select("source_nr", "source_size", "target")
    )
    return (
        mix.sizes.join(targets, "source_nr")
        .join(sampled_counts, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )
    )


def _join_pieces(docs: DataFrame, mix: Mix, output_col: str) -> DataFrame:
    """Return one row per document and epoch, with a struct of its ``size`` and sorted ``pieces``."""
    piece = struct("first_word", "n_words", "shard", "slot", "offset")
    per_epoch = mix.pieces.groupBy("doc_id", "epoch").agg(
        collect_list(piece).alias("pieces")
    )
    doc_pieces = per_epoch.join(mix.sizes, "doc_id").select(
        "doc_id", struct("size", sort_array("pieces").alias("pieces")).alias(output_col)
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    deduplicated = (
        docs.withColumn(output_col, row_num)
        .filter(col(output_col) == 1)
        .drop(output_col)
    )
    return deduplicated.join(doc_pieces, "doc_id").select(
        *columns_except(docs), output_col
    )


def _slice_words(piece: Column, tokens: Column) -> Column:
    return F.slice(
        tokens, (piece.first_word + 1).cast("int"), piece.n_words.cast("int")
    )


def build_mixed_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the mix as rows of ``docs``, with one row per epoch in which a document is sampled.

    In a source's final partial epoch, ``text`` is reduced to the words in the sampled blocks.
    """
    temp_col = unique_column_name(docs, "_taken")
    pieces = col(temp_col).pieces

    def build_excerpt(tokens: Column) -> Column:
        return array_join(
            flatten(transform(pieces, lambda p: _slice_words(p, tokens))), ""
        )

    is_fully_sampled = array_sum(pieces.n_words) == col(temp_col)["size"]
    text = when(is_fully_sampled, col("text")).otherwise(
        bind_once(words_with_whitespace("text"), build_excerpt)
    )
    return _join_pieces(docs, mix, temp_col).withColumn("text", text).drop(temp_col)


def build_mixed_blocks(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the mix as training blocks with columns ``shard``, ``slot`` and ``words``."""

    def resolve_pieces(tokens: Column) -> Column:
        def resolve_piece(piece: Column) -> Column:
            position_cols = (
                piece[field].alias(field) for field in ("shard", "slot", "offset")
            )
            return struct(*position_cols, _slice_words(piece, tokens).alias("words"))

        return transform("taken.pieces", resolve_piece)

    sampled_docs = _join_pieces(docs.select("doc_id", "text"), mix, "taken")
    sorted_pieces = sort_array(collect_list(struct("offset", "words")))
    pieces = sampled_docs.select(inline(bind_once(words("text"), resolve_pieces)))
    return pieces.groupBy("shard", "slot").agg(
        flatten(sorted_pieces.words).alias("words")
    )
