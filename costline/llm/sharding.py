"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only the DataFrame API."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.llm.corpus import select_texts
from costline.session import get_shuffle_partitions
from costline.workspace import spool

# The paper's generator is key * 2862933555777941757 + 1 modulo 2**64. ANSI arithmetic does not wrap
# on overflow, so compute it on 32-bit halves; a negative low half keeps every product within 63 bits.
_MULTIPLIER = 2862933555777941757
_MULTIPLIER_HIGH = (_MULTIPLIER >> 32) + 1
_MULTIPLIER_LOW = _MULTIPLIER - (_MULTIPLIER_HIGH << 32)
_LOW_32_BITS_MASK = 2**32 - 1

# A key jumps about ln(num_shards) times. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128
_BLOCKS_PER_PARTITION = 4


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a zero-based shard. Adding a shard moves keys only to the new shard."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            high.bitwiseAND(_LOW_32_BITS_MASK).alias("high"),
            low.bitwiseAND(_LOW_32_BITS_MASK).alias("low"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        low = state.low * _MULTIPLIER_LOW + 1
        cross_terms = (state.high * _MULTIPLIER_LOW).bitwiseAND(
            _LOW_32_BITS_MASK
        ) + state.low * _MULTIPLIER_HIGH
        high = (cross_terms + F.shiftright(low, 32)).bitwiseAND(_LOW_32_BITS_MASK)
        target = (state.target + 1) * (float(2**31) / (F.shiftright(high, 1) + 1))
        return F.when(
            state.target < num_shards, make_state(high, low, state.target, target)
        ).otherwise(state)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS))),
        make_state(F.shiftright(key, 32), key, F.lit(0), F.lit(0)),
        jump,
        lambda state: state.shard.cast("int"),
    )


def shard_of(doc_id: Column, num_shards: int) -> Column:
    """Return a document's shard based only on its id. All null ids map to the same shard."""
    return jump_hash(F.xxhash64(doc_id.cast("long")), num_shards)


def assign_shards(
    documents: DataFrame, num_shards: int, *extra_columns: Column
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in pseudo-random order.

    The result also includes ``doc_id`` and ``extra_columns``, which may reference ``text``; the
    text itself is not shuffled. Rows with duplicate ids get distinct slots. Each shard is split
    into blocks that are numbered in parallel, and only the block offsets are broadcast. Blocks
    are chosen by hashing both id and text, which avoids skew from null or frequently repeated ids.
    """
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    blocks_per_shard = math.ceil(_BLOCKS_PER_PARTITION * num_partitions / num_shards)
    sort_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text_hash", F.lit("slot")), 32
    )
    sharded_df = spool(
        select_texts(documents).select(
            "doc_id",
            *extra_columns,
            shard_of(F.col("doc_id"), num_shards).alias("shard"),
            F.shiftright(sort_hash * blocks_per_shard, 32).alias("block"),
            F.struct(sort_hash.alias("rank"), "doc_id", "text_hash").alias("order"),
        )
    )
    shard_window = Window.partitionBy("shard").orderBy("block")
    block_offsets = (
        sharded_df.groupBy("shard", "block")
        .count()
        .select(
            F.struct("shard", "block").alias("place"),
            (F.sum("count").over(shard_window) - F.col("count")).alias("first_slot"),
        )
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy("shard", "block").orderBy("order")) - 1
    )
    return (
        sharded_df.withColumn("slot", index_in_block)
        .join(F.broadcast(block_offsets), F.struct("shard", "block") == F.col("place"))
        .withColumn("slot", F.col("first_slot") + F.col("slot"))
        .drop("block", "order", "place", "first_slot")
    )


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to a new Parquet directory, partitioned into ``shard=N`` subdirectories.

    An existing ``shard`` column is overwritten. Large shards are written by multiple tasks.
    """
    sharded_df = documents.withColumn("shard", shard_of(F.col("doc_id"), num_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
