"""Skew detection: find the groups that are too large for a single task.

Sampling only determines *where* a row is processed. Every row is processed, and the
results are the same on either execution path.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.session import get_shuffle_partitions

GROUP_LIMIT_SETTING = "spark.costline.maxGroupRows"
TASK_ROWS_SETTING = "spark.costline.rowsPerTask"

# Unless GROUP_LIMIT_SETTING is set, a group is split once it exceeds the average row count of
# a shuffle partition, clamped to this range. Below the minimum, splitting is never worth it. The
# maximum bounds the number of rows that a window or an in-memory median has to hold.
_GROUP_LIMIT_RANGE = (100_000, 1_000_000)

# Expected number of sampled rows for a group at the minimum limit. A group of twice the limit
# is missed with a probability below 1e-20.
_SAMPLE_HITS_AT_LIMIT = 200

# These two caps bound the size of every broadcast. If more groups than this exceed the limit,
# only the largest are split; each of the others holds less than 1/100,000 of the rows.
_MAX_OVERSIZED_GROUPS = 100_000
_MAX_BLOCK_BITS = 16

# Blocks are smaller than the minimum limit by this factor, so they distribute evenly across tasks.
_BLOCKS_PER_LIMIT = 8

# Oversized rows are read once per statistic. Below this fraction of the input, copying them
# out is cheaper than rescanning the full input each time.
_ISOLATION_SHARE_THRESHOLD = 0.2

# Spark sizes tasks by compressed bytes, but sorting and aggregating narrow rows takes 20x that.
# Tasks are therefore sized by row count, capped at a task count that the driver can handle.
_DEFAULT_ROWS_PER_TASK = 250_000
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class OversizedGroups:
    """The skewed groups to split: a predicate on the key columns and the input rows that match it.

    ``size`` is the estimated count of those rows, which are split into ``2**block_bits`` blocks.
    ``worth_copying`` is true if they are a small fraction of the input.
    """

    condition: Column
    rows: DataFrame
    size: int
    block_bits: int
    worth_copying: bool


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], repeats: Column | int = 1
) -> OversizedGroups | None:
    """Return the groups that exceed the size limit, or None if there are none."""
    return estimate_group_sizes(df, keys, repeats)[1]


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], repeats: Column | int = 1
) -> tuple[int, OversizedGroups | None]:
    """Return the estimated total row count of groups within the limit, and the oversized groups.

    Costs one scan of the key columns and a small shuffle. A small table is reported as zero rows.
    Groups are identified by key hash; a collision only causes a group to be split unnecessarily.
    ``repeats`` is the expected fan-out of a group's rows and may be an aggregate expression.
    """
    spark = df.sparkSession
    configured_limit = spark.conf.get(GROUP_LIMIT_SETTING, None)
    min_limit, max_limit = (
        (int(configured_limit), int(configured_limit))
        if configured_limit
        else _GROUP_LIMIT_RANGE
    )
    sample_fraction = min(1.0, _SAMPLE_HITS_AT_LIMIT / min_limit)
    key_hash = F.xxhash64(*keys)
    group_sizes = dict(
        df.sample(sample_fraction, seed=1)
        .rollup(key_hash.alias("group"))
        .agg((F.count("*") * repeats / sample_fraction).alias("size"))
        .where(F.col("size") > min_limit)
        .orderBy(F.desc("size"), F.asc_nulls_first("group"))
        .take(1 + _MAX_OVERSIZED_GROUPS)
    )
    total_rows = group_sizes.pop(None, 0)
    limit = min(max(total_rows / get_shuffle_partitions(spark), min_limit), max_limit)
    oversized_sizes = {
        group: size for group, size in group_sizes.items() if size > limit
    }
    if not oversized_sizes:
        return round(total_rows), None
    is_oversized = key_hash.isin(*oversized_sizes)
    oversized_count = round(sum(oversized_sizes.values()))
    block_bits = min(
        (_BLOCKS_PER_LIMIT * oversized_count // min_limit).bit_length(), _MAX_BLOCK_BITS
    )
    worth_copying = oversized_count < total_rows * _ISOLATION_SHARE_THRESHOLD
    groups = OversizedGroups(
        is_oversized, df.where(is_oversized), oversized_count, block_bits, worth_copying
    )
    return round(total_rows) - oversized_count, groups


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` rows: one, or a capped multiple of the core count."""
    num_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )
    if num_tasks <= 1:
        return 1
    num_cores = spark.sparkContext.defaultParallelism
    return min(math.ceil(num_tasks / num_cores) * num_cores, _MAX_TASKS)


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, scaling the number of partitions with the estimated ``row_count``."""
    num_tasks = compute_task_count(df.sparkSession, row_count)
    return df if num_tasks == 1 else df.repartition(num_tasks, *keys)


def broadcast_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join a table with at most one row per oversized group or block. Null keys match."""
    aliases = {key: f"_bounded_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined_df = df.join(
        F.broadcast(lookup_df.withColumnsRenamed(aliases)), join_condition, how
    )
    return joined_df.drop(*aliases.values())
