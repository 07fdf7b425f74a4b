"""Running aggregates, using a window for groups that fit in one task and blocks for larger ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from costline.functions.columns import ColumnLike, alias_columns
from costline.skew.oversized import (
    OversizedGroups,
    repartition_by_size,
    broadcast_join_null_safe,
)
from costline.workspace import materialize

BLOCK_COLUMN = "_block"

_SAMPLED_ROWS_PER_BLOCK = 8


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over two row ranges can be merged into the result for both."""

    value: ColumnLike
    aggregate: Callable[[ColumnLike], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: ColumnLike) -> MergeableAggregate:
        """Create a sum aggregate that ignores nulls."""
        return cls(
            value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
        )

    @classmethod
    def min(cls, value: ColumnLike) -> MergeableAggregate:
        """Create a minimum aggregate."""
        return cls(value, F.min, F.least)

    @classmethod
    def max(cls, value: ColumnLike) -> MergeableAggregate:
        """Create a maximum aggregate."""
        return cls(value, F.max, F.greatest)

    @property
    def result(self) -> Column:
        """The aggregate expression, without a window."""
        return self.aggregate(self.value)


def group_window(
    keys: Sequence[str], order: Sequence[str], frame_end: int
) -> WindowSpec:
    """Build a window whose frame spans from a group's first row to ``frame_end``.

    The ordering is applied even to whole-group frames, so that all frames share one sort
    and floating-point aggregates are deterministic.
    """
    window = Window.partitionBy(*keys)
    if order:
        window = window.orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class WindowAggregates:
    """Running (``so_far``, including the current row) and group-level (``overall``) aggregates."""

    keys: Sequence[str]
    order: Sequence[str]
    so_far: Mapping[str, MergeableAggregate]
    overall: Mapping[str, MergeableAggregate]

    def by_window(self, df: DataFrame) -> DataFrame:
        """Add the aggregates using window functions, processing each group in a single task."""
        running_columns = self._over(self.so_far, self.keys, Window.currentRow)
        overall_columns = self._over(self.overall, self.keys, Window.unboundedFollowing)
        return df.withColumns(running_columns | overall_columns)

    def by_blocks(self, df: DataFrame, groups: OversizedGroups) -> DataFrame:
        """Aggregate each block independently, then merge in the results of the preceding blocks."""
        block_keys = (*self.keys, BLOCK_COLUMN)
        df = with_block_ids(df, (*self.keys, *self.order), groups)
        cross_block_df = materialize(self._across_blocks(df))
        partitioned_df = repartition_by_size(df, block_keys, groups.size)
        within_block_df = partitioned_df.withColumns(
            self._over(self.so_far, block_keys, Window.currentRow)
        )
        merged_columns = {
            name: agg.combine(F.col("_earlier")[name], F.col(name))
            for name, agg in self.so_far.items()
        }
        joined_df = broadcast_join_null_safe(
            within_block_df.drop(*self.overall), cross_block_df, block_keys, "left"
        )
        return joined_df.withColumns(merged_columns).drop(BLOCK_COLUMN, "_earlier")

    def _across_blocks(self, df: DataFrame) -> DataFrame:
        """Return one row per block, with aggregates over its group's preceding blocks and whole group."""
        aggregates = {**self.so_far, **self.overall}

        def aggregate_over_blocks(
            names: Mapping[str, MergeableAggregate], frame_end: int
        ) -> list[Column]:
            window = group_window(self.keys, (BLOCK_COLUMN,), frame_end)
            return alias_columns(
                {name: aggregates[name].aggregate(name).over(window) for name in names}
            )

        return (
            df.groupBy(*self.keys, BLOCK_COLUMN)
            .agg(*alias_columns({name: agg.result for name, agg in aggregates.items()}))
            .select(
                *self.keys,
                BLOCK_COLUMN,
                F.struct(*aggregate_over_blocks(self.so_far, -1)).alias("_earlier"),
                *aggregate_over_blocks(self.overall, Window.unboundedFollowing),
            )
        )

    def _over(
        self,
        aggregates: Mapping[str, MergeableAggregate],
        partition_keys: Sequence[str],
        frame_end: int,
    ) -> dict[str, Column]:
        window = group_window(partition_keys, self.order, frame_end)
        return {name: agg.result.over(window) for name, agg in aggregates.items()}


def with_block_ids(
    df: DataFrame, sort_columns: Sequence[str], groups: OversizedGroups
) -> DataFrame:
    """Assign rows to blocks of similar size, with block IDs non-decreasing in sort order.

    ``repartitionByRange`` resamples its bounds on every evaluation, so its partition
    IDs are only stable after materializing all the rows. Here only the bounds are
    materialized, and a row's block ID is a pure function of its values.
    """
    num_blocks = 2**groups.block_bits
    sort_key = F.struct(*sort_columns)
    stride = F.ceil(F.size("sample") / num_blocks)
    bounds = materialize(
        groups.rows.select(*sort_columns)
        .sample(min(1.0, num_blocks * _SAMPLED_ROWS_PER_BLOCK / groups.size), seed=1)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("sample"))
        .select(
            F.filter("sample", lambda _, index: (index + 1) % stride == 0).alias(
                "bounds"
            )
        )
    ).scalar()

    # Binary search for the number of bounds at or below the row's sort key, one bit at a time.
    assigned_df = df.withColumns({"_position": sort_key, BLOCK_COLUMN: F.lit(0)})
    for bit in reversed(range(groups.block_bits)):
        candidate_id = F.col(BLOCK_COLUMN) + 2**bit
        meets_bound = F.get(bounds, candidate_id - 1) <= F.col("_position")
        assigned_df = assigned_df.withColumn(
            BLOCK_COLUMN,
            F.when(meets_bound, candidate_id).otherwise(F.col(BLOCK_COLUMN)),
        )
    return assigned_df.drop("_position")
