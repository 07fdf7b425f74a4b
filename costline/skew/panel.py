"""Grouped, ordered rows with skew-tolerant per-group statistics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.columns import ColumnLike, as_column, alias_columns
from costline.skew.oversized import (
    OversizedGroups,
    repartition_by_size,
    broadcast_join_null_safe,
    estimate_group_sizes,
)
from costline.skew.running import WindowAggregates, MergeableAggregate, group_window
from costline.workspace import materialize, spool

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Panel:
    """Rows grouped by ``keys`` and ordered within each group by ``order``.

    Window functions are the cheapest way to add group statistics to each row, since
    they share one shuffle and one sort. However, a window processes an entire group
    in one task. A panel therefore estimates group sizes once and splits the data in two:

    * ``ordinary`` rows belong to groups that fit in one task and use window functions;
    * ``oversized`` rows stay distributed. Their few groups are aggregated and the
      results broadcast back, and running aggregates are carried across blocks.

    Callers define a calculation once and get the same result from both paths.
    ``undealt_rows`` is the estimated ordinary row count, reset once :meth:`dealt` repartitions them.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None = None
    oversized_groups: OversizedGroups | None = None
    undealt_rows: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("project_id",),
        order: Sequence[str] = (),
        repeats: Column | int = 1,
    ) -> Panel:
        """Build a panel from ``df``, which should be cheap to re-read. Triggers one small job.

        If a later step will multiply a group's rows, pass the fan-out factor as ``repeats``.
        """
        ordinary_count, groups = estimate_group_sizes(df, keys, repeats)
        if groups is None:
            return cls(tuple(keys), tuple(order), df, undealt_rows=ordinary_count)
        return cls(
            tuple(keys),
            tuple(order),
            df.where(~groups.condition),
            groups.rows,
            groups,
            ordinary_count,
        )

    @property
    def rows(self) -> DataFrame:
        """The union of the ordinary and oversized rows."""
        if self.oversized is None:
            return self.ordinary
        return self.ordinary.unionByName(self.oversized)

    def by_size(self, ordinary: Transform, oversized: Transform) -> Panel:
        """Apply separate implementations of one calculation to the ordinary and oversized rows."""
        return replace(
            self,
            ordinary=ordinary(self.ordinary),
            oversized=None if self.oversized is None else oversized(self.oversized),
        )

    def transform(self, func: Transform) -> Panel:
        """Apply a row-wise transformation that preserves the keys and adds no rows."""
        return self.by_size(func, func)

    def apply(self, operator: Transform) -> DataFrame:
        """Run an operator that processes each group independently, and return its result.

        Equivalent to ``operator(panel.rows)``, but cheaper: the ordinary rows keep their
        partitioning and sort order, which Spark no longer tracks after a union.
        """
        return self.by_size(operator, operator).rows

    def set_apart(self) -> Panel:
        """Materialize the oversized rows for repeated reads, if that is cheaper than rescanning.

        This is deferred until the first statistic, so only the remaining rows and columns are copied.
        """
        if self.oversized is None or not self.oversized_groups.worth_copying:
            return self
        spooled_df = spool(self.oversized)
        groups = replace(self.oversized_groups, rows=spooled_df, worth_copying=False)
        return replace(self, oversized=spooled_df, oversized_groups=groups)

    def dealt(self) -> Panel:
        """Repartition the ordinary rows by key according to their row count, unless already done.

        The first statistic does this automatically. Call it before a join to share the shuffle.
        """
        ordinary_df = repartition_by_size(self.ordinary, self.keys, self.undealt_rows)
        return replace(self, ordinary=ordinary_df, undealt_rows=0)

    def arranged(self) -> Panel:
        """Shuffle, sort and materialize at this point, so columns added later skip all three steps."""
        partitioned_panel = replace(
            self, ordinary=self.ordinary.repartition(*self.keys)
        ).dealt()
        sorted_df = partitioned_panel.ordinary.sortWithinPartitions(
            *self.keys, *self.order
        )
        return replace(partitioned_panel.set_apart(), ordinary=sorted_df)

    def with_columns(self, columns: Mapping[str, Column]) -> Panel:
        """Add or replace columns."""
        return self.transform(lambda df: df.withColumns(dict(columns)))

    def where(self, condition: Column) -> Panel:
        """Filter rows by the given condition."""
        return self.transform(lambda df: df.where(condition))

    def select(self, *columns: ColumnLike) -> Panel:
        """Select the given columns, which must include the keys."""
        return self.transform(lambda df: df.select(*map(as_column, columns)))

    def drop(self, *columns: str) -> Panel:
        """Drop the given columns."""
        return self.transform(lambda df: df.drop(*columns))

    def join(self, per_group_df: DataFrame, how: str = "left") -> Panel:
        """Left, inner, semi or anti join to a table with at most one row per group."""
        join_keys = list(self.keys)
        oversized_df = None
        if self.oversized is not None:
            per_group_df = materialize(per_group_df)
            lookup_df = per_group_df.where(self.oversized_groups.condition)
            if how not in ("inner", "left_semi") or not lookup_df.isEmpty():
                oversized_df = self.oversized.join(
                    F.broadcast(lookup_df), join_keys, how
                )
        ordinary_df = self.ordinary.join(per_group_df, join_keys, how)
        joined_panel = replace(self, ordinary=ordinary_df, oversized=oversized_df)
        # Restore the column order, since the join moves its keys to the front.
        return joined_panel.select(
            *dict.fromkeys(self.ordinary.columns + joined_panel.ordinary.columns)
        )

    def with_aggregates(
        self, aggregates: Mapping[str, Column], for_oversized: Transform | None = None
    ) -> Panel:
        """Add group-level aggregates to each row.

        An aggregate whose state grows with group size requires ``for_oversized``: an
        alternative implementation that returns one row per group with the same columns.
        """
        if not aggregates:
            return self
        full_window = group_window(self.keys, self.order, Window.unboundedFollowing)

        def add_window_aggregates(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {name: expr.over(full_window) for name, expr in aggregates.items()}
            )

        def aggregate_by_group(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.keys).agg(*alias_columns(aggregates))

        def broadcast_join_aggregates(df: DataFrame) -> DataFrame:
            per_group_df = materialize((for_oversized or aggregate_by_group)(df))
            return broadcast_join_null_safe(
                df.drop(*aggregates), per_group_df, self.keys, "left"
            )

        return (
            self.set_apart()
            .dealt()
            .by_size(add_window_aggregates, broadcast_join_aggregates)
        )

    def accumulate(
        self,
        so_far: Mapping[str, MergeableAggregate],
        overall: Mapping[str, MergeableAggregate] | None = None,
    ) -> Panel:
        """Add running (``so_far``, including the current row) and group-level (``overall``) aggregates."""
        aggregates = WindowAggregates(self.keys, self.order, so_far, overall or {})
        panel = self.set_apart().dealt()
        return panel.by_size(
            aggregates.by_window,
            lambda df: aggregates.by_blocks(df, panel.oversized_groups),
        )
