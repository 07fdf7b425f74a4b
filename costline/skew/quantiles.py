"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in the memory of a single
task. This module instead counts the occurrences of each value and derives ranks
from the cumulative counts.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions.columns import alias_columns, explode_structs, named_struct
from costline.functions.numeric import clamp
from costline.skew.oversized import broadcast_join_null_safe
from costline.skew.panel import Panel
from costline.skew.running import MergeableAggregate
from costline.workspace import materialize

# The sketch's relative rank error is at most 0.0005, so these quantiles always bracket the median.
_SKETCH_ACCURACY = 2_000
_MEDIAN_BRACKET_QUANTILES = [0.498, 0.502]

# Each task merges the sketches of about this many rows, rather than those of an entire group.
_ROWS_PER_MERGED_SKETCH = 100_000_000


def rank_values(
    rows: DataFrame, keys: Sequence[str], value: str, **measures: Column
) -> Panel:
    """Aggregate to one row per group and distinct value, with the value's rank in its group.

    ``frequency`` counts the rows with that value, ``values_below`` those with a smaller
    value and ``value_count`` those with any non-null value. The row for null has a
    frequency of zero. ``measures`` are additional aggregates per group and value.
    """
    counts_df = rows.groupBy(*keys, value).agg(
        F.count(value).alias("frequency"), *alias_columns(measures)
    )
    frequency_sum = MergeableAggregate.sum("frequency")
    return (
        Panel.of(materialize(counts_df), keys, order=(value,))
        .accumulate(
            so_far={"values_below": frequency_sum},
            overall={"value_count": frequency_sum},
        )
        .with_columns({"values_below": F.col("values_below") - F.col("frequency")})
    )


def quantile(value: str, fraction: float) -> Column:
    """Aggregate :func:`rank_values` output to a linearly interpolated quantile, null if empty."""
    position = (F.col("value_count") - 1) * fraction

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("values_below") <= rank, F.col(value).cast("double")))

    lower = value_at_rank(F.floor(position))
    upper = value_at_rank(F.ceil(position))
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def with_medians(panel: Panel, values: Mapping[str, Column]) -> Panel:
    """Add the exact group median of each value to every row, ignoring nulls."""
    return panel.with_aggregates(
        {name: F.percentile(value, 0.5) for name, value in values.items()},
        for_oversized=lambda rows: _compute_oversized_medians(rows, panel, values),
    )


def _estimate_median_bounds(
    measures_df: DataFrame, panel: Panel, columns: Collection[str]
) -> DataFrame:
    """Return a narrow ``_range`` per group and column that is guaranteed to contain the median.

    The input is split into buckets. A group's median lies between the minimum and the
    maximum of its per-bucket medians, regardless of how rows are assigned to buckets.
    """
    num_buckets = math.ceil(panel.oversized_groups.size / _ROWS_PER_MERGED_SKETCH)
    sketches = {
        c: F.percentile_approx(c, _MEDIAN_BRACKET_QUANTILES, _SKETCH_ACCURACY)
        for c in columns
    }
    bounds = {
        c: named_struct(low=F.min(F.col(c)[0]), high=F.max(F.col(c)[1]))
        for c in columns
    }
    return (
        measures_df.withColumn("_portion", F.spark_partition_id() % num_buckets)
        .groupBy(*panel.keys, "_portion")
        .agg(*alias_columns(sketches))
        .groupBy(*panel.keys)
        .agg(named_struct(**bounds).alias("_range"))
    )


def _compute_oversized_medians(
    rows: DataFrame, panel: Panel, values: Mapping[str, Column]
) -> DataFrame:
    """Return one row of exact medians for each oversized group.

    Clamping values to a range around the median does not change the median, and
    leaves only a small fraction of the distinct values to shuffle and rank.
    """
    keys = panel.keys
    measures_df = rows.select(*keys, *alias_columns(values))

    def build_clamped_struct(name: str) -> Column:
        bounds = F.col("_range")[name]
        return named_struct(
            _measure=F.lit(name), _value=clamp(name, bounds["low"], bounds["high"])
        )

    bounded_df = broadcast_join_null_safe(
        measures_df, _estimate_median_bounds(measures_df, panel, values), keys, "left"
    )
    unpivoted_df = bounded_df.select(
        *keys, explode_structs(*map(build_clamped_struct, values))
    )
    measure_keys = (*keys, "_measure")
    ranked_df = rank_values(unpivoted_df, measure_keys, "_value").rows
    medians_df = ranked_df.groupBy(*measure_keys).agg(
        quantile("_value", 0.5).alias("_median")
    )
    pivot_columns = {
        c: F.max(F.when(F.col("_measure") == c, F.col("_median"))) for c in values
    }
    return medians_df.groupBy(*keys).agg(*alias_columns(pivot_columns))
