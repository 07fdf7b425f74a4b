"""Iterative outlier removal (sigma clipping), repeated until convergence.

A single pass is vulnerable to masking: one amount entered a hundred times too large
inflates the standard deviation so much that amounts ten times too large go undetected.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.config import DEFAULT_CLEANING
from costline.operators.cleaning import build_report_panel
from costline.schemas import ACTUAL_SPEND, DOUBLE, LONG, layout
from costline.skew.oversized import broadcast_join_null_safe
from costline.workspace import materialize

_LIMITS_SCHEMA = layout(
    rounds=LONG,
    kept_count=LONG,
    removed_count=LONG,
    kept_mean=DOUBLE,
    kept_stddev=DOUBLE,
    kept_min=DOUBLE,
    kept_max=DOUBLE,
)


def compute_converged_limits(
    raw: DataFrame,
    column: str = ACTUAL_SPEND,
    deviations: float = DEFAULT_CLEANING.outlier_deviations,
) -> DataFrame:
    """Remove outliers until none remain and return per-project statistics of the inliers.

    ``rounds`` counts the iterations that removed a value; there is no iteration limit.
    """
    if deviations < 1:
        raise ValueError("less than one deviation could remove every value")
    values = (
        build_report_panel(raw)
        .where(F.col(column).isNotNull())
        .select("project_id", F.col(column).alias("value"))
    )
    return values.by_size(
        ordinary=lambda df: _converge_small_groups(df, deviations),
        oversized=lambda df: _converge_oversized_groups(df, deviations),
    ).rows


def _converge_small_groups(values: DataFrame, deviations: float) -> DataFrame:
    """Compute limits for projects that fit in a task, with one shuffle for all iterations."""
    column_names = _LIMITS_SCHEMA.names

    @F.pandas_udf(_LIMITS_SCHEMA)
    def compute_limits(projects: pd.Series) -> pd.DataFrame:
        limits = []
        for project_values in projects:
            inliers, iterations = np.sort(project_values), 0
            while True:
                # Shift by one of the values so a constant series has exactly zero variance.
                origin = inliers[len(inliers) // 2]
                offsets = inliers - origin
                mean_offset = offsets.mean()
                stddev = offsets.std(ddof=1) if len(inliers) > 1 else np.nan
                is_outlier = np.abs(offsets - mean_offset) > deviations * stddev
                if not is_outlier.any():
                    break
                inliers = inliers[~is_outlier]
                iterations = iterations + 1
            removed_count = len(project_values) - len(inliers)
            limits.append(
                (
                    iterations,
                    len(inliers),
                    removed_count,
                    origin + mean_offset,
                    stddev,
                    inliers[0],
                    inliers[-1],
                )
            )
        return pd.DataFrame(limits, columns=column_names)

    grouped = values.groupBy("project_id").agg(F.collect_list("value").alias("values"))
    return grouped.withColumn("limits", compute_limits("values")).select(
        "project_id", "limits.*"
    )


def _converge_oversized_groups(values: DataFrame, deviations: float) -> DataFrame:
    """Compute limits for the few oversized projects, aggregating value counts once per iteration.

    The inliers always form a contiguous range, so the only state is one row per project.
    """
    value_counts = materialize(
        values.groupBy("project_id", "value").agg(F.count("*").alias("weight"))
    )
    value, weight = F.col("value"), F.col("weight")
    initial_limits = value_counts.groupBy("project_id").agg(
        F.lit(-1).cast("long").alias("rounds"),
        F.sum(weight).alias("kept_count"),
        F.lit(0).cast("long").alias("removed_count"),
        (F.sum(value * weight) / F.sum(weight)).alias("kept_mean"),
        F.lit(float("inf")).alias("kept_stddev"),
        F.min(value).alias("kept_min"),
        F.max(value).alias("kept_max"),
    )
    threshold = F.col("kept_stddev") * deviations
    max_deviation = F.greatest(
        F.col("kept_max") - F.col("kept_mean"), F.col("kept_mean") - F.col("kept_min")
    )
    has_outliers = F.coalesce(max_deviation > threshold, F.lit(False))
    is_inlier = value.between(F.col("kept_min"), F.col("kept_max")) & (
        F.abs(value - F.col("kept_mean")) <= threshold
    )

    converged, pending = [], initial_limits
    while not converged or not pending.isEmpty():
        inliers = broadcast_join_null_safe(
            value_counts, pending, ("project_id",), "inner"
        ).where(is_inlier)
        limits = materialize(_compute_next_limits(inliers))
        converged.append(limits.where(~has_outliers))
        pending = limits.where(has_outliers)
    return reduce(DataFrame.unionByName, converged)


def _compute_next_limits(inliers: DataFrame) -> DataFrame:
    """Compute the next limits from the inlier value counts joined to their previous limits."""
    value, weight = F.col("value"), F.col("weight")
    count = F.sum(weight)
    is_constant = F.min(value) == F.max(value)
    offset = value - F.col("kept_mean")
    mean_offset = F.sum(offset * weight) / count
    sum_of_squares = F.when(is_constant, 0.0).otherwise(
        F.sum(offset * offset * weight) - mean_offset * mean_offset * count
    )
    return inliers.groupBy("project_id").agg(
        (F.max("rounds") + 1).alias("rounds"),
        count.alias("kept_count"),
        (F.max(F.col("kept_count") + F.col("removed_count")) - count).alias(
            "removed_count"
        ),
        F.when(is_constant, F.min(value))
        .otherwise(F.max("kept_mean") + mean_offset)
        .alias("kept_mean"),
        F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("kept_stddev"),
        F.min(value).alias("kept_min"),
        F.max(value).alias("kept_max"),
    )
