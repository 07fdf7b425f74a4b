"""Single-pass, bounded-memory approximate aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.config import DEFAULT_CLEANING
from costline.functions.columns import explode_structs, named_struct
from costline.functions.dates import month_label
from costline.operators.cleaning import usable_reports
from costline.schemas import ACTUAL_SPEND, PLANNED_SPEND

ALL_TIME = "all"

# Limits the relative rank error of quantiles to 0.1%.
_QUANTILE_ACCURACY = 1_000

# 2^15 registers give distinct counts a standard error of about 0.6%.
_HLL_PRECISION_BITS = 15

# Every task sends a period's sketch to the same reducer, so coalesce very large inputs to at
# most this many tasks, each reading several files.
_MAX_SKETCHING_TASKS = 10_000


def estimate_project_medians(
    raw: DataFrame, columns: Sequence[str] = DEFAULT_CLEANING.filled_columns
) -> DataFrame:
    """Estimate each column's median per project, with exact non-null and null counts."""
    estimates = [
        named_struct(
            column_name=F.lit(name),
            value_count=F.count(name),
            missing_count=F.count("*") - F.count(name),
            approx_median=F.percentile_approx(name, 0.5, _QUANTILE_ACCURACY),
        )
        for name in columns
    ]
    project_estimates = (
        usable_reports(raw)
        .groupBy("project_id")
        .agg(F.array(*estimates).alias("estimates"))
    )
    return project_estimates.select("project_id", F.inline("estimates"))


def estimate_spend_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the reports' actual-to-planned spend ratio, per month and overall."""
    ratios = (
        usable_reports(raw)
        .where(F.col(ACTUAL_SPEND).isNotNull() & (F.col(PLANNED_SPEND) > 0))
        .select(
            month_label("date").alias("month"),
            (F.col(ACTUAL_SPEND) / F.col(PLANNED_SPEND)).alias("ratio"),
        )
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    period_estimates = (
        ratios.coalesce(_MAX_SKETCHING_TASKS)
        .rollup("month")
        .agg(
            F.count("*").alias("ratio_count"),
            F.percentile_approx("ratio", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    percentile_structs = [
        named_struct(
            percentile=F.lit(percentile).cast("long"),
            ratio_count="ratio_count",
            approx_ratio=F.col("estimates")[index],
        )
        for index, percentile in enumerate(percentiles)
    ]
    period = F.coalesce("month", F.lit(ALL_TIME))
    return period_estimates.select(
        period.alias("period"), explode_structs(*percentile_structs)
    )


def build_monthly_sketches(raw: DataFrame) -> DataFrame:
    """Build monthly report counts and HyperLogLog sketches of distinct projects and project-days.

    The rows can be stored and later merged with those of other months, or with later
    batches for the same month, without rereading the reports.
    """
    project_day_hash = F.xxhash64("project_id", "date")
    return (
        usable_reports(raw)
        .coalesce(_MAX_SKETCHING_TASKS)
        .groupBy(month_label("date").alias("month"))
        .agg(
            F.count("*").alias("reports"),
            F.hll_sketch_agg("project_id", _HLL_PRECISION_BITS).alias("projects"),
            F.hll_sketch_agg(project_day_hash, _HLL_PRECISION_BITS).alias(
                "project_days"
            ),
        )
    )


def estimate_active_projects(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct projects and project-days per month, year and overall from monthly sketches."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit(ALL_TIME))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("reports").alias("reports"),
            F.hll_sketch_estimate(F.hll_union_agg("projects")).alias("approx_projects"),
            F.hll_sketch_estimate(F.hll_union_agg("project_days")).alias(
                "approx_project_days"
            ),
        )
    )
