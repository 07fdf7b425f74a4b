"""Daily spend trends per project.

All window functions operate on daily aggregates rather than individual reports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.dates import days_spanned
from costline.functions.numeric import as_amount, zero_if_null, ratio
from costline.operators.fact import (
    aggregate_daily_spend,
    get_end_of_day_state,
    project_days,
)
from costline.schemas import ACTUAL_SPEND, ATTRIBUTE_COLUMNS, PLANNED_SPEND

# Splits whose squared errors differ by at most this value are treated as tied.
_SPLIT_TOLERANCE = 1e-9


def rolling_burn_rate(master: DataFrame) -> DataFrame:
    """Compute burn rates over the trailing 7 and 30 calendar days.

    These expose recent changes that a long history would dilute in the cumulative rate.
    """
    day_window = Window.partitionBy("project_id").orderBy("_day")

    def rolling_total(aggregate: Column, days: int) -> Column:
        # Subtracting two running totals costs the same for any window size, whereas a
        # sliding frame is re-aggregated for every row.
        running_total = aggregate.over(
            day_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        prior_total = aggregate.over(
            day_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return running_total - zero_if_null(prior_total)

    def build_burn_columns(days: int) -> list[Column]:
        actual, planned = (
            as_amount(f"_{name}_{days}") for name in ("actual", "planned")
        )
        return [
            actual.alias(f"actual_{days}d_usd"),
            planned.alias(f"planned_{days}d_usd"),
            ratio(actual, planned).alias(f"burn_rate_{days}d"),
        ]

    rolling_sums = {
        f"_{name}_{days}": rolling_total(F.sum(name), days)
        for name in ("actual", "planned")
        for days in (7, 30)
    }
    return (
        aggregate_daily_spend(master)
        .withColumn("_day", F.unix_date("date"))
        .withColumns(
            {**rolling_sums, "reported_days_30d": rolling_total(F.count("*"), 30)}
        )
        .select(
            "project_id",
            "date",
            *build_burn_columns(7),
            *build_burn_columns(30),
            "reported_days_30d",
        )
    )


def _compute_daily_spend_ratios(master: DataFrame) -> DataFrame:
    """Compute the actual-to-planned spend ratio per project and reported day.

    The ratio is null if none of the day's reports has positive planned spend.
    """
    has_plan = F.col(PLANNED_SPEND) > 0
    sums = [
        F.sum(F.when(has_plan, F.col(amount)))
        for amount in (ACTUAL_SPEND, PLANNED_SPEND)
    ]
    return master.groupBy("project_id", "date").agg(ratio(*sums).alias("ratio"))


def spend_trend(master: DataFrame) -> DataFrame:
    """Fit a linear regression of the actual-to-planned ratio on day number for each project.

    A positive slope indicates rising costs before they trigger an alert.
    """
    first_day = F.min("date").over(Window.partitionBy("project_id"))
    daily_df = _compute_daily_spend_ratios(master).withColumn(
        "day", days_spanned(first_day, "date")
    )
    slope = F.regr_slope("ratio", "day")
    intercept = F.regr_intercept("ratio", "day")
    trends_df = daily_df.groupBy("project_id").agg(
        F.count("ratio").alias("fitted_days"),
        F.avg("ratio").alias("mean_ratio"),
        slope.alias("slope_per_day"),
        intercept.alias("intercept"),
        (intercept + slope * F.max("day")).alias("end_ratio"),
    )
    return trends_df.where(F.col("fitted_days") > 0)


def change_points(master: DataFrame, min_segment_days: int = 7) -> DataFrame:
    """Find the best single change point in the mean of each project's actual-to-planned ratio.

    Minimizing the squared error is equivalent to maximizing the between-segment sum of
    squares, which running sums provide for every candidate day in one pass.
    """
    preceding_window = project_days().rowsBetween(Window.unboundedPreceding, -1)
    full_window = project_days().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_count = F.count("*")
    ratio_sum = F.sum("ratio")
    days_before = F.col("days_before")
    days_after = F.col("days_after")
    splits_df = (
        _compute_daily_spend_ratios(master)
        .where(F.col("ratio").isNotNull())
        .select(
            "project_id",
            F.col("date").alias("change_date"),
            day_count.over(preceding_window).alias("days_before"),
            (day_count.over(full_window) - day_count.over(preceding_window)).alias(
                "days_after"
            ),
            ratio_sum.over(preceding_window).alias("_sum_before"),
            (ratio_sum.over(full_window) - ratio_sum.over(preceding_window)).alias(
                "_sum_after"
            ),
        )
        .where(F.least(days_before, days_after) >= min_segment_days)
        .withColumn("ratio_before", ratio("_sum_before", days_before))
        .withColumn("ratio_after", ratio("_sum_after", days_after))
    )
    mean_shift = F.col("ratio_after") - F.col("ratio_before")
    explained_ss = (
        mean_shift * mean_shift * days_before * days_after / (days_before + days_after)
    )
    gap_to_best = (
        F.max(explained_ss).over(Window.partitionBy("project_id")) - explained_ss
    )
    split_struct = F.struct(
        "change_date", days_before, days_after, "ratio_before", "ratio_after"
    )
    return (
        splits_df.withColumn("_shortfall", gap_to_best)
        .where(F.col("_shortfall") <= _SPLIT_TOLERANCE)
        .groupBy("project_id")
        .agg(F.min(split_struct).alias("earliest"))
        .select("project_id", "earliest.*")
    )


def attribute_history(master: DataFrame) -> DataFrame:
    """Build an SCD Type 2 project dimension with one row per period of unchanged attributes.

    Attributes missing from a day's last report are forward-filled, so a null does not
    create a new version. ``valid_to`` is exclusive.
    """
    date_window = project_days()
    filled_df = get_end_of_day_state(master, *ATTRIBUTE_COLUMNS).withColumns(
        {
            name: F.last(name, ignorenulls=True).over(date_window)
            for name in ATTRIBUTE_COLUMNS
        }
    )
    attributes = F.struct(*ATTRIBUTE_COLUMNS)
    flagged_df = filled_df.withColumn(
        "_same", attributes.eqNullSafe(F.lag(attributes).over(date_window))
    )
    valid_to = F.lead("date").over(date_window)
    return flagged_df.where(~F.col("_same")).select(
        "project_id",
        F.row_number().over(date_window).cast("long").alias("version"),
        *ATTRIBUTE_COLUMNS,
        F.col("date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
