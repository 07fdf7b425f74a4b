"""Datasets for the dashboard's charts and tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costline.functions import labels
from costline.functions.burn import as_percent
from costline.functions.columns import alias_columns
from costline.functions.numeric import as_amount, exact_sum, overrun_ratio, ratio
from costline.functions.ordered import last_sighting
from costline.operators.fact import aggregate_daily_spend, spend_aggregates
from costline.schemas import ACTUAL_SPEND
from costline.skew.panel import Panel
from costline.workspace import materialize


def daily_burn_series(master: DataFrame) -> DataFrame:
    """Return daily planned and actual spend per project, with the project's mean planned amount."""
    project_window = Window.partitionBy("project_id")
    baseline = ratio(
        F.sum("planned").over(project_window),
        F.sum("planned_reports").over(project_window),
    )
    return aggregate_daily_spend(master).select(
        "project_id",
        "date",
        "reports",
        as_amount("planned").alias("planned_usd"),
        as_amount("actual").alias("actual_usd"),
        baseline.alias("planned_daily_baseline"),
    )


def monthly_spend_matrix(master: DataFrame, amount: str = ACTUAL_SPEND) -> DataFrame:
    """Pivot spend by month, with one row per project and year. Months without reports are null."""
    monthly_spend = master.groupBy(
        "project_id",
        F.year("date").cast("long").alias("year"),
        F.month("date").alias("_month"),
    ).agg(exact_sum(amount).alias("_spend"))
    pivot_aggs = {
        f"m{month:02d}": F.sum(F.when(F.col("_month") == month, F.col("_spend"))).cast(
            "double"
        )
        for month in range(1, 13)
    }
    year_total = as_amount(F.sum("_spend")).alias("year_total_usd")
    return monthly_spend.groupBy("project_id", "year").agg(
        *alias_columns(pivot_aggs), year_total
    )


def gantt_timeline(fact: DataFrame) -> DataFrame:
    """Return the reported date range of each project phase, with the project's latest metrics."""
    latest_value_cols = ("client", "overrun_pct", "health_score")
    phases = fact.groupBy("project_id", "deployment_status").agg(
        F.min("date").alias("phase_start_date"),
        F.max("date").alias("phase_end_date"),
        *[last_sighting(name).alias(f"_{name}") for name in latest_value_cols],
    )
    project_aggs = {
        "project_start_date": F.min("phase_start_date"),
        "project_end_date": F.max("phase_end_date"),
        **{name: F.max(f"_{name}") for name in latest_value_cols},
    }
    # Statuses are free text, so the number of phases per project is unbounded.
    timeline = Panel.of(materialize(phases)).with_aggregates(project_aggs).rows
    return timeline.select(
        "project_id",
        "deployment_status",
        F.col("client.value").alias("client"),
        "project_start_date",
        "project_end_date",
        "phase_start_date",
        "phase_end_date",
        as_percent("overrun_pct.value").alias("overrun_pct_display"),
        F.col("health_score.value").alias("health_score"),
    )


def status_matrix(summary: DataFrame) -> DataFrame:
    """Build the project status table with colour band, overrun label and health category."""
    return summary.select(
        "project_id",
        "client",
        "overrun_pct_display",
        "health_score",
        "status_flag",
        "pct_timeline_display",
        labels.overrun_band("overrun_pct_display").alias("overrun_band"),
        labels.overrun_label("overrun_pct_display").alias("overrun_label"),
        labels.health_category("health_score").alias("health_category"),
    )


def _aggregate_regional_daily(master: DataFrame) -> DataFrame:
    """Sum spend by project, region and day.

    ``_counted`` flags one row per project and day, to avoid double counting across regions.
    """
    project_day_window = Window.partitionBy("project_id", "date").orderBy("region")
    regional_daily = master.groupBy("project_id", "region", "date").agg(
        *alias_columns(spend_aggregates())
    )
    return regional_daily.withColumn(
        "_counted", F.row_number().over(project_day_window) == 1
    )


def s_curves(master: DataFrame | Panel) -> DataFrame:
    """Return cumulative planned and actual spend by day, per region and for the portfolio.

    For a ``Panel``, projects are counted within their existing partitions, so only the
    aggregates by region and day are shuffled.
    """
    regional_daily = (
        master.apply(_aggregate_regional_daily)
        if isinstance(master, Panel)
        else _aggregate_regional_daily(master)
    )
    is_total = F.grouping("region") == 1
    distinct_project_count = F.count(F.when(F.col("_counted"), F.col("project_id")))
    daily_totals = regional_daily.groupingSets(
        [("region", "date"), ("date",)], "region", "date"
    ).agg(
        is_total.alias("is_total"),
        F.when(is_total, distinct_project_count)
        .otherwise(F.count("project_id"))
        .alias("projects"),
        F.sum("planned").alias("planned"),
        F.sum("actual").alias("actual"),
    )
    cumulative_window = Window.partitionBy("is_total", "region").orderBy("date")
    return daily_totals.select(
        "is_total",
        "region",
        "date",
        F.col("projects").alias("reporting_projects"),
        as_amount("planned").alias("planned_usd"),
        as_amount("actual").alias("actual_usd"),
        as_amount(F.sum("planned").over(cumulative_window)).alias(
            "cumulative_planned_usd"
        ),
        as_amount(F.sum("actual").over(cumulative_window)).alias(
            "cumulative_actual_usd"
        ),
    ).withColumn(
        "overrun", overrun_ratio("cumulative_actual_usd", "cumulative_planned_usd")
    )
