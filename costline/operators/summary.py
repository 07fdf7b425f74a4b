"""Current and point-in-time executive summaries for each project."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions import labels
from costline.functions.burn import as_percent
from costline.functions.columns import alias_columns
from costline.functions.dates import quarter_label
from costline.functions.ordered import last_known
from costline.operators import cleaning
from costline.operators.fact import build_fact_panel, spend_aggregates
from costline.schemas import SHIPPING_DELAY, KPI_SCHEMA, REPORT_ORDER
from costline.skew.panel import Panel

_QUARTER_KEYS = ("project_id", "quarter")


def get_latest_snapshot(
    fact: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("project_id",),
    order: Sequence[str] = REPORT_ORDER,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per group with each column's last non-null value and any extra aggregates.

    Columns are resolved independently, so a null in the latest report falls back to an
    earlier value and one row may combine values from several reports.
    """
    latest_values = {
        name: last_known(name, order) for name in columns if name not in keys
    }
    return fact.groupBy(*keys).agg(
        *alias_columns(latest_values), *alias_columns(aggregates)
    )


def key_figures(fact: DataFrame, order: Sequence[str] = REPORT_ORDER) -> DataFrame:
    """Return the KPI columns of each project's latest snapshot."""
    return get_latest_snapshot(fact, KPI_SCHEMA.names, order=order)


def add_display_percentages(figures: DataFrame) -> DataFrame:
    """Add the overrun and the elapsed timeline as percentages with one decimal."""
    return figures.withColumns(
        {
            "overrun_pct_display": as_percent("overrun_pct"),
            "pct_timeline_display": as_percent("pct_timeline_elapsed"),
        }
    )


def add_status_flag(figures: DataFrame) -> DataFrame:
    """Add a ``status_flag`` column derived from the critical and warning overrun flags."""
    return figures.withColumn("status_flag", labels.status_flag(labels.budget_status()))


def executive_summary(
    fact: DataFrame, order: Sequence[str] = REPORT_ORDER
) -> DataFrame:
    """Return each project's latest budget position, projection, health and status."""
    return (
        key_figures(fact, order)
        .transform(add_display_percentages)
        .transform(add_status_flag)
    )


def sort_by_overrun_desc(summary: DataFrame) -> DataFrame:
    """Sort by overrun in descending order, with nulls last."""
    return summary.orderBy(F.desc_nulls_last("overrun_pct"), "project_id")


def aggregate_by_project(
    fact: DataFrame, *latest_columns: str, order: Sequence[str] = REPORT_ORDER
) -> DataFrame:
    """Compute each project's spend totals, first breach dates and selected latest values in one pass.

    Measures that span the fact table, the alert log and the summary use this instead of
    deriving and joining all three. Spark prunes unused aggregates.
    """
    return get_latest_snapshot(
        fact,
        latest_columns,
        order=order,
        critical_since=F.min(F.when(F.col("is_critical_overrun"), F.col("date"))),
        warning_since=F.min(F.when(F.col("is_warning_overrun"), F.col("date"))),
        **spend_aggregates(),
    )


def summary_as_known(raw: DataFrame) -> DataFrame:
    """Build each project's summary as of the end of every quarter in which a report was received.

    Medians, outlier limits and timelines all depend on the full history known at the time,
    so quarters cannot be computed incrementally. Each report is replicated into its arrival
    quarter and its project's later quarters, and each quarter is processed as a separate series.
    """
    parsed_reports = (
        cleaning.select_required_columns(
            raw.where(cleaning.has_project_id()), SHIPPING_DELAY, "received_at"
        )
        .transform(cleaning.parse_dates)
        .transform(cleaning.unify_missing)
        .withColumn("_arrived", quarter_label(F.col("received_at").cast("date")))
    )
    # A report without a valid date adds no spend, but its arrival quarter still gets a snapshot.
    reports = (
        Panel.of(parsed_reports, repeats=F.size(F.collect_set("_arrived")))
        .with_aggregates({"_quarters": F.collect_set("_arrived")})
        .where(F.col("date").isNotNull())
    )
    # A non-skewed project fits in one task even after replication, so it needs no extra shuffle.
    return reports.by_size(
        ordinary=lambda df: _build_as_of_summaries(
            Panel(_QUARTER_KEYS, REPORT_ORDER, _build_quarterly_histories(df))
        ),
        oversized=lambda df: _build_as_of_summaries(
            Panel.of(_build_quarterly_histories(df), _QUARTER_KEYS, REPORT_ORDER)
        ),
    ).rows


def _build_quarterly_histories(reports: DataFrame) -> DataFrame:
    as_of_quarters = F.filter("_quarters", lambda quarter: quarter >= F.col("_arrived"))
    return reports.withColumn("quarter", F.explode(as_of_quarters)).drop(
        "_quarters", "_arrived"
    )


def _build_as_of_summaries(histories: Panel) -> DataFrame:
    metric_columns = (
        "cumulative_planned_usd",
        "cumulative_actual_usd",
        "overrun_pct",
        "health_score",
    )
    snapshot_columns = (*metric_columns, "is_critical_overrun", "is_warning_overrun")
    coverage_aggregates = {
        "reports_known": F.count("*"),
        "last_report_date": F.max("date"),
    }
    snapshots = build_fact_panel(histories).apply(
        lambda fact: get_latest_snapshot(
            fact, snapshot_columns, _QUARTER_KEYS, **coverage_aggregates
        )
    )
    return add_status_flag(snapshots).select(
        *_QUARTER_KEYS, *coverage_aggregates, *metric_columns, "status_flag"
    )
