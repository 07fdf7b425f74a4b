"""Queries for the daily fact table, the executive summary and their export jobs."""

import sys

from pyspark.sql import DataFrame, SparkSession

from costline.operators import summary
from costline.operators.fact import add_burn_metrics
from costline.plans.refresh import full_refresh
from costline.queries.inputs import load_fact_panel, load_raw_reports, load_summary
from costline.schemas import ATTRIBUTE_COLUMNS, SHIPPING_DELAY, TELEMETRY_FIELDS
from costline.sources.tables import InputTables
from costline.workspace import materialize, run_folder

_OVERRUN_FLAG_COLUMNS = ("is_critical_overrun", "is_warning_overrun")


def _select_fact_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return load_fact_panel(spark, data_dir).rows.select(
        "report_id", "project_id", "date", *columns
    )


def burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of cumulative actual to cumulative planned spend for each report."""
    cumulative_columns = ("cumulative_planned_usd", "cumulative_actual_usd")
    return _select_fact_columns(spark, data_dir, *cumulative_columns, "burn_rate_pct")


def overrun_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project's overrun as a fraction of planned spend for each report."""
    return _select_fact_columns(spark, data_dir, "burn_rate_pct", "overrun_pct")


def overrun_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the critical and warning overrun flags for each report."""
    return _select_fact_columns(spark, data_dir, "overrun_pct", *_OVERRUN_FLAG_COLUMNS)


def projected_final_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final spend extrapolated from the run rate to date for each report."""
    return _select_fact_columns(
        spark, data_dir, "pct_timeline_elapsed", "projected_final_spend_usd"
    )


def projected_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projected final spend minus total planned spend for each report."""
    return _select_fact_columns(
        spark, data_dir, "total_planned_usd", "projected_overrun_usd"
    )


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's health score, based on overrun and that day's shipping delay."""
    return _select_fact_columns(
        spark, data_dir, "overrun_pct", SHIPPING_DELAY, "health_score"
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known value of every fact column for each project."""
    fact_panel = load_fact_panel(spark, data_dir, *TELEMETRY_FIELDS)
    return fact_panel.apply(lambda df: summary.get_latest_snapshot(df, df.columns))


def kpi_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs from each project's latest snapshot."""
    return load_fact_panel(spark, data_dir, *ATTRIBUTE_COLUMNS).apply(
        summary.key_figures
    )


def display_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's overrun and elapsed timeline as fractions and display percentages."""
    input_columns = ("project_id", "overrun_pct", "pct_timeline_elapsed")
    return summary.add_display_percentages(
        kpi_columns(spark, data_dir).select(*input_columns)
    )


def status_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's budget status flag."""
    return summary.add_status_flag(
        kpi_columns(spark, data_dir).select("project_id", *_OVERRUN_FLAG_COLUMNS)
    )


def sort_by_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary sorted by overrun in descending order."""
    return summary.sort_by_overrun_desc(materialize(load_summary(spark, data_dir)))


def summary_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time summary at each past quarter end, using reports received by then."""
    return summary.summary_as_known(load_raw_reports(spark, data_dir))


def refresh_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh with two extra date formats and report what it rejected, repaired and wrote."""
    report = full_refresh(
        spark,
        InputTables(spark, data_dir).csv_lines(),
        run_folder(spark, "refresh"),
        date_formats=("dd/MM/yyyy", "yyyyMMdd"),
        console=sys.stderr,
    )
    return report.as_table(spark)
