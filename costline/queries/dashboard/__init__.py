"""Queries for the executive dashboard's measures, relationships and chart datasets."""

from pyspark.sql import DataFrame, SparkSession

from costline.operators import charts, measures, relationships
from costline.operators.fact import build_fact_panel
from costline.queries.inputs import (
    load_accepted_panel,
    load_alert_log,
    load_fact_panel,
    load_report_panel,
    load_summary,
)
from costline.schemas import (
    ACTUAL_SPEND,
    ATTRIBUTE_COLUMNS,
    PLANNED_SPEND,
    TELEMETRY_FIELDS,
    build_fact_schema,
)
from costline.skew.panel import Panel
from costline.sources.tables import InputTables


def _compute_spend_measure(
    spark: SparkSession, data_dir: str, measure: str
) -> DataFrame:
    monthly_df = measures.aggregate_spend(
        load_accepted_panel(spark, data_dir, "region").rows, "region", "month"
    )
    return monthly_df.select("region", "month", measure)


def _select_with_daily_metrics(joined_panel: Panel) -> DataFrame:
    metric_columns = (PLANNED_SPEND, ACTUAL_SPEND, "overrun_pct", "health_score")
    joined_columns = [
        name
        for name in joined_panel.ordinary.columns
        if name not in build_fact_schema().names
    ]
    return joined_panel.rows.select(
        "report_id", "project_id", "date", *metric_columns, *joined_columns
    )


def total_actual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total actual spend by region and month."""
    return _compute_spend_measure(spark, data_dir, "total_actual_spend")


def total_planned_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total planned spend by region and month."""
    return _compute_spend_measure(spark, data_dir, "total_planned_spend")


def overall_burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overspend as a fraction of planned spend by region and month."""
    return _compute_spend_measure(spark, data_dir, "overall_burn_rate")


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual minus planned spend in USD by region and month."""
    return _compute_spend_measure(spark, data_dir, "budget_variance")


def planned_daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean planned spend per report by region and month."""
    return _compute_spend_measure(spark, data_dir, "planned_daily_baseline")


def spend_measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of all spend measures over region, client and month."""
    return measures.build_spend_cube(
        load_accepted_panel(spark, data_dir, "region", "client").rows
    )


def critical_alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all logged critical alerts for each region with at least one alert."""
    return measures.count_alerts_by(load_alert_log(spark, data_dir), "region").drop(
        "warning_alert_count"
    )


def warning_alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all logged warnings for each region with at least one alert."""
    return measures.count_alerts_by(load_alert_log(spark, data_dir), "region").drop(
        "critical_alert_count"
    )


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count critical and warning alerts by region and month, with subtotals."""
    return measures.rollup_alert_counts(load_alert_log(spark, data_dir))


def avg_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean health score and project counts per health category by client, region and overall."""
    return measures.rollup_project_health(load_summary(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline KPI cards with their status colours."""
    return measures.kpi_cards(load_fact_panel(spark, data_dir).rows)


def selection_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures for each saved project selection."""
    selections_df = InputTables(spark, data_dir).selections()
    return measures.compute_selection_measures(
        load_fact_panel(spark, data_dir).rows, selections_df
    )


def daily_burn_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return burn chart data: planned, actual and baseline spend per project and day."""
    return load_accepted_panel(spark, data_dir).apply(charts.daily_burn_series)


def monthly_spend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual spend as a project-by-month matrix."""
    return load_accepted_panel(spark, data_dir).apply(charts.monthly_spend_matrix)


def gantt_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gantt chart data: each project's date range, phases, overrun and health."""
    return charts.gantt_timeline(
        load_fact_panel(spark, data_dir, "client", "deployment_status").rows
    )


def portfolio_s_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative planned and actual spend over time, per region and for the portfolio."""
    return charts.s_curves(load_accepted_panel(spark, data_dir, "region"))


def project_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project status table with colour band, overrun label and health category."""
    return charts.status_matrix(load_summary(spark, data_dir))


def overrun_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's overrun formatted as a short label."""
    status_df = project_status_matrix(spark, data_dir)
    return status_df.select("project_id", "overrun_pct_display", "overrun_label")


def overrun_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colour band for each project's displayed overrun."""
    status_df = project_status_matrix(spark, data_dir)
    return status_df.select("project_id", "overrun_pct_display", "overrun_band")


def health_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's health score and category."""
    status_df = project_status_matrix(spark, data_dir)
    return status_df.select("project_id", "health_score", "health_category")


def fact_with_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report's metrics to its project's current summary."""
    return _select_with_daily_metrics(
        relationships.join_summary(load_fact_panel(spark, data_dir, *ATTRIBUTE_COLUMNS))
    )


def fact_with_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report's metrics to its project's two alerts without double-counting spend."""
    return _select_with_daily_metrics(
        relationships.join_alerts(load_fact_panel(spark, data_dir))
    )


def slice_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows for projects in any saved selection."""
    selections_df = InputTables(spark, data_dir).selections()
    filtered_panel = relationships.filter_projects(
        load_report_panel(spark, data_dir, *TELEMETRY_FIELDS), selections_df
    )
    return build_fact_panel(filtered_panel).rows.select(*build_fact_schema().names)
