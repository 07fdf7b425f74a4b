"""Queries for generating, formatting and tracking budget alerts."""

from pyspark.sql import DataFrame, SparkSession

from costline.operators import alert_history, alerts
from costline.queries.inputs import load_alert_log, load_fact_panel
from costline.schemas import TELEMETRY_FIELDS
from costline.sources.tables import InputTables
from costline.workspace import materialize, run_folder


def filter_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that exceed a threshold, with their severity."""
    return alerts.select_breaches(
        load_fact_panel(spark, data_dir, *TELEMETRY_FIELDS).rows
    )


def first_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of the first breach per project and severity."""
    return alerts.get_first_breaches(filter_breaches(spark, data_dir))


def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all breaches, including repeats, in the alert log schema."""
    return alerts.to_alert_records(filter_breaches(spark, data_dir), "report_id")


def union_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical alerts followed by warnings, each sorted by project."""
    return alerts.sort_by_severity(materialize(load_alert_log(spark, data_dir)))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each alert as a one-line notification for project leadership."""
    return alerts.alert_messages(load_alert_log(spark, data_dir))


def escalation_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an escalation message subject and body for each critical alert."""
    return alerts.build_escalation_messages(load_alert_log(spark, data_dir))


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period a project exceeded a threshold, with its peak and recovery."""
    return load_fact_panel(spark, data_dir).apply(alert_history.breach_episodes)


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged alert as still active, escalated, de-escalated or resolved."""
    return load_fact_panel(spark, data_dir).apply(alert_history.alert_standing)


def alert_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often a warning preceded the critical breach, and the lead time, by region."""
    return alert_history.alert_escalation(
        load_fact_panel(spark, data_dir, "region").rows
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month project transitions between on track, warning and critical."""
    return alert_history.status_transitions(load_fact_panel(spark, data_dir).rows)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate threshold pair for how many alerts it fires and how early."""
    policies_df = InputTables(spark, data_dir).alert_policies()
    return alert_history.threshold_sweep(
        load_fact_panel(spark, data_dir).rows, policies_df
    )
