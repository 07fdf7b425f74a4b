"""Streaming jobs, each run from empty state until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from costline.sources.tables import InputTables
from costline.streaming.alerts import NotifyingAlertLog, LiveAlertLog
from costline.streaming.corrections import CorrectionSink
from costline.streaming.exhaustion import BudgetExhaustionMonitor
from costline.streaming.silences import InactivityMonitor
from costline.workspace import run_folder


def stream_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the alert log incrementally from the report stream and return it."""
    job = LiveAlertLog(spark, run_folder(spark, "live-alerts"))
    return job.catch_up(InputTables(spark, data_dir).report_stream())


def stream_alert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notification outbox for alerts that the live log raised, revised or withdrew."""
    job = NotifyingAlertLog(spark, run_folder(spark, "notices"))
    return job.catch_up(InputTables(spark, data_dir).report_stream())


def stream_silent_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of more than three days in which no reports arrived from a project."""
    job = InactivityMonitor(spark, run_folder(spark, "silences"))
    return job.catch_up(InputTables(spark, data_dir).report_stream())


def stream_budget_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports at which a project crossed 100%, 105% and 110% of its total budget."""
    tables = InputTables(spark, data_dir)
    job = BudgetExhaustionMonitor(
        spark, run_folder(spark, "exhaustion"), tables.catalogue
    )
    return job.catch_up(tables.report_stream())


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the correction stream into the stored reports and return the result."""
    tables = InputTables(spark, data_dir)
    job = CorrectionSink(spark, run_folder(spark, "corrections"))
    job.store.initialize(tables.reports())
    return job.catch_up(tables.correction_stream())
