"""Loaders for the derived tables most queries use, built from the reports in a data directory.

Each table is built from the report ID, date, project, planned spend and actual spend, plus
any requested ``fields``.
"""

from pyspark.sql import DataFrame, SparkSession

from costline.operators.alerts import alert_log
from costline.operators.cleaning import select_required_columns, build_report_panel
from costline.operators.fact import build_fact_panel
from costline.operators.master import build_accepted_panel
from costline.operators.summary import executive_summary
from costline.schemas import ATTRIBUTE_COLUMNS, SHIPPING_DELAY, build_fact_schema
from costline.skew.panel import Panel
from costline.sources.tables import InputTables


def load_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw reports with all columns."""
    return InputTables(spark, data_dir).reports()


def load_report_panel(spark: SparkSession, data_dir: str, *fields: str) -> Panel:
    """Load the valid reports as a panel with one time series per project."""
    return build_report_panel(
        select_required_columns(load_raw_reports(spark, data_dir), *fields)
    )


def load_accepted_panel(spark: SparkSession, data_dir: str, *fields: str) -> Panel:
    """Load the master dataset rows without running totals or timeline columns."""
    return build_accepted_panel(load_report_panel(spark, data_dir, *fields))


def load_fact_panel(spark: SparkSession, data_dir: str, *fields: str) -> Panel:
    """Load the daily fact table as a panel."""
    fact_panel = build_fact_panel(
        load_report_panel(spark, data_dir, SHIPPING_DELAY, *fields)
    )
    available_columns = fact_panel.ordinary.columns
    return fact_panel.select(
        *[name for name in build_fact_schema().names if name in available_columns]
    )


def load_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alert log."""
    return load_fact_panel(spark, data_dir, *ATTRIBUTE_COLUMNS).apply(alert_log)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the executive summary."""
    return load_fact_panel(spark, data_dir, *ATTRIBUTE_COLUMNS).apply(executive_summary)
