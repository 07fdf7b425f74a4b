"""Queries for resent and corrected reports and their downstream impact."""

from pyspark.sql import DataFrame, SparkSession

from costline.operators import journal
from costline.operators.alerts import diff_alerts, alert_log
from costline.operators.cleaning import build_report_panel
from costline.operators.fact import build_fact_panel
from costline.plans import restate
from costline.sources.tables import InputTables
from costline.workspace import discarding_spools, run_folder


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections into a stored copy of the reports and return the result."""
    tables = InputTables(spark, data_dir)
    store = restate.TelemetryStore(spark, run_folder(spark, "telemetry"))
    store.initialize(tables.reports())
    store.merge(tables.corrections())
    return store.read()


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the executive summary, then recompute only the projects affected by corrections."""
    tables = InputTables(spark, data_dir)
    path = run_folder(spark, "summary")
    return restate.refresh_summary(tables.reports(), tables.corrections(), path)


def restate_fact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by month, backfill corrections and report monthly changes."""
    tables = InputTables(spark, data_dir)
    return restate.restate_fact(
        tables.reports(), tables.corrections(), run_folder(spark, "fact")
    )
