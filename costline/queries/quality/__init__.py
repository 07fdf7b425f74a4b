"""Data quality queries: quarantine, file audits, outlier limits and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from costline.functions.numeric import finite
from costline.operators import reconciliation
from costline.operators.outlier_limits import compute_converged_limits
from costline.plans.intake import store_quarantine
from costline.queries.inputs import load_accepted_panel, load_raw_reports, load_summary
from costline.schemas import ACTUAL_SPEND
from costline.sources import csv_drops
from costline.sources.tables import InputTables
from costline.workspace import run_folder


def quarantined_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the reports excluded from the master dataset and return them with the reason."""
    quarantined_df = store_quarantine(
        load_raw_reports(spark, data_dir), run_folder(spark, "quarantine")
    )
    actual_spend = finite(ACTUAL_SPEND).alias(ACTUAL_SPEND)
    return quarantined_df.select(
        "report_id", "reason", "date", "project_id", actual_spend, "received_at"
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize header validity and line parsing outcomes for each incoming CSV file."""
    return csv_drops.audit_files(
        csv_drops.parse_lines(InputTables(spark, data_dir).csv_lines())
    )


def converged_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's spend limits by iterating outlier detection until it converges."""
    return compute_converged_limits(load_raw_reports(spark, data_dir))


def missing_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive planned days with no report, for projects that have reports."""
    tables = InputTables(spark, data_dir)
    return reconciliation.find_report_gaps(tables.reports(), tables.catalogue())


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between a sender's cumulative counter and its daily amounts."""
    return reconciliation.find_counter_mismatches(load_raw_reports(spark, data_dir))


def catalogue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown projects, projects with no reports, and attributes that differ from the catalogue."""
    catalogue_df = InputTables(spark, data_dir).catalogue()
    return reconciliation.find_catalogue_mismatches(
        load_summary(spark, data_dir), catalogue_df
    )


def project_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely match for reported project IDs that are missing from the catalogue."""
    tables = InputTables(spark, data_dir)
    return reconciliation.suggest_project_id_repairs(
        tables.reports(), tables.catalogue()
    )
