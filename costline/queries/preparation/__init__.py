"""Queries that build the master dataset from raw reports, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession

from costline.config import DEFAULT_CLEANING
from costline.functions.dates import format_iso_date
from costline.operators import cleaning, master
from costline.plans.intake import store_parsed_lines
from costline.queries.inputs import (
    load_accepted_panel,
    load_report_panel,
    load_raw_reports,
)
from costline.schemas import ACTUAL_SPEND, PLANNED_SPEND, TELEMETRY_FIELDS
from costline.sources import csv_drops
from costline.sources.tables import InputTables
from costline.workspace import run_folder

_REPORT_KEY_COLUMNS = ("report_id", "project_id", "date")


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming CSV files into typed reports, storing rejected lines with their reason."""
    lines_df = InputTables(spark, data_dir).csv_lines()
    return csv_drops.get_accepted_records(
        store_parsed_lines(lines_df, run_folder(spark, "drops"))
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw date string and its parsed date, which is null if invalid."""
    raw_df = load_raw_reports(spark, data_dir)
    return cleaning.parse_dates(
        raw_df.select("report_id", raw_df["date"].alias("date_text"), "date")
    )


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with a valid date, with all missing values normalized to null."""
    return cleaning.select_dated_reports(load_raw_reports(spark, data_dir))


def iso_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid report date as the ISO string used in exports and alerts."""
    dated_df = cleaning.select_dated_reports(load_raw_reports(spark, data_dir))
    return dated_df.select(
        "report_id", "date", format_iso_date("date").alias("date_text")
    )


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing spend, hardware cost, labour and delay values with the project median."""
    imputed_panel = cleaning.fill_with_medians(
        load_report_panel(spark, data_dir, *DEFAULT_CLEANING.filled_columns)
    )
    return imputed_panel.rows.select(
        *_REPORT_KEY_COLUMNS, *DEFAULT_CLEANING.filled_columns
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and hardware cost after imputation and outlier replacement."""
    cleaned_panel = cleaning.repair_amounts(
        load_report_panel(spark, data_dir, *DEFAULT_CLEANING.capped_columns)
    )
    return cleaned_panel.rows.select(
        *_REPORT_KEY_COLUMNS, *DEFAULT_CLEANING.capped_columns
    )


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the spelling of each report's client, region and status."""
    standardized_df = cleaning.standardize_text(load_raw_reports(spark, data_dir))
    return standardized_df.select("report_id", "client", "region", "deployment_status")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month, ISO week, weekday and weekend flag of each report with a valid date."""
    dated_df = cleaning.select_dated_reports(load_raw_reports(spark, data_dir))
    return cleaning.add_calendar_columns(dated_df.select("report_id", "date"))


def daily_spend_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cleaned actual spend minus planned spend for each report."""
    cleaned_panel = cleaning.repair_amounts(load_report_panel(spark, data_dir))
    return cleaning.add_daily_variance(
        cleaned_panel.rows.select(*_REPORT_KEY_COLUMNS, PLANNED_SPEND, ACTUAL_SPEND)
    )


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean valid reports: impute nulls, cap outliers, standardize text and add calendar columns."""
    return cleaning.clean_reports(load_raw_reports(spark, data_dir))


def sort_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the reports with a valid date by project and date, with null project IDs last."""
    return master.sort_reports(
        cleaning.select_dated_reports(load_raw_reports(spark, data_dir))
    )


def cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted report with its project's exact cumulative planned and actual spend."""
    cumulative_panel = master.add_running_totals(load_accepted_panel(spark, data_dir))
    return cumulative_panel.rows.select(
        *_REPORT_KEY_COLUMNS, "cumulative_planned_usd", "cumulative_actual_usd"
    )


def project_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's first and last report date and its total planned spend."""
    return load_accepted_panel(spark, data_dir).apply(master.project_metadata)


def attach_project_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted report with its project's start date, end date and total planned spend."""
    with_metadata_df = master.attach_metadata(load_accepted_panel(spark, data_dir)).rows
    return with_metadata_df.select(
        *_REPORT_KEY_COLUMNS,
        "project_start_date",
        "project_end_date",
        "total_planned_usd"
    )


def timeline_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of its project's reported timeline has elapsed at each accepted report."""
    enriched_df = master.enrich(load_accepted_panel(spark, data_dir)).rows
    return enriched_df.select(
        *_REPORT_KEY_COLUMNS,
        "days_elapsed",
        "project_duration_days",
        "pct_timeline_elapsed"
    )


def enrich_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich accepted reports with project metadata and timeline columns, but no running totals."""
    return master.enrich(load_accepted_panel(spark, data_dir, *TELEMETRY_FIELDS)).rows
