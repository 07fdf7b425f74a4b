"""Explicit schemas for the tables that the library reads and publishes.

Schemas are never inferred on read: an explicit schema saves a pass over the input
and preserves the columns of an empty table.
"""

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

ACTUAL_SPEND = "actual_daily_spend_usd"
PLANNED_SPEND = "planned_daily_spend_usd"
HARDWARE_ACTUAL = "hw_cost_actual_usd"
HARDWARE_PLANNED = "hw_cost_planned_usd"
LABOUR_HOURS = "labor_hours"
SHIPPING_DELAY = "shipping_delay_days"

# Project-level attributes of a report, as opposed to its daily measures.
ATTRIBUTE_COLUMNS = ("client", "region", "fleet_size", "deployment_status")

# Key columns that identify a report. They also break ties between reports with the same date.
INTAKE_KEY = ("report_id",)
FILE_LINE_KEY = ("file_name", "line_no")

REPORT_ORDER = ("date", *INTAKE_KEY)


def layout(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema by concatenating the given schemas and appending the named columns."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TELEMETRY_SCHEMA = layout(
    date=STRING,
    project_id=STRING,
    client=STRING,
    region=STRING,
    fleet_size=LONG,
    deployment_status=STRING,
    planned_daily_spend_usd=DOUBLE,
    actual_daily_spend_usd=DOUBLE,
    hw_cost_actual_usd=DOUBLE,
    hw_cost_planned_usd=DOUBLE,
    labor_hours=DOUBLE,
    shipping_delay_days=DOUBLE,
    cumulative_planned_usd=DOUBLE,
    cumulative_actual_usd=DOUBLE,
    is_spike_day=BOOLEAN,
)
TELEMETRY_FIELDS = tuple(TELEMETRY_SCHEMA.names)

RAW_REPORTS_SCHEMA = layout(
    layout(report_id=LONG), TELEMETRY_SCHEMA, received_at=TIMESTAMP_NTZ
)
CSV_LINES_SCHEMA = layout(file_name=STRING, line_no=LONG, line_text=STRING)
CORRECTIONS_SCHEMA = layout(
    layout(
        change_id=LONG, report_id=LONG, change_type=STRING, changed_at=TIMESTAMP_NTZ
    ),
    TELEMETRY_SCHEMA,
    reason=STRING,
)
CATALOGUE_SCHEMA = layout(
    project_id=STRING,
    client=STRING,
    start_date=DATE,
    end_date=DATE,
    planned_daily_budget=DOUBLE,
    fleet_size=LONG,
    region=STRING,
    parent_project_id=STRING,
)
BUDGET_REVISIONS_SCHEMA = layout(
    revision_id=LONG,
    project_id=STRING,
    effective_date=DATE,
    planned_daily_budget=DOUBLE,
    approved_at=TIMESTAMP_NTZ,
)
SELECTIONS_SCHEMA = layout(selection_id=LONG, project_id=STRING)
ALERT_POLICIES_SCHEMA = layout(
    policy_id=LONG, warning_above=DOUBLE, critical_above=DOUBLE
)

# overrun_pct is a percentage in the alert log and a fraction everywhere else.
ALERT_LOG_SCHEMA = layout(
    alert_type=STRING,
    project_id=STRING,
    client=STRING,
    region=STRING,
    alert_date=STRING,
    deployment_status=STRING,
    overrun_pct=DOUBLE,
    overrun_usd=DOUBLE,
    projected_overrun_usd=DOUBLE,
    health_score=DOUBLE,
)
KPI_SCHEMA = layout(
    project_id=STRING,
    client=STRING,
    region=STRING,
    fleet_size=LONG,
    deployment_status=STRING,
    pct_timeline_elapsed=DOUBLE,
    cumulative_planned_usd=DOUBLE,
    cumulative_actual_usd=DOUBLE,
    overrun_pct=DOUBLE,
    projected_final_spend_usd=DOUBLE,
    projected_overrun_usd=DOUBLE,
    total_planned_usd=DOUBLE,
    health_score=DOUBLE,
    is_critical_overrun=BOOLEAN,
    is_warning_overrun=BOOLEAN,
)
SUMMARY_SCHEMA = layout(
    KPI_SCHEMA,
    overrun_pct_display=DOUBLE,
    pct_timeline_display=DOUBLE,
    status_flag=STRING,
)

_KEY_COLUMNS_SCHEMA = layout(report_id=LONG, file_name=STRING, line_no=LONG)


def build_clean_schema(key_columns: Sequence[str] = INTAKE_KEY) -> StructType:
    """Build the cleaned report schema: telemetry with a parsed date, calendar columns and daily variance."""
    return layout(
        StructType([_KEY_COLUMNS_SCHEMA[name] for name in key_columns]),
        layout(date=DATE),
        StructType([field for field in TELEMETRY_SCHEMA if field.name != "date"]),
        month=STRING,
        week=LONG,
        day_of_week=STRING,
        is_weekend=BOOLEAN,
        daily_spend_variance_usd=DOUBLE,
    )


def build_master_schema(key_columns: Sequence[str] = INTAKE_KEY) -> StructType:
    """Build the master dataset schema: cleaned reports plus project timeline and total planned spend."""
    return layout(
        build_clean_schema(key_columns),
        project_start_date=DATE,
        project_end_date=DATE,
        total_planned_usd=DOUBLE,
        days_elapsed=LONG,
        project_duration_days=LONG,
        pct_timeline_elapsed=DOUBLE,
    )


def build_fact_schema(key_columns: Sequence[str] = INTAKE_KEY) -> StructType:
    """Build the daily fact table schema: the master dataset plus burn metrics."""
    return layout(
        build_master_schema(key_columns),
        burn_rate_pct=DOUBLE,
        overrun_pct=DOUBLE,
        is_critical_overrun=BOOLEAN,
        is_warning_overrun=BOOLEAN,
        projected_final_spend_usd=DOUBLE,
        projected_overrun_usd=DOUBLE,
        health_score=DOUBLE,
    )
