"""Builders for small test tables. All names and figures are synthetic."""

from contextlib import contextmanager
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from costline import schemas
from costline.skew.oversized import GROUP_LIMIT_SETTING

FIRST_DAY = date(2024, 1, 1)

_COLUMN_ALIASES = {
    "actual": schemas.ACTUAL_SPEND,
    "planned": schemas.PLANNED_SPEND,
    "hardware": schemas.HARDWARE_ACTUAL,
    "hardware_planned": schemas.HARDWARE_PLANNED,
    "labour": schemas.LABOUR_HOURS,
    "delay": schemas.SHIPPING_DELAY,
}


def day(number):
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return FIRST_DAY + timedelta(days=number - 1)


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Build a DataFrame from dictionaries. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_report_series(project_id, **columns):
    """Build consecutive daily reports for one project. Each keyword lists a column's values."""
    rows = []
    for index, values in enumerate(zip(*columns.values(), strict=True)):
        overrides = {
            _COLUMN_ALIASES.get(name, name): value
            for name, value in zip(columns, values)
        }
        defaults = {
            "date": day(index + 1).isoformat(),
            "project_id": project_id,
            "client": "Example Foods",
            "region": "North",
            "fleet_size": 10,
            "deployment_status": "UAT",
            schemas.PLANNED_SPEND: 100.0,
            schemas.ACTUAL_SPEND: 100.0,
            schemas.HARDWARE_ACTUAL: 60.0,
            schemas.HARDWARE_PLANNED: 60.0,
            schemas.LABOUR_HOURS: 80.0,
            schemas.SHIPPING_DELAY: 0.0,
            "is_spike_day": False,
            "received_at": datetime(2024, 1, 1, 18) + timedelta(days=index),
        }
        rows.append(defaults | overrides)
    return rows


def assign_report_ids(*all_series):
    rows = [row for series in all_series for row in series]
    return [
        {"report_id": report_id} | row for report_id, row in enumerate(rows, start=1)
    ]


def reports(spark, *all_series):
    """Build a raw reports DataFrame with sequential report ids starting at 1."""
    return make_df(spark, schemas.RAW_REPORTS_SCHEMA, assign_report_ids(*all_series))


def make_correction(
    change_id, report_id, change_type="upsert", on_day=1, project_id="A", **fields
):
    """Build one correction feed row, with ``changed_at`` on the given day of June 2024."""
    [report] = make_report_series(
        project_id, **{name: [v] for name, v in ({"actual": 100.0} | fields).items()}
    )
    return report | {
        "change_id": change_id,
        "report_id": report_id,
        "change_type": change_type,
        "changed_at": datetime(2024, 6, on_day),
    }


def make_curves_df(spark, curves):
    """Build a DataFrame of overrun curves from an array, using the row index as project id."""
    schema = schemas.layout(project_id=schemas.STRING, curve=ArrayType(schemas.DOUBLE))
    rows = [
        {"project_id": str(n), "curve": list(curve)} for n, curve in enumerate(curves)
    ]
    return make_df(spark, schema, rows)


def collect_by_project(rows, column, order=("date", "report_id")):
    """Group a column's values by project id, sorted by the ``order`` columns."""
    values = {}
    for row in sorted(rows, key=lambda row: [row[name] for name in order]):
        values.setdefault(row["project_id"], []).append(row[column])
    return values


@contextmanager
def setting(spark, name, value):
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def override_group_limit(spark, max_rows):
    """Temporarily set the group size limit so that groups larger than ``max_rows`` are split."""
    return setting(spark, GROUP_LIMIT_SETTING, max_rows)
