"""Star schema relationships. None of them duplicates fact rows.

The summary and alerts derive from the fact table, so their values are aggregated within its
existing partitions. A join would compute and shuffle the fact table twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions.burn import as_percent, dollar_gap
from costline.functions.columns import alias_columns
from costline.functions.dates import format_iso_date
from costline.functions.labels import CRITICAL, WARNING, budget_status, status_flag
from costline.functions.ordered import first_known
from costline.operators.summary import key_figures
from costline.schemas import KPI_SCHEMA
from costline.skew.panel import Panel


def join_summary(fact: Panel) -> Panel:
    """Add the project's summary columns to each fact row, prefixed with ``kpi_``."""
    kpi_names = {
        name: f"kpi_{name}" for name in KPI_SCHEMA.names if name != "project_id"
    }
    with_kpis = fact.with_aggregates(
        {
            kpi_name: F.last(name, ignorenulls=True)
            for name, kpi_name in kpi_names.items()
        },
        for_oversized=lambda df: key_figures(df, fact.order).withColumnsRenamed(
            kpi_names
        ),
    )
    status = budget_status("kpi_is_critical_overrun", "kpi_is_warning_overrun")
    return with_kpis.with_columns(
        {
            "kpi_overrun_pct_display": as_percent("kpi_overrun_pct"),
            "kpi_pct_timeline_display": as_percent("kpi_pct_timeline_elapsed"),
            "kpi_status_flag": status_flag(status),
        }
    )


def join_alerts(fact: Panel) -> Panel:
    """Add the date and overrun of the project's first critical and warning alerts to each fact row."""
    # These fields are non-null on flagged rows, since the overrun is derived from both totals.
    alert_fields = F.struct(
        "date", "overrun_pct", "cumulative_actual_usd", "cumulative_planned_usd"
    )
    breaches = {
        severity.lower(): F.when(budget_status() == severity, alert_fields)
        for severity in (CRITICAL, WARNING)
    }
    first_breaches = alias_columns(
        {level: first_known(breach, fact.order) for level, breach in breaches.items()}
    )
    with_alerts = fact.with_aggregates(
        {
            level: F.first(breach, ignorenulls=True)
            for level, breach in breaches.items()
        },
        for_oversized=lambda df: df.groupBy(*fact.keys).agg(*first_breaches),
    )
    for level in breaches:
        total_columns = (
            f"{level}.cumulative_actual_usd",
            f"{level}.cumulative_planned_usd",
        )
        with_alerts = with_alerts.with_columns(
            {
                f"{level}_alert_date": format_iso_date(f"{level}.date"),
                f"{level}_overrun_pct": as_percent(f"{level}.overrun_pct", 2),
                f"{level}_overrun_usd": dollar_gap(*total_columns),
            }
        )
    return with_alerts.drop(*breaches)


def filter_projects(panel: Panel, selected_projects: DataFrame) -> Panel:
    """Keep the projects whose id appears in ``selected_projects``.

    Projects are independent, so this filter can be pushed down to the raw reports to
    avoid cleaning the excluded ones.
    """
    return panel.join(selected_projects.select("project_id").distinct(), "left_semi")
