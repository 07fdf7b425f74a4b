"""Build the alert log of each project's first breach per threshold and format its notifications."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions.burn import as_percent, dollar_gap
from costline.functions.columns import alias_columns
from costline.functions.dates import format_iso_date
from costline.functions.labels import CRITICAL, WARNING, budget_status
from costline.functions.numeric import round_to_cents
from costline.functions.ordered import first_known
from costline.functions.text import fill_template, format_one_decimal, whole_dollar_text
from costline.schemas import ALERT_LOG_SCHEMA, REPORT_ORDER

ALERT_KEY = ("project_id", "alert_type")

# One-line notification templates, keyed by severity.
_NOTICE_TEMPLATES = {
    CRITICAL: (
        "CRITICAL: Project {project_id} exceeds burn rate by {percent}%. Mitigation required."
    ),
    WARNING: (
        "WARNING: Project {project_id} ({client}) | +{percent}% over budget as of {alert_date}"
        " | ${dollars} variance. Monitoring escalated."
    ),
}

_ESCALATION_TEMPLATE = """\
Critical overrun on project {project_id} ({client})
Region: {region}
Breached on: {alert_date}, in phase {deployment_status}
Overrun: {percent}%
Spend to date: {to_date}
Projection at completion: {projected}
Health: {health}
Next step: escalate to the programme director and finance lead; review within 24 hours."""

_BREACH_COLUMNS = (
    "client",
    "region",
    "deployment_status",
    "cumulative_planned_usd",
    "cumulative_actual_usd",
    "overrun_pct",
    "projected_overrun_usd",
    "health_score",
)


def select_breaches(fact: DataFrame) -> DataFrame:
    """Filter to warning and critical rows and add their ``alert_type``.

    The two flags are mutually exclusive, so a single pass is enough.
    """
    breaches = fact.where(F.col("is_critical_overrun") | F.col("is_warning_overrun"))
    return breaches.withColumn("alert_type", budget_status())


def get_first_breaches(
    breaches: DataFrame, order: Sequence[str] = REPORT_ORDER
) -> DataFrame:
    """Return one row per project and severity, with each column's first non-null value."""
    first_values = {name: first_known(name, order) for name in _BREACH_COLUMNS}
    return breaches.groupBy(*ALERT_KEY).agg(
        F.min("date").alias("date"), *alias_columns(first_values)
    )


def to_alert_records(breaches: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert breach rows to the alert log schema, where ``overrun_pct`` is a percentage."""
    return breaches.withColumns(
        {
            "alert_date": format_iso_date("date"),
            "overrun_pct": as_percent("overrun_pct", 2),
            "overrun_usd": dollar_gap(
                "cumulative_actual_usd", "cumulative_planned_usd"
            ),
        }
    ).select(*extra_cols, *ALERT_LOG_SCHEMA.names)


def alert_log(fact: DataFrame, order: Sequence[str] = REPORT_ORDER) -> DataFrame:
    """Return each project's first warning and first critical breach.

    Each alert fires only once, so a project flapping around a threshold does not generate
    repeated notifications. A project's critical alert can precede its warning.
    """
    return to_alert_records(get_first_breaches(select_breaches(fact), order))


def sort_by_severity(alerts: DataFrame) -> DataFrame:
    """Sort critical alerts before warnings, then by project ID."""
    return alerts.orderBy(F.col("alert_type") != CRITICAL, "project_id")


def pivot_alerts_by_project(alerts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot alerts to one row per project, with columns prefixed ``critical_`` and ``warning_``."""
    pivot_aggs = {
        f"{severity.lower()}_{name}": F.max(
            F.when(F.col("alert_type") == severity, F.col(name))
        )
        for severity in (CRITICAL, WARNING)
        for name in columns
    }
    return alerts.groupBy("project_id").agg(*alias_columns(pivot_aggs))


def _format_budget_variance(overrun_col: str) -> Column:
    """Format an overrun as text, such as ``$1,200 under budget``. Null input returns null."""
    suffix = F.when(F.col(overrun_col) < 0, " under budget").otherwise(" over budget")
    return F.concat(F.lit("$"), whole_dollar_text(F.abs(overrun_col)), suffix)


def _format_alert_fields() -> dict[str, Column]:
    return {
        "percent": format_one_decimal("overrun_pct"),
        "dollars": whole_dollar_text("overrun_usd"),
        "to_date": _format_budget_variance("overrun_usd"),
        "projected": _format_budget_variance("projected_overrun_usd"),
        "health": F.concat(format_one_decimal("health_score"), F.lit("/100")),
    }


def format_notice() -> Column:
    """Format an alert log row as a one-line notification."""
    fields = _format_alert_fields()
    critical, warning = (
        fill_template(_NOTICE_TEMPLATES[severity], **fields)
        for severity in (CRITICAL, WARNING)
    )
    return F.when(F.col("alert_type") == CRITICAL, critical).otherwise(warning)


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Build the one-line notification sent to project leadership for each alert."""
    return alerts.select(
        "alert_type", "project_id", "alert_date", format_notice().alias("message")
    )


def build_escalation_messages(alerts: DataFrame) -> DataFrame:
    """Build the subject and body of an escalation message for each critical alert."""
    return alerts.where(F.col("alert_type") == CRITICAL).select(
        "project_id",
        "alert_date",
        format_notice().alias("subject"),
        fill_template(
            _ESCALATION_TEMPLATE, missing="unknown", **_format_alert_fields()
        ).alias("body"),
    )


def diff_alerts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return alerts that were raised, withdrawn, moved to another date or restated in amount."""

    def select_with_prefix(alerts: DataFrame, prefix: str) -> DataFrame:
        prefixed_cols = {
            f"{prefix}_{name}": name for name in ("alert_date", "overrun_usd")
        }
        return alerts.select(*ALERT_KEY, *alias_columns(prefixed_cols))

    old_date = F.col("old_alert_date")
    new_date = F.col("new_alert_date")
    change_kind = (
        F.when(old_date.isNull(), "raised")
        .when(new_date.isNull(), "withdrawn")
        .when(old_date != new_date, "moved")
        .when(
            round_to_cents("old_overrun_usd") != round_to_cents("new_overrun_usd"),
            "restated",
        )
    )
    joined = select_with_prefix(old, "old").join(
        select_with_prefix(new, "new"), list(ALERT_KEY), "full"
    )
    return joined.select(
        *ALERT_KEY,
        change_kind.alias("change_kind"),
        old_date,
        new_date,
        "old_overrun_usd",
        "new_overrun_usd",
    ).where(F.col("change_kind").isNotNull())
