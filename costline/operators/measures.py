"""Dashboard measures for any grouping.

Spend measures are defined over :func:`~costline.operators.fact.spend_aggregates`, not over
individual reports. Reports are pre-aggregated once at the finest grain needed, and every
coarser grain is rolled up from that much smaller result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions.columns import alias_columns
from costline.functions.dates import month_label
from costline.functions.labels import (
    CRITICAL,
    HEALTH_CATEGORIES,
    WARNING,
    health_category,
)
from costline.functions.numeric import (
    as_amount,
    overrun_ratio,
    mean_amount,
    zero_if_null,
    ratio,
)
from costline.operators.fact import spend_aggregates
from costline.operators.subtotals import rollup_with_subtotals
from costline.operators.summary import aggregate_by_project
from costline.schemas import REPORT_ORDER
from costline.skew.panel import Panel
from costline.workspace import materialize

# The health KPI card is green when the average score exceeds this threshold.
_HEALTHY_SCORE_THRESHOLD = 85


def _spend_measures() -> dict[str, Column]:
    actual = zero_if_null(F.sum("actual"))
    planned = zero_if_null(F.sum("planned"))
    return {
        "total_actual_spend": as_amount(actual),
        "total_planned_spend": as_amount(planned),
        "budget_variance": as_amount(actual - planned),
        "overall_burn_rate": overrun_ratio(actual, planned),
        "planned_daily_baseline": ratio(planned, F.sum("planned_reports")),
    }


def _alert_measures() -> dict[str, Column]:
    return {
        "critical_alert_count": F.count_if(F.col("alert_type") == CRITICAL),
        "warning_alert_count": F.count_if(F.col("alert_type") == WARNING),
    }


def _project_measure_exprs() -> dict[str, Column]:
    """Return all measure expressions, defined over the output of :func:`aggregate_by_project`."""
    return {
        "project_count": F.count("reports"),
        **_spend_measures(),
        "critical_alert_count": F.count("critical_since"),
        "warning_alert_count": F.count("warning_since"),
        "avg_health_score": mean_amount("health_score"),
    }


def aggregate_spend(master: DataFrame, *dimensions: str) -> DataFrame:
    """Compute actual and planned spend, their variance and ratio, and the mean planned amount.

    ``overall_burn_rate`` is a ratio of sums minus one, so 0 means on budget.
    """
    sums = master.groupBy(*dimensions).agg(*alias_columns(spend_aggregates()))
    return sums.groupBy(*dimensions).agg(*alias_columns(_spend_measures()))


def build_spend_cube(
    master: DataFrame, dimensions: Sequence[str] = ("region", "client", "month")
) -> DataFrame:
    """Compute the :func:`aggregate_spend` measures for every subset of the dimensions.

    ``level`` is the grouping ID: one bit is set per omitted dimension, with the last dimension
    as the lowest bit. It distinguishes a subtotal from a group whose value is null.
    """
    sums = master.groupBy(*dimensions).agg(*alias_columns(spend_aggregates()))
    measures = {"row_count": F.sum("reports"), **_spend_measures()}
    cube = sums.cube(*dimensions).agg(
        F.grouping_id().alias("level"), *alias_columns(measures)
    )
    return cube.select("level", *dimensions, *measures)


def count_alerts_by(alerts: DataFrame, *dimensions: str) -> DataFrame:
    """Count all logged critical and warning alerts, whether or not the project has recovered."""
    return alerts.groupBy(*dimensions).agg(*alias_columns(_alert_measures()))


def rollup_alert_counts(alerts: DataFrame) -> DataFrame:
    """Compute the :func:`count_alerts_by` counts per region and month, per region and in total."""
    with_month = alerts.withColumn("month", month_label("alert_date"))
    return rollup_with_subtotals(with_month, ("region", "month"), **_alert_measures())


def rollup_project_health(
    summary: DataFrame, dimensions: Sequence[str] = ("region", "client")
) -> DataFrame:
    """Compute the unweighted mean health score and project counts per category, with subtotals."""
    category = F.col("_category")
    category_counts = {
        name.lower().replace(" ", "_"): F.count_if(category == name)
        for _, name in reversed(HEALTH_CATEGORIES)
    }
    return rollup_with_subtotals(
        summary.withColumn("_category", health_category("health_score")),
        dimensions,
        project_count=F.count("project_id"),
        avg_health_score=mean_amount("health_score"),
        **category_counts,
        unscored=F.count("project_id") - F.count(category),
    )


def kpi_cards(fact: DataFrame, order: Sequence[str] = REPORT_ORDER) -> DataFrame:
    """Compute the four portfolio KPIs and the state of each KPI card."""

    def card_state(metric: str, colour: str) -> Column:
        return F.when(F.col(metric) > 0, colour).otherwise("green")

    is_healthy = F.coalesce(
        F.col("avg_health_score") > _HEALTHY_SCORE_THRESHOLD, F.lit(False)
    )
    kpis = aggregate_by_project(fact, "health_score", order=order).agg(
        *alias_columns(_project_measure_exprs())
    )
    return kpis.select(
        "critical_alert_count",
        "warning_alert_count",
        "budget_variance",
        "avg_health_score",
        card_state("critical_alert_count", "red").alias("critical_state"),
        card_state("warning_alert_count", "yellow").alias("warning_state"),
        card_state("budget_variance", "red").alias("variance_state"),
        is_healthy.alias("health_is_green"),
    )


def compute_selection_measures(fact: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute all measures for each saved selection of projects.

    The fact table is aggregated to one row per project before the join, so a project's
    reports are summed once rather than once per selection that includes it.
    """
    members = materialize(selections.select("selection_id", "project_id").distinct())
    selected_projects = (
        Panel.of(members).join(aggregate_by_project(fact, "health_score")).rows
    )
    return selected_projects.groupBy("selection_id").agg(
        *alias_columns(_project_measure_exprs())
    )
