"""The daily fact table and its aggregations to one row per project and day.

A project may send any number of reports per day, but its number of days is bounded.
At daily grain, even the largest project fits in a single window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from costline.config import DEFAULT_BURN, DEFAULT_CLEANING, BurnRules, CleaningRules
from costline.functions import burn
from costline.functions.columns import alias_columns
from costline.functions.numeric import exact_sum
from costline.functions.ordered import last_row_value
from costline.operators.master import build_master, build_master_panel
from costline.schemas import ACTUAL_SPEND, SHIPPING_DELAY, INTAKE_KEY, PLANNED_SPEND
from costline.skew.panel import Panel


def add_burn_metrics(master: DataFrame, rules: BurnRules = DEFAULT_BURN) -> DataFrame:
    """Add burn rate, overrun, alert flags, projected final spend and health to each report."""
    rate = burn.burn_rate("cumulative_actual_usd", "cumulative_planned_usd")
    projection = burn.projected_spend("cumulative_actual_usd", "pct_timeline_elapsed")
    with_rates = master.withColumns(
        {"burn_rate_pct": rate, "overrun_pct": burn.overrun(rate)}
    )
    return with_rates.withColumns(
        {
            "is_critical_overrun": burn.is_critical("overrun_pct", rules),
            "is_warning_overrun": burn.is_warning("overrun_pct", rules),
            "projected_final_spend_usd": projection,
            "projected_overrun_usd": burn.dollar_gap(projection, "total_planned_usd"),
            "health_score": burn.health_score("overrun_pct", SHIPPING_DELAY, rules),
        }
    )


def build_fact_panel(
    reports: Panel,
    cleaning_rules: CleaningRules = DEFAULT_CLEANING,
    burn_rules: BurnRules = DEFAULT_BURN,
) -> Panel:
    """Transform a report panel into fact rows. Other columns pass through."""
    master = build_master_panel(reports, cleaning_rules)
    return master.transform(lambda df: add_burn_metrics(df, burn_rules))


def build_fact(
    raw: DataFrame,
    key_columns: Sequence[str] = INTAKE_KEY,
    cleaning_rules: CleaningRules = DEFAULT_CLEANING,
    burn_rules: BurnRules = DEFAULT_BURN,
) -> DataFrame:
    """Build the daily fact table from raw reports."""
    return add_burn_metrics(build_master(raw, key_columns, cleaning_rules), burn_rules)


def spend_aggregates() -> dict[str, Column]:
    """Return additive report aggregates that roll up losslessly to any coarser grain."""
    return {
        "reports": F.count("*"),
        "planned_reports": F.count(PLANNED_SPEND),
        "planned": exact_sum(PLANNED_SPEND),
        "actual": exact_sum(ACTUAL_SPEND),
    }


def aggregate_daily_spend(master: DataFrame) -> DataFrame:
    """Compute :func:`spend_aggregates` per project and report date."""
    return master.groupBy("project_id", "date").agg(*alias_columns(spend_aggregates()))


def get_end_of_day_state(fact: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each project's last report of each day."""
    last_values = {name: last_row_value(name, INTAKE_KEY) for name in columns}
    return fact.groupBy("project_id", "date").agg(*alias_columns(last_values))


def project_days() -> WindowSpec:
    """Return a per-project window ordered by date, for tables with one row per project and day."""
    return Window.partitionBy("project_id").orderBy("date")
