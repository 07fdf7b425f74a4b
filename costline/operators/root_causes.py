"""Root cause analysis: decompose each critical project's overrun into additive contributions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.columns import explode_structs, named_struct
from costline.functions.labels import PHASES
from costline.functions.numeric import as_amount, exact, ratio
from costline.functions.ordered import last_sighting
from costline.schemas import (
    ACTUAL_SPEND,
    SHIPPING_DELAY,
    HARDWARE_ACTUAL,
    HARDWARE_PLANNED,
    PLANNED_SPEND,
)

_OTHER_PHASE = "Other"


def _variance_attribution_exprs() -> dict[str, Column]:
    """Build expressions that attribute a report's variance to the first matching cause.

    On an ordinary day the variance is split into hardware and labour (the remainder).
    """
    variance = exact(ACTUAL_SPEND) - exact(PLANNED_SPEND)
    hardware_variance = exact(HARDWARE_ACTUAL) - exact(HARDWARE_PLANNED)
    category = (
        F.when(F.col(PLANNED_SPEND).isNull(), "unplanned")
        .when(F.col("is_spike_day"), "spikes")
        .when(F.col(SHIPPING_DELAY) > 0, "delays")
        .when(hardware_variance.isNull(), "unitemized")
        .otherwise("ordinary")
    )
    return {
        "unplanned": F.when(category == "unplanned", exact(ACTUAL_SPEND)),
        "spikes": F.when(category == "spikes", variance),
        "delays": F.when(category == "delays", variance),
        "unitemized": F.when(category == "unitemized", variance),
        "hardware": F.when(category == "ordinary", hardware_variance),
        "labour": F.when(category == "ordinary", variance - hardware_variance),
    }


def overrun_root_causes(fact: DataFrame) -> DataFrame:
    """Break down each critical project's overrun by ``cause`` and, separately, by ``phase``.

    The causes are ``spikes`` (supply-shock days), ``delays`` (other days with late
    shipping), and ``hardware`` and ``labour`` on ordinary days. Missing data is reported
    separately rather than allocated to those causes: ``unplanned`` is spend reported
    without a plan and ``unitemized`` is variance without a hardware split.

    In each breakdown the contributions sum to the project's ``overrun_usd`` (total actual
    minus total planned spend) and are ranked in descending order. Negative values are savings.
    """
    status = F.col("deployment_status")
    phase = F.when(status.isin([name for _, name in PHASES]), status).otherwise(
        _OTHER_PHASE
    )
    cause_aggregates = [
        named_struct(cause=F.lit(cause), usd=F.sum(variance), reports=F.count(variance))
        for cause, variance in _variance_attribution_exprs().items()
    ]
    phase_totals = fact.groupBy("project_id", phase.alias("phase")).agg(
        F.array(*cause_aggregates).alias("_causes"),
        F.count("*").alias("_phase_reports"),
        last_sighting("is_critical_overrun").alias("_flag"),
    )
    phase_cause_totals = (
        phase_totals.withColumn(
            "_flag", F.max("_flag").over(Window.partitionBy("project_id"))
        )
        .where(F.col("_flag.value"))
        .select("project_id", "phase", "_phase_reports", F.inline("_causes"))
        .where(F.col("reports") > 0)
    )
    breakdowns = [
        named_struct(breakdown=F.lit(dimension), contributor=dimension)
        for dimension in ("cause", "phase")
    ]
    is_phase_breakdown = F.col("breakdown") == "phase"
    contributions = (
        phase_cause_totals.select("*", explode_structs(*breakdowns))
        .groupBy("project_id", "breakdown", "contributor")
        .agg(
            F.sum("usd").alias("usd"),
            F.when(is_phase_breakdown, F.max("_phase_reports"))
            .otherwise(F.sum("reports"))
            .alias("reports"),
        )
    )
    breakdown_window = Window.partitionBy("project_id", "breakdown")
    rank = F.row_number().over(breakdown_window.orderBy(F.desc("usd"), "contributor"))
    total_overrun = F.sum("usd").over(breakdown_window)
    return contributions.select(
        "project_id",
        "breakdown",
        rank.cast("long").alias("contribution_rank"),
        "contributor",
        "reports",
        as_amount("usd").alias("contribution_usd"),
        ratio("usd", total_overrun).alias("share_of_overrun"),
        as_amount(total_overrun).alias("overrun_usd"),
    )
