"""Alert lifecycle analysis and backtesting of alternative thresholds."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.columns import alias_columns, explode_structs, named_struct
from costline.functions.dates import days_between, format_iso_date, month_label
from costline.functions.labels import CRITICAL, ON_TRACK, WARNING, budget_status
from costline.functions.numeric import zero_if_null
from costline.functions.ordered import last_sighting, last_row_value
from costline.operators.fact import get_end_of_day_state, project_days
from costline.operators.summary import aggregate_by_project
from costline.schemas import REPORT_ORDER
from costline.skew.quantiles import quantile, rank_values
from costline.workspace import materialize, spool


def breach_episodes(fact: DataFrame) -> DataFrame:
    """Return one row per run of consecutive reported days that a project ended in breach.

    An episode ends only on a reported day within budget; gaps in reporting do not end it.
    """
    daily_states = get_end_of_day_state(
        fact, "overrun_pct", "is_critical_overrun", "is_warning_overrun"
    )
    in_breach = F.col("is_critical_overrun") | F.col("is_warning_overrun")
    # Gaps and islands: the running count of within-budget days is constant within an episode.
    with_episode_ids = daily_states.withColumns(
        {
            "_spell": F.count_if(~in_breach).over(project_days()),
            "_next_date": F.lead("date").over(project_days()),
        }
    )
    return (
        with_episode_ids.where(in_breach)
        .groupBy("project_id", "_spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("breach_days"),
            F.count_if("is_critical_overrun").alias("critical_days"),
            F.max("overrun_pct").alias("peak_overrun_pct"),
            F.min_by("date", F.struct(-F.col("overrun_pct"), "date")).alias(
                "peak_date"
            ),
            F.max_by("_next_date", "date").alias("recovered_date"),
        )
        .drop("_spell")
    )


def alert_standing(fact: DataFrame) -> DataFrame:
    """Classify each logged alert as active, escalated, eased or resolved."""
    daily_statuses = fact.groupBy(
        "project_id", budget_status().alias("alert_type"), "date"
    ).agg(
        last_sighting(budget_status()).alias("_status"),
        last_sighting("overrun_pct").alias("_overrun"),
    )
    status_summary = daily_statuses.groupBy("project_id", "alert_type").agg(
        F.min("date").alias("_first_date"),
        F.max("date").alias("last_flagged_date"),
        F.count("*").alias("flagged_days"),
        F.max("_status").alias("_status"),
        F.max("_overrun").alias("_overrun"),
    )
    project_window = Window.partitionBy(
        "project_id"
    )  # At most three rows, one per status.
    with_current_status = status_summary.withColumns(
        {
            name: F.max(name).over(project_window)["value"]
            for name in ("_status", "_overrun")
        }
    )
    current_status = F.col("_status")
    alert_state = (
        F.when(current_status == F.col("alert_type"), "active")
        .when(current_status == CRITICAL, "escalated")
        .when(current_status == WARNING, "eased")
        .otherwise("resolved")
    )
    return with_current_status.where(F.col("alert_type") != ON_TRACK).select(
        "alert_type",
        "project_id",
        format_iso_date("_first_date").alias("alert_date"),
        alert_state.alias("standing"),
        F.col("_overrun").alias("current_overrun_pct"),
        "last_flagged_date",
        "flagged_days",
    )


def alert_escalation(fact: DataFrame) -> DataFrame:
    """Summarize per region how often warnings preceded critical breaches, with median lead time."""
    warning_date = F.col("warning_since")
    critical_date = F.col("critical_since")
    projects = aggregate_by_project(fact, "region").withColumn(
        "notice",
        F.when(warning_date < critical_date, days_between(warning_date, critical_date)),
    )
    count_aggs = {
        "project_count": F.count("*"),
        "never_alerted": F.count_if(warning_date.isNull() & critical_date.isNull()),
        "warning_only": F.count_if(warning_date.isNotNull() & critical_date.isNull()),
        "warned_first": F.count("notice"),
        "critical_unwarned": F.count_if(
            critical_date.isNotNull() & F.col("notice").isNull()
        ),
    }
    return (
        rank_values(projects, ("region",), "notice", **count_aggs)
        .rows.groupBy("region")
        .agg(
            *[F.sum(name).alias(name) for name in count_aggs],
            quantile("notice", 0.5).alias("median_notice_days"),
        )
    )


def status_transitions(fact: DataFrame) -> DataFrame:
    """Count projects by status transition between consecutive month ends."""
    month_ends = fact.groupBy("project_id", F.trunc("date", "month").alias("date")).agg(
        last_row_value(budget_status()).alias("to_status")
    )
    transitions = month_ends.withColumns(
        {
            "from_status": F.lag("to_status").over(project_days()),
            "_previous_month": F.lag("date").over(project_days()),
        }
    )
    transition_counts = (
        transitions.where(F.add_months("_previous_month", 1) == F.col("date"))
        .groupBy(month_label("date").alias("month"), "from_status", "to_status")
        .agg(F.count("*").alias("project_count"))
    )
    from_status_total = F.sum("project_count").over(
        Window.partitionBy("month", "from_status")
    )
    return transition_counts.withColumn(
        "share", F.col("project_count") / from_status_total
    )


def threshold_sweep(
    fact: DataFrame, policies: DataFrame, batch_size: int = 200
) -> DataFrame:
    """Backtest candidate threshold pairs, returning alert counts and median days to alert.

    The thresholds split overrun values into buckets, and each policy classifies all rows in
    a bucket the same way. The history is therefore scanned once per batch and pre-aggregated
    by project and bucket before the join to the policies, each of which covers a range of
    buckets. Policies are broadcast, so long lists are split into batches of about ``batch_size``.
    """
    num_batches = math.ceil(policies.count() / batch_size)
    if num_batches <= 1:
        return _evaluate_policies(fact, policies)
    history = spool(
        fact.select("project_id", "overrun_pct", "days_elapsed", *REPORT_ORDER)
    )
    batches = materialize(policies).randomSplit([1.0] * num_batches, seed=1)
    return reduce(
        DataFrame.union, (_evaluate_policies(history, batch) for batch in batches)
    )


def _evaluate_policies(fact: DataFrame, policies: DataFrame) -> DataFrame:
    threshold_pairs = policies.select("warning_above", "critical_above").collect()
    thresholds = F.lit(
        sorted({value for pair in threshold_pairs for value in pair})
    ).cast("array<double>")
    bucket = F.size(
        F.filter(thresholds, lambda threshold: threshold < F.col("overrun_pct"))
    )
    bucket_stats = fact.groupBy("project_id", bucket.alias("_band")).agg(
        F.count("*").alias("flagged_rows"),
        F.min("days_elapsed").alias("_first_day"),
        F.max(F.struct(*REPORT_ORDER)).alias("_last_report"),
    )
    final_report = F.max("_last_report").over(Window.partitionBy("project_id"))
    bucket_stats = bucket_stats.withColumn(
        "_ends_here", F.col("_last_report") == final_report
    )

    rules = policies.select(
        "policy_id",
        explode_structs(
            named_struct(
                alert_type=F.lit(CRITICAL),
                _above="critical_above",
                _up_to=F.lit(float("inf")),
            ),
            named_struct(
                alert_type=F.lit(WARNING),
                _above="warning_above",
                _up_to="critical_above",
            ),
        ),
    )
    rule_key = ("policy_id", "alert_type")
    rule_buckets = (
        rules.select("*", F.posexplode(thresholds).alias("_index", "_floor"))
        .where(
            (F.col("_floor") >= F.col("_above")) & (F.col("_floor") < F.col("_up_to"))
        )
        .select(*rule_key, (F.col("_index") + 1).alias("_band"))
    )
    alerts = (
        bucket_stats.join(F.broadcast(rule_buckets), "_band")
        .groupBy("project_id", *rule_key)
        .agg(
            F.sum("flagged_rows").alias("flagged_rows"),
            F.min("_first_day").alias("_first_day"),
            F.bool_or("_ends_here").alias("_ends_here"),
        )
    )
    count_aggs = {
        "flagged_rows": F.sum("flagged_rows"),
        "alert_count": F.count("*"),
        "still_flagged": F.count_if("_ends_here"),
    }
    rule_stats = (
        rank_values(alerts, rule_key, "_first_day", **count_aggs)
        .rows.groupBy(*rule_key)
        .agg(
            *[F.sum(name).alias(name) for name in count_aggs],
            quantile("_first_day", 0.5).alias("median_days_to_alert"),
        )
    )
    return rules.join(rule_stats, list(rule_key), "left").select(
        *rule_key,
        *alias_columns({name: zero_if_null(name) for name in count_aggs}),
        "median_days_to_alert",
    )
