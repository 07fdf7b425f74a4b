"""Compare reported spend with the catalogue schedule and approved budget revisions."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.burn import dollar_gap, projected_spend
from costline.functions.columns import map_lookup, alias_columns, named_struct
from costline.functions.dates import days_between, days_spanned
from costline.functions.labels import PHASES
from costline.functions.numeric import (
    as_amount,
    clamp,
    exact_sum,
    overrun_ratio,
    finite,
    mean_amount,
    zero_if_null,
    ratio,
    round_to,
    to_cents,
)
from costline.functions.ordered import last_known
from costline.operators.fact import aggregate_daily_spend, project_days
from costline.operators.schedule import planned_phases, scheduled_projects
from costline.schemas import ACTUAL_SPEND


def _join_actuals_to_plan(
    master: DataFrame, catalogue: DataFrame, **aggregates: Column
) -> DataFrame:
    """Join each scheduled project's spend to date with its total budget and elapsed timeline."""
    actuals = master.groupBy("project_id").agg(
        F.max("date").alias("as_of_date"),
        to_cents(exact_sum(ACTUAL_SPEND)).alias("spent_usd"),
        *alias_columns(aggregates),
    )
    total_budget = F.col("planned_daily_budget") * F.col("planned_days")
    elapsed_fraction = days_spanned("start_date", "as_of_date") / F.col("planned_days")
    return actuals.join(scheduled_projects(catalogue), "project_id").withColumns(
        {
            "total_budget_usd": round_to(total_budget, 2),
            "pct_timeline_elapsed": round_to(clamp(elapsed_fraction, 0.0, 1.0), 4),
        }
    )


def forecast_at_completion(master: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Extrapolate each project's spend to its planned end date.

    The fact table only projects to the last reported day, which gives no forecast
    for a project that is still running.
    """
    projection = projected_spend("spent_usd", "pct_timeline_elapsed")
    return _join_actuals_to_plan(master, catalogue).select(
        "project_id",
        "as_of_date",
        "spent_usd",
        "planned_days",
        "total_budget_usd",
        "pct_timeline_elapsed",
        projection.alias("projected_final_spend_usd"),
        dollar_gap(projection, "total_budget_usd").alias("projected_overrun_usd"),
    )


def compute_earned_value(master: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each project's earned value and its cost and schedule performance indices.

    Comparing spend with plan misses projects that spend on budget but make no progress.
    Earned value is the share of the budget planned up to the midpoint of the last
    reported phase. An index below 1 means over cost or behind schedule.
    """
    midpoints = {
        phase: (start + end) / 2 for (start, phase), (end, _) in pairwise(PHASES)
    }
    final_progress, final_phase = PHASES[-1]
    progress = last_known(
        map_lookup("deployment_status", {**midpoints, final_phase: final_progress})
    )
    total_budget = F.col("total_budget_usd")
    planned_value = round_to(total_budget * F.col("pct_timeline_elapsed"), 2)
    earned_value = round_to(total_budget * F.col("_finished"), 2)
    return _join_actuals_to_plan(master, catalogue, _finished=progress).select(
        "project_id",
        "as_of_date",
        "total_budget_usd",
        "spent_usd",
        planned_value.alias("planned_value_usd"),
        earned_value.alias("earned_value_usd"),
        ratio(earned_value, "spent_usd").alias("cost_performance"),
        ratio(earned_value, planned_value).alias("schedule_performance"),
    )


def compute_budget_runway(
    master: DataFrame, catalogue: DataFrame, pace_days: int = 30
) -> DataFrame:
    """Compute each project's runway in days and whether its budget runs out before the planned end.

    The burn rate is the mean spend over the days reported in the project's last ``pace_days``.
    A project with remaining budget and a zero burn rate has a null runway and does not run out.
    """
    age_days = days_between(
        "date", F.max("date").over(Window.partitionBy("project_id"))
    )
    daily_spend = aggregate_daily_spend(master).withColumns(
        {ACTUAL_SPEND: as_amount("actual"), "_age": age_days}
    )
    burn_rate = mean_amount(F.when(F.col("_age") < pace_days, F.col(ACTUAL_SPEND)))
    remaining_budget = dollar_gap("total_budget_usd", "spent_usd")
    runway = F.when(remaining_budget <= 0, 0.0).otherwise(
        ratio(remaining_budget, "daily_pace_usd")
    )
    days_left = F.greatest(days_between("as_of_date", "end_date") - 1, F.lit(0))
    return (
        _join_actuals_to_plan(daily_spend, catalogue, daily_pace_usd=burn_rate)
        .where(F.col("total_budget_usd") > 0)
        .select(
            "project_id",
            "as_of_date",
            remaining_budget.alias("remaining_usd"),
            "daily_pace_usd",
            runway.alias("runway_days"),
            days_left.alias("planned_days_left"),
            (
                dollar_gap(days_left * F.col("daily_pace_usd"), remaining_budget) > 0
            ).alias("runs_out"),
        )
    )


def compute_phase_slippage(master: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the actual start, slippage and spend of each planned phase for projects with reports."""
    status = F.col("deployment_status")
    # Map unknown labels to a single key, capping each project's map at len(PHASES) + 1 entries.
    phase = F.when(status.isin([name for _, name in PHASES]), status).otherwise("")
    daily_spend = master.groupBy("project_id", phase.alias("phase"), "date").agg(
        exact_sum(ACTUAL_SPEND).alias("actual")
    )
    phase_metrics = named_struct(
        start=F.min("date"), days=F.count("*"), actual=F.sum("actual")
    )
    reported_phases = (
        daily_spend.groupBy("project_id", "phase")
        .agg(phase_metrics.alias("figures"))
        .groupBy("project_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("phase", "figures"))).alias(
                "_by_phase"
            )
        )
    )
    phase_actuals = F.try_element_at("_by_phase", F.col("planned_phase"))
    return (
        planned_phases(catalogue)
        .join(reported_phases, "project_id")
        .withColumns(
            {
                "reported_start": phase_actuals["start"],
                "reported_days": zero_if_null(phase_actuals["days"]),
                "actual_usd": as_amount(phase_actuals["actual"]),
                "slip_days": days_between("planned_start", phase_actuals["start"]),
            }
        )
        .drop("_by_phase")
    )


def rebaselined_burn(
    master: DataFrame, catalogue: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Compute each project's burn against the budget in effect on each reported day.

    Reports always carry the original plan, so an approved increase appears as an overrun
    in the fact table. The as-of join unions revisions with daily spend and forward-fills
    them per project, which avoids joining every day to every revision.
    """
    revision = named_struct(revision_id="revision_id", budget="planned_daily_budget")
    effective_revisions = (
        revisions.where(F.col("effective_date").isNotNull())
        .where(finite("planned_daily_budget").isNotNull())
        .groupBy("project_id", F.col("effective_date").alias("date"))
        .agg(
            F.max_by(revision, F.struct("approved_at", "revision_id")).alias(
                "_revision"
            )
        )
    )
    timeline = aggregate_daily_spend(master).unionByName(
        effective_revisions, allowMissingColumns=True
    )
    cumulative_window = project_days().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    original_budgets = catalogue.select(
        "project_id", finite("planned_daily_budget").alias("_original")
    )
    daily_burn = (
        timeline.withColumn(
            "_revision", F.last("_revision", ignorenulls=True).over(cumulative_window)
        )
        .where(F.col("reports").isNotNull())
        .join(original_budgets, "project_id", "left")
        .withColumn("budget_usd", F.coalesce("_revision.budget", "_original"))
    )
    return daily_burn.select(
        "project_id",
        "date",
        "_revision.revision_id",
        "budget_usd",
        as_amount("actual").alias("actual_usd"),
        as_amount(exact_sum("budget_usd").over(cumulative_window)).alias(
            "cumulative_budget_usd"
        ),
        as_amount(F.sum("actual").over(cumulative_window)).alias(
            "cumulative_actual_usd"
        ),
    ).withColumn(
        "overrun", overrun_ratio("cumulative_actual_usd", "cumulative_budget_usd")
    )
