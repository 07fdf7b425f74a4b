"""Early-warning model for critical overruns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.config import DEFAULT_BURN, BurnRules
from costline.functions.dates import days_between
from costline.functions.numeric import clamp, zero_if_null, ratio
from costline.models.fitting import fit_predict_logistic, held_out
from costline.operators.fact import get_end_of_day_state

_CUMULATIVE_COLUMNS = ("cumulative_actual_usd", "cumulative_planned_usd")
_STATE_COLUMNS = (
    "overrun_pct",
    "is_critical_overrun",
    *_CUMULATIVE_COLUMNS,
    "days_elapsed",
    "project_start_date",
    "project_end_date",
)
_LOOKBACK_DAYS = (7, 28)


def score_breach_risk(
    fact: DataFrame, horizon_days: int = 14, rules: BurnRules = DEFAULT_BURN
) -> DataFrame:
    """Predict the probability of a critical breach within ``horizon_days``.

    Scores each day that a project ends below critical. ``turns_critical`` is the observed
    outcome, or null if the project stops reporting within the horizon without a breach.
    Only the label uses future data. ``is_test`` projects are excluded from training.
    """
    asc_window = Window.partitionBy("project_id").orderBy("days_elapsed")
    desc_window = Window.partitionBy("project_id").orderBy(F.desc("days_elapsed"))
    overrun = F.col("overrun_pct")
    days_elapsed = F.col("days_elapsed")

    def trailing_overrun(days: int) -> Column:
        totals = F.when(overrun.isNotNull(), F.struct(*_CUMULATIVE_COLUMNS))
        lagged = F.last(totals, True).over(
            asc_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        actual, planned = (
            F.col(name) - zero_if_null(lagged[name]) for name in _CUMULATIVE_COLUMNS
        )
        return clamp(ratio(actual, planned) - 1, -0.5, 0.5)

    next_critical_date = F.min(
        F.when(F.col("is_critical_overrun"), F.col("date"))
    ).over(desc_window)
    outcome = F.when(
        days_between("date", next_critical_date) <= horizon_days, True
    ).when(days_between("date", "project_end_date") >= horizon_days, False)
    trailing_overruns = {
        f"_pace_{days}": trailing_overrun(days) for days in _LOOKBACK_DAYS
    }
    daily_states = (
        get_end_of_day_state(fact, *_STATE_COLUMNS)
        .withColumns({**trailing_overruns, "turns_critical": outcome})
        .where(~F.col("is_critical_overrun") & overrun.isNotNull())
        .withColumn("is_test", held_out("project_start_date"))
    )

    # The longer a project has run, the more days of overspend it takes to use up its margin.
    margin = clamp(rules.critical_above - overrun, 0.0, 0.3)
    features = [
        margin,
        F.sqrt(margin),
        F.log(margin * (days_elapsed + horizon_days) + 0.05),
        F.log(F.least(days_elapsed, F.lit(365))),
        *map(F.col, trailing_overruns),
    ]
    output_cols = ("project_id", "date", "overrun_pct", "is_test", "turns_critical")
    label = F.when(~F.col("is_test"), F.col("turns_critical"))
    return fit_predict_logistic(
        daily_states, output_cols, features, label, "breach_probability"
    )
