"""Forecast daily spend from the plan and each project's historical deviation from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.dates import days_between
from costline.functions.numeric import clamp, ratio
from costline.models.fitting import fit_predict_ridge
from costline.operators.cleaning import usable_reports
from costline.schemas import ACTUAL_SPEND, PLANNED_SPEND

_HALF_LIVES_DAYS = (10, 60)

# Clip each day's relative deviation from plan, so that shocks and data entry
# errors do not bias the forecast away from the typical day.
_EXCESS_CLIP_LIMIT = 0.3


def forecast_daily_spend(
    raw: DataFrame, horizon_days: int = 28, min_history_days: int = 14
) -> DataFrame:
    """Forecast the last ``horizon_days`` of each active project, alongside its actual spend.

    A single regression across all projects predicts daily excess over plan from the
    project's short- and long-term average excess and from how far that day's plan deviates
    from its average. It is trained on the same task shifted back by one horizon, so
    actual spend after the cutoff cannot leak into the forecast.
    """
    reports = usable_reports(raw).where(
        (F.col(PLANNED_SPEND) > 0) & (F.col(ACTUAL_SPEND) >= 0)
    )
    age_days = days_between("date", reports.agg(F.max("date")).scalar())
    excess = clamp(
        ratio("actual_usd", "planned_usd") - 1, -_EXCESS_CLIP_LIMIT, _EXCESS_CLIP_LIMIT
    )
    daily_spend = (
        reports.groupBy("project_id", "date")
        .agg(
            F.sum(PLANNED_SPEND).alias("planned_usd"),
            F.sum(ACTUAL_SPEND).alias("actual_usd"),
            F.log(F.avg(PLANNED_SPEND)).alias("_plan_level"),
        )
        .withColumn("_horizons_back", F.explode(F.lit([1, 2])))
        .withColumns(
            {
                "_age": age_days - F.col("_horizons_back") * horizon_days,
                "_excess": excess,
            }
        )
        .where(F.col("_age") >= -horizon_days)
    )

    in_history = F.col("_age") >= 0
    cutoff_window = Window.partitionBy("project_id", "_horizons_back")

    def ewma(col_name: str, half_life: int) -> Column:
        weight = F.when(in_history, F.pow(0.5, F.col("_age") / half_life))
        return ratio(
            F.sum(weight * F.col(col_name)).over(cutoff_window),
            F.sum(weight).over(cutoff_window),
        )

    excess_ewmas = {
        f"_excess_{half_life}": ewma("_excess", half_life)
        for half_life in _HALF_LIVES_DAYS
    }
    plan_deviation = F.col("_plan_level") - ewma("_plan_level", _HALF_LIVES_DAYS[-1])
    target_days = daily_spend.withColumns(
        {
            **excess_ewmas,
            "_plan_surprise": clamp(plan_deviation, -0.15, 0.15),
            "_history_days": F.count_if(in_history).over(cutoff_window),
        }
    ).where(~in_history & (F.col("_history_days") >= min_history_days))

    output_cols = ("project_id", "date", "planned_usd", "actual_usd")
    is_training = F.col("_horizons_back") > 1
    predictions = fit_predict_ridge(
        target_days,
        keep=(*output_cols, "_horizons_back"),
        features=[F.col(name) for name in (*excess_ewmas, "_plan_surprise")],
        label=F.when(is_training, F.col("_excess")),
        name="_excess",
    )
    factor = 1 + clamp("_excess", -_EXCESS_CLIP_LIMIT, _EXCESS_CLIP_LIMIT)
    forecast = (F.col("planned_usd") * factor).alias("forecast_usd")
    return predictions.where(~is_training).select(*output_cols, forecast)
