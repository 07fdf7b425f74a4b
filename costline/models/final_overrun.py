"""Predict a project's final overrun from its first month of data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions.columns import alias_columns
from costline.functions.numeric import clamp, overrun_ratio
from costline.functions.ordered import last_known
from costline.models.fitting import fit_predict_ridge, held_out
from costline.schemas import ACTUAL_SPEND, SHIPPING_DELAY, PLANNED_SPEND

# Clip overruns in features and labels, so that outliers from bad plans do not dominate the fit.
_OVERRUN_CLIP_LIMIT = 0.3


def _clip_overrun(overrun: Column | str) -> Column:
    return clamp(overrun, -_OVERRUN_CLIP_LIMIT, _OVERRUN_CLIP_LIMIT)


def forecast_final_overrun(
    fact: DataFrame, early_days: int = 30, min_duration_days: int = 60
) -> DataFrame:
    """Return early, final and predicted overrun for projects of at least ``min_duration_days``.

    Features use only the first ``early_days`` and no columns that leak the final
    outcome. ``is_test`` projects are excluded from training.
    """
    days_elapsed = F.col("days_elapsed")

    def when_early(value: Column) -> Column:
        return F.when(days_elapsed <= early_days, value)

    non_spike_excess = F.when(
        ~F.coalesce("is_spike_day", F.lit(False)),
        _clip_overrun(overrun_ratio(ACTUAL_SPEND, PLANNED_SPEND)),
    )
    feature_aggs = {
        "_ordinary_excess": F.avg(when_early(non_spike_excess)),
        "_recent_excess": F.avg(
            when_early(F.when(days_elapsed > early_days / 2, non_spike_excess))
        ),
        "_spike_share": F.avg(when_early(F.col("is_spike_day").cast("double"))),
        "_unplanned_share": F.avg(
            when_early(F.when(F.col(PLANNED_SPEND) > 0, 0.0).otherwise(1.0))
        ),
        "_delay": F.avg(when_early(clamp(SHIPPING_DELAY, 0.0, 10.0))),
    }
    projects = (
        fact.where(F.col("project_duration_days") >= min_duration_days)
        .groupBy("project_id")
        .agg(
            F.bool_or(held_out("project_start_date")).alias("is_test"),
            last_known(when_early(F.col("overrun_pct"))).alias("early_overrun"),
            last_known("overrun_pct").alias("final_overrun"),
            *alias_columns(feature_aggs),
        )
        .where(F.col("early_overrun").isNotNull())
    )
    output_cols = ("project_id", "is_test", "early_overrun", "final_overrun")
    features = [_clip_overrun("early_overrun"), *map(F.col, feature_aggs)]
    label = F.when(~F.col("is_test"), _clip_overrun("final_overrun"))
    return fit_predict_ridge(
        projects, output_cols, features, label, "predicted_overrun"
    )
