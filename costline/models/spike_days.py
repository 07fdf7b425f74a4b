"""Detect supply-shock days from reported metrics, for sources that do not flag them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions.numeric import clamp, ratio
from costline.models.fitting import fit_predict_logistic, held_out
from costline.operators.cleaning import build_report_panel
from costline.operators.costs import LONG_DELAY_DAYS
from costline.schemas import (
    ACTUAL_SPEND,
    SHIPPING_DELAY,
    HARDWARE_ACTUAL,
    HARDWARE_PLANNED,
    PLANNED_SPEND,
)

# Actual-to-planned log ratios beyond this limit are treated as data entry errors, not shocks.
_MAX_ABS_LOG_RATIO = 1.2


def _log_ratio(actual: str, planned: str) -> Column:
    value = F.log(ratio(actual, planned))
    return F.when(F.abs(value) < _MAX_ABS_LOG_RATIO, value)


def score_spike_days(raw: DataFrame) -> DataFrame:
    """Predict the probability that each report describes a supply shock.

    A shock appears as spend above the *project's own* average, often together with
    a long shipping delay. ``is_test`` rows are excluded from training.
    """
    signals = {
        "_over_plan": _log_ratio(ACTUAL_SPEND, PLANNED_SPEND),
        "_over_hardware_plan": _log_ratio(HARDWARE_ACTUAL, HARDWARE_PLANNED),
        "_level": F.log(ACTUAL_SPEND),
    }
    reports = (
        build_report_panel(raw)
        .with_columns({**signals, "is_test": held_out("date")})
        .with_aggregates({f"_usual{name}": F.avg(name) for name in signals})
        .rows
    )
    over_plan, over_hardware_plan, spend_level = (
        clamp(F.col(name) - F.col(f"_usual{name}"), -0.5, 0.5) for name in signals
    )
    features = [
        F.coalesce(over_plan, over_hardware_plan, spend_level),
        over_hardware_plan,
        spend_level,
        over_plan.isNull(),
        F.col(SHIPPING_DELAY) >= LONG_DELAY_DAYS,
        clamp(SHIPPING_DELAY, 0.0, 10.0),
    ]
    output_cols = ("report_id", "project_id", "date", "is_spike_day", "is_test")
    label = F.when(~F.col("is_test"), F.col("is_spike_day"))
    return fit_predict_logistic(
        reports, output_cols, features, label, "spike_probability"
    )
