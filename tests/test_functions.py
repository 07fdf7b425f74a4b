from datetime import date, datetime
from decimal import Decimal
from math import copysign, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from costline.config import BurnRules
from costline.functions import burn, dates, labels, numeric, text


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to each value or argument tuple in a list."""

    def apply(func, inputs, data_type="double"):
        arg_tuples = [
            value if isinstance(value, tuple) else (value,) for value in inputs
        ]
        exprs = [
            func(*[F.lit(value).cast(data_type) for value in args])
            for args in arg_tuples
        ]
        return list(spark.range(1).select(*exprs).first())

    return apply


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_rounding_matches_numpy_on_ties(spark, decimals):
    df = spark.range(-20_000, 20_000).select((F.col("id") / 1000).alias("value"))
    pdf = df.withColumn("rounded", numeric.round_to("value", decimals)).toPandas()
    np.testing.assert_array_equal(pdf.rounded, np.round(pdf.value, decimals))


def test_rounding_never_returns_negative_zero(evaluate):
    [zero] = evaluate(lambda value: numeric.round_to(value, 2), [-0.001])
    assert copysign(1, zero) == 1


def test_non_finite_values_become_null(evaluate):
    assert evaluate(numeric.finite, [-1.5, nan, inf, -inf, None]) == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_decimal_amounts_have_scale_six_and_support_large_values(evaluate):
    amounts = evaluate(numeric.exact, [0.1 + 0.2, -2.0000004, 5e15, None])
    assert amounts == [Decimal("0.3"), Decimal(-2), Decimal("5e15"), None]


def test_sum_amounts_preserves_precision_with_large_values(spark):
    amounts_df = spark.range(1).select(
        F.explode(F.lit([9e15, 0.01, -9e15])).alias("amount")
    )
    assert amounts_df.agg(numeric.sum_amounts("amount")).first()[0] == 0.01


def test_parse_day_accepts_only_valid_iso_dates(evaluate):
    valid = ["2024-02-29", "1970-01-01"]
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 ",
        "2024-01-05\n",
        "20240105",
        "0000-01-01",
        None,
    ]
    parsed = evaluate(dates.parse_day, valid + invalid, "string")
    assert parsed == [date(2024, 2, 29), date(1970, 1, 1)] + [None] * len(invalid)


def test_weeks_start_on_monday(evaluate):
    days = ["2024-12-29", "2024-12-30", "2025-01-05"]
    expected = [date(2024, 12, 23), date(2024, 12, 30), date(2024, 12, 30)]
    assert evaluate(dates.week_start, days, "date") == expected


def test_clock_micros_ignores_daylight_saving_time(evaluate):
    timestamps = ["2024-03-10 02:30:00.000001", "1969-12-31 23:59:59"]
    since_epoch = [
        datetime.fromisoformat(ts) - datetime(1970, 1, 1) for ts in timestamps
    ]
    expected = [delta // datetime.resolution for delta in since_epoch]
    assert evaluate(dates.clock_micros, timestamps, "timestamp_ntz") == expected


def test_region_labels_are_trimmed_of_unicode_whitespace(evaluate):
    padded = [
        "\t emea \n",
        "\N{NO-BREAK SPACE}süd  ost\N{IDEOGRAPHIC SPACE}",
        " ",
        None,
    ]
    assert evaluate(text.tidy_region, padded, "string") == [
        "EMEA",
        "SÜD  OST",
        None,
        None,
    ]


def test_number_formatting_avoids_scientific_notation_and_rounds_half_even(evaluate):
    dollars = evaluate(text.whole_dollar_text, [66.5, 67.5, 123456789012.4, -0.2, None])
    assert dollars == ["66", "68", "123,456,789,012", "0", None]
    percents = evaluate(
        labels.overrun_label, [3.6, 3.0, -0.4, -0.0, 100.0, 2.5e7, None]
    )
    assert percents == ["3.6%", "3%", "-0.4%", "0%", "100%", "25000000%", None]


# Planned and actual spend to date, elapsed timeline fraction and total plan, then expected metrics.
@pytest.mark.parametrize(
    ("planned", "spent", "elapsed", "total", "overrun", "projected_overrun", "health"),
    [
        (692880.27, 717769.74, 1.0, 692880.27, 0.0359, 24889.47, 89.2),
        (760510.79, 782697.80, 1.0, 760510.79, 0.0292, 22187.01, 91.2),
        (1409912.36, 1449377.69, 1.0, 1409912.36, 0.0280, 39465.33, 91.6),
        (741304.08, 760787.99, 1.0, 741304.08, 0.0263, 19483.91, 92.1),
        (1220179.69, 1248466.30, 1.0, 1220179.69, 0.0232, 28286.61, 93.0),
        (836104.43, 853993.94, 1.0, 836104.43, 0.0214, 17889.51, 93.6),
        (1045972.01, 1067561.29, 1.0, 1045972.01, 0.0206, 21589.28, 93.8),
        (5190.12, 5770.41, 0.0049, 1045972.01, 0.1118, 131662.68, 66.5),
        (12664.32, 13327.37, 0.0152, 836104.43, 0.0524, 40696.23, 84.3),
        (26522.35, 28196.70, 0.0357, 741304.08, 0.0631, 48519.45, 81.1),
        (17447.87, 18668.02, 0.0253, 692880.27, 0.0699, 44986.13, 79.0),
        (132120.65, 139407.99, 0.0943, 1409912.36, 0.0552, 68433.24, 83.4),
    ],
)
def test_burn_metrics_match_worked_examples(
    evaluate, planned, spent, elapsed, total, overrun, projected_overrun, health
):
    def compute_metrics(planned, spent, elapsed, total):
        overrun_ratio = burn.overrun(burn.burn_rate(spent, planned))
        projected_overrun_usd = burn.dollar_gap(
            burn.projected_spend(spent, elapsed), total
        )
        return F.array(
            overrun_ratio,
            projected_overrun_usd,
            burn.health_score(overrun_ratio, F.lit(0.0)),
        )

    actual = evaluate(compute_metrics, [(planned, spent, elapsed, total)])
    assert actual == [[overrun, projected_overrun, health]]


def test_thresholds_apply_to_rounded_overrun(evaluate):
    def compute_status(spent):
        overrun_ratio = burn.overrun(burn.burn_rate(spent, F.lit(100_000)))
        return labels.budget_status(
            burn.is_critical(overrun_ratio), burn.is_warning(overrun_ratio)
        )

    spent = [105_000, 105_004, 105_010, 110_000, 110_004, 110_010, None]
    expected = [
        "ON TRACK",
        "ON TRACK",
        "WARNING",
        "WARNING",
        "WARNING",
        "CRITICAL",
        "ON TRACK",
    ]
    assert evaluate(compute_status, spent) == expected


def test_division_by_zero_returns_null(evaluate):
    assert evaluate(burn.burn_rate, [(5, 0), (0, 0)]) == [None, None]
    assert evaluate(burn.projected_spend, [(5, 0)]) == [None]


def test_health_score_caps_penalties_and_propagates_nulls(evaluate):
    inputs = [(-0.2, 0), (0.1, 3), (0.5, 14), (0, -5), (0, None), (None, 0)]
    assert evaluate(burn.health_score, inputs) == [100, 64, 20, 110, None, None]


def test_labels_change_at_threshold_boundaries(evaluate):
    phases = evaluate(labels.deployment_phase, [-0.1, 0.0999, 0.10, 0.9999, 1.0])
    assert phases == [
        "Planning",
        "Planning",
        "Hardware Procurement",
        "Monitoring",
        "Closed",
    ]
    categories = evaluate(labels.health_category, [90, 89.9, 75, 60, 59.9, None])
    assert categories == ["Excellent", "Good", "Good", "At Risk", "Critical", None]
    bands = evaluate(labels.overrun_band, [4.9, 5, 10, 10.1, None])
    assert bands == ["green", "orange", "orange", "red", None]


def test_rejects_warning_threshold_above_critical():
    with pytest.raises(ValueError, match="warning_above"):
        BurnRules(warning_above=0.2, critical_above=0.1)
