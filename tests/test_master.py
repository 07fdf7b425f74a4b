"""Tests for cleaning, totals and timelines against hand-computed results."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from costline.config import CleaningRules
from costline.operators import cleaning, master
from costline.schemas import ACTUAL_SPEND, DATE, DOUBLE, STRING, layout
from tests.builders import collect_by_project, day, make_df, reports, make_report_series


@pytest.mark.usefixtures("either_route")
def test_cleaning_imputes_median_and_caps_outliers(spark):
    raw_df = reports(
        spark,
        make_report_series("odd count", actual=[10.0, None, 20.0, 90.0]),
        make_report_series("even count", actual=[1.0, nan, 2.0, inf]),
        make_report_series("no values", actual=[None, None, None]),
        make_report_series(
            "undated value",
            actual=[1.0, None, 9.0],
            date=["2024-01-01", "2024-01-02", "x"],
        ),
        make_report_series("high", actual=[100.0] * 10 + [1200.0]),
        make_report_series("low", actual=[1100.0] * 10 + [0.0]),
        make_report_series("too short", actual=[100.0] * 9 + [1e6]),
        make_report_series("flat", actual=[0.1] * 30),
    )
    assert collect_by_project(
        cleaning.clean_reports(raw_df).collect(), ACTUAL_SPEND
    ) == {
        "odd count": [10, 20, 20, 90],
        "even count": [1, 1.5, 2, 1.5],
        "no values": [None, None, None],
        "undated value": [1, 1],
        "high": [100] * 10 + [1029.156198],
        "low": [1100] * 10 + [1829.156198],
        "too short": [100] * 9 + [1e6],
        "flat": [0.1] * 30,
    }


@pytest.mark.usefixtures("either_route")
def test_half_cent_median_is_not_rounded(spark):
    # As doubles, these values average to just above 100.085, so the variance rounds up to 0.09.
    raw_df = reports(spark, make_report_series("A", actual=[100.0, 100.17, None]))
    imputed_row = cleaning.clean_reports(raw_df).where("report_id = 3").first()
    assert (imputed_row[ACTUAL_SPEND], imputed_row.daily_spend_variance_usd) == (
        100.08500000000001,
        0.09,
    )


def test_symmetric_capping_clips_low_outlier_to_lower_bound(spark):
    raw_df = reports(spark, make_report_series("low", actual=[1100.0] * 10 + [0.0]))
    cleaned = cleaning.clean_reports(
        raw_df, rules=CleaningRules(symmetric=True)
    ).collect()
    assert collect_by_project(cleaned, ACTUAL_SPEND)["low"][-1] == 170.843802


def test_iso_week_can_belong_to_next_year(spark):
    [row] = cleaning.clean_reports(
        reports(spark, make_report_series("A", date=["2024-12-30"]))
    ).collect()
    assert (row.month, row.week, row.day_of_week, row.is_weekend) == (
        "2024-12",
        1,
        "Monday",
        False,
    )


def test_additional_date_formats_are_normalized(spark):
    raw_df = reports(
        spark,
        make_report_series(
            "A", date=["31/10/2024", "20240204", "2024-05-06", "pending"]
        ),
    )
    normalized_df = cleaning.normalize_date_formats(raw_df, ["dd/MM/yyyy", "yyyyMMdd"])
    valid_dates = sorted(
        row.date for row in cleaning.select_dated_reports(normalized_df).collect()
    )
    assert valid_dates == [date(2024, 2, 4), date(2024, 5, 6), date(2024, 10, 31)]


@pytest.mark.usefixtures("either_route")
def test_build_master_computes_totals_and_timelines(spark):
    raw_df = reports(
        spark,
        make_report_series("gap in plan", planned=[10.0, None, 5.0]),
        make_report_series("no plan", planned=[None, None, None]),
        make_report_series("half cents", planned=[0.005, 0.01, 0.01]),
        make_report_series(
            "gap in days", date=["2024-01-01", "2024-01-02", "2024-01-10"]
        ),
        make_report_series(
            "same day",
            date=["2024-01-02"] * 2 + ["2024-01-01"],
            planned=[1.0, 2.0, 4.0],
        ),
        make_report_series("refund", actual=[-5.0, 1.0, 2.0]),
    )
    rows = master.build_master(raw_df).collect()
    cumulative_planned = collect_by_project(rows, "cumulative_planned_usd")
    assert cumulative_planned["gap in plan"] == [10, None, 15]
    assert cumulative_planned["no plan"] == [None, None, None]
    assert cumulative_planned["half cents"] == [0.0, 0.02, 0.02]
    assert cumulative_planned["same day"] == [4, 5, 7]
    assert collect_by_project(rows, "total_planned_usd")["no plan"] == [0, 0, 0]
    assert collect_by_project(rows, "pct_timeline_elapsed")["gap in days"] == [
        0.1,
        0.2,
        1.0,
    ]
    assert collect_by_project(rows, "cumulative_actual_usd")["refund"] == [1, 3]
    assert collect_by_project(rows, "project_start_date")["refund"] == [day(2), day(2)]


def test_planned_metadata_overrides_observed_timeline(spark):
    schema = layout(
        project_id=STRING,
        project_start_date=DATE,
        project_end_date=DATE,
        total_planned_usd=DOUBLE,
    )
    metadata_df = make_df(
        spark, schema, [dict(zip(schema.names, ("A", day(1), day(10), 1000.0)))]
    )
    panel = cleaning.build_report_panel(
        reports(spark, make_report_series("A", actual=[1.0, 1.0]))
    )
    rows = master.enrich(panel, metadata_df).rows.collect()
    assert collect_by_project(rows, "pct_timeline_elapsed") == {"A": [0.1, 0.2]}


def test_output_is_independent_of_row_order_and_partitioning(spark, awkward_dir):
    raw_df = spark.read.parquet(str(awkward_dir / "raw_telemetry.parquet"))
    shuffled_df = raw_df.repartition(5).sortWithinPartitions(F.hash("report_id"))
    assert set(master.build_master(raw_df).collect()) == set(
        master.build_master(shuffled_df).collect()
    )
