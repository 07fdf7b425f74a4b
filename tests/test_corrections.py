"""Tests for applying corrections to stored tables repeatedly, out of order and across restarts."""

from datetime import datetime
from math import nan

import pytest

from costline import schemas
from costline.operators.journal import monthly_close, build_spend_journal
from costline.operators.summary import executive_summary
from costline.plans import restate
from tests.builders import make_correction, make_df, reports, make_report_series


@pytest.fixture
def raw(spark):
    return reports(
        spark,
        make_report_series("edited", date=["2024-01-01", "2024-02-01"]),
        make_report_series("emptied", date=["2024-03-01"]),
        make_report_series("untouched", date=["2024-02-01", "2024-04-01"]),
    )


@pytest.fixture
def changes(spark):
    rows = [
        make_correction(1, report_id=1, project_id="edited", actual=150.0),
        make_correction(2, report_id=3, project_id="new", date="2024-05-01"),
        make_correction(3, report_id=4, change_type="draft"),
        make_correction(4, report_id=99, change_type="delete"),
    ]
    return make_df(spark, schemas.CORRECTIONS_SCHEMA, rows * 2)


def test_second_refresh_preserves_earlier_corrections(spark, tmp_path):
    raw_df = reports(spark, make_report_series("A", actual=[100.0, 100.0]))
    path = str(tmp_path / "summary")

    def refresh_and_get_spend(*corrections):
        corrections_df = make_df(spark, schemas.CORRECTIONS_SCHEMA, corrections)
        return (
            restate.refresh_summary(raw_df, corrections_df, path)
            .first()
            .cumulative_actual_usd
        )

    assert (
        refresh_and_get_spend(make_correction(1, report_id=1, actual=150.0, on_day=5))
        == 250
    )
    stale_correction = make_correction(3, report_id=1, actual=1.0, on_day=4)
    assert (
        refresh_and_get_spend(
            make_correction(2, report_id=2, actual=120.0), stale_correction
        )
        == 270
    )


@pytest.mark.usefixtures("either_route")
def test_corrections_do_not_change_closed_months(spark):
    arrival_times = [datetime(2024, month, 9) for month in (1, 2, 2, 7)]
    raw_df = reports(
        spark,
        make_report_series(
            "A", actual=[10.004, 20.0, nan, 40.0], received_at=arrival_times
        ),
    )
    corrections = [
        make_correction(2, report_id=1, actual=12.0, project_id="B"),
        make_correction(1, report_id=1, actual=11.0),
        make_correction(3, report_id=2, change_type="delete"),
        make_correction(4, report_id=2, change_type="delete", on_day=2),
        make_correction(5, report_id=3, actual=-3.0),
        make_correction(6, report_id=3, change_type="draft", on_day=2),
        make_correction(7, report_id=4, date="soon"),
        make_correction(8, report_id=99, actual=0.0, project_id="B"),
    ]
    journal_df = build_spend_journal(
        raw_df, make_df(spark, schemas.CORRECTIONS_SCHEMA, corrections * 2)
    )
    assert sorted(map(tuple, monthly_close(journal_df).collect())) == [
        ("A", "2024-01", 1, 10, 0, 0, 10),
        ("A", "2024-02", 1, 0, 20, 0, 30),
        ("A", "2024-06", 5, 0, 0, -33, -3),
        ("A", "2024-07", 2, 0, 40, -40, -3),
        ("B", "2024-06", 2, 0, 0, 12, 12),
    ]
