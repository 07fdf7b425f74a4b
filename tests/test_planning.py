"""Tests for schedules and plan tracking against hand-calculated expected results."""

from datetime import datetime

import pytest

from costline import schemas
from costline.operators import plan_tracking, reconciliation
from costline.operators.master import build_master
from costline.workspace import materialize
from tests.builders import day, make_df, reports, make_report_series


@pytest.fixture(scope="module")
def catalogue(spark):
    schedule = {
        "start_date": day(1),
        "end_date": day(11),
        "planned_daily_budget": 100.0,
    }
    reversed_schedule = schedule | {"start_date": day(11), "end_date": day(1)}
    projects = [
        {"project_id": "A", **schedule},
        {"project_id": "REVERSED", **reversed_schedule},
    ]
    return make_df(spark, schemas.CATALOGUE_SCHEMA, projects)


@pytest.fixture(scope="module")
def raw(spark):
    return reports(
        spark,
        make_report_series(
            "A",
            date=["2024-01-02", "2024-01-03", "2024-01-05"],
            actual=[100.0, 150.0, 200.0],
            deployment_status=["Planning", "Staging & Config", "On Hold"],
        ),
        make_report_series(" a", actual=[7.0]),
        make_report_series("B", actual=[9.0]),
    )


@pytest.fixture(scope="module")
def master(raw):
    return materialize(build_master(raw))


def test_report_gaps_exclude_days_after_latest_report(raw, catalogue):
    gaps = sorted(map(tuple, reconciliation.find_report_gaps(raw, catalogue).collect()))
    assert gaps == [("A", day(1), day(1), 1), ("A", day(4), day(4), 1)]


def test_forecast_extrapolates_active_project_to_planned_end(master, catalogue):
    [forecast] = plan_tracking.forecast_at_completion(master, catalogue).collect()
    assert tuple(forecast) == ("A", day(5), 450, 10, 1000, 0.5, 900, -100)


def test_earned_value_uses_last_known_phase(master, catalogue):
    [row] = plan_tracking.compute_earned_value(master, catalogue).collect()
    assert (row.planned_value_usd, row.earned_value_usd) == (500, 325)
    assert (row.cost_performance, row.schedule_performance) == (325 / 450, 0.65)


def test_budget_runway_uses_recent_burn_rate(master, catalogue):
    [row] = plan_tracking.compute_budget_runway(
        master, catalogue, pace_days=3
    ).collect()
    assert tuple(row) == ("A", day(5), 550, 175, 550 / 175, 5, True)


def test_rebaselined_burn_uses_latest_approved_revision(spark, master, catalogue):
    approvals = [
        (1, "A", day(3), 150.0, datetime(2024, 3, 2)),
        (2, "A", day(3), 999.0, datetime(2024, 3, 1)),
        (3, "A", day(4), None, datetime(2024, 3, 3)),
    ]
    schema = schemas.BUDGET_REVISIONS_SCHEMA
    revisions_df = make_df(
        spark, schema, [dict(zip(schema.names, row)) for row in approvals]
    )
    burn_df = plan_tracking.rebaselined_burn(master, catalogue, revisions_df).where(
        "project_id = 'A'"
    )
    effective_budgets = (
        burn_df.orderBy("date").select("revision_id", "cumulative_budget_usd").collect()
    )
    assert effective_budgets == [(None, 100), (1, 250), (1, 400)]


def test_suggests_repair_for_misspelled_project_id(raw, catalogue):
    repairs = sorted(
        map(tuple, reconciliation.suggest_project_id_repairs(raw, catalogue).collect())
    )
    assert repairs == [(" a", 1, 7, 1, "A"), ("B", 1, 9, 0, None)]
