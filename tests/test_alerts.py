"""Tests for alerts, summaries and KPI cards against hand-computed results."""

import pytest

from costline import schemas
from costline.config import BurnRules
from costline.operators import alert_history, alerts, measures, summary
from costline.operators.fact import add_burn_metrics, build_fact
from costline.operators.root_causes import overrun_root_causes
from costline.workspace import materialize
from tests.builders import day, make_df, reports, make_report_series


@pytest.fixture(scope="module")
def fact(spark):
    raw_df = reports(
        spark,
        # Overruns of 12%, 7%, 1% and 13%.
        make_report_series(
            "swings",
            actual=[112.0, 102.0, 89.0, 149.0],
            client=[None, "A", "B", None],
            is_spike_day=[False, False, False, True],
            delay=[0.0, 2.0, 0.0, 0.0],
            hardware=[70.0, 60.0, 55.0, 90.0],
        ),
        # Overruns of 6%, 8%, 20% and 0%.
        make_report_series("recovers", actual=[106.0, 110.0, 144.0, 40.0]),
        make_report_series(
            "large", planned=[100_000.0], actual=[105_236.5], client=["{Brace} 100%"]
        ),
        make_report_series("calm", actual=[101.0, 103.0]),
    )
    return materialize(build_fact(raw_df))


def collect_by_alert_key(df, column):
    return {(row.project_id, row.alert_type): row[column] for row in df.collect()}


def test_each_severity_fires_once_in_any_order(fact):
    log = alerts.sort_by_severity(alerts.alert_log(fact)).collect()
    assert [(a.alert_type, a.project_id, a.alert_date, a.overrun_pct) for a in log] == [
        ("CRITICAL", "recovers", "2024-01-03", 20.0),
        ("CRITICAL", "swings", "2024-01-01", 12.0),
        ("WARNING", "large", "2024-01-01", 5.24),
        ("WARNING", "recovers", "2024-01-01", 6.0),
        ("WARNING", "swings", "2024-01-02", 7.0),
    ]


def test_thresholds_are_configurable(fact):
    lenient_df = add_burn_metrics(
        fact, BurnRules(warning_above=0.15, critical_above=0.5)
    )
    assert collect_by_alert_key(alerts.alert_log(lenient_df), "alert_date") == {
        ("recovers", "WARNING"): "2024-01-03"
    }


def test_alert_message_format(fact):
    messages = collect_by_alert_key(
        alerts.alert_messages(alerts.alert_log(fact)), "message"
    )
    assert messages["swings", "CRITICAL"] == (
        "CRITICAL: Project swings exceeds burn rate by 12.0%. Mitigation required."
    )
    assert messages["large", "WARNING"] == (
        "WARNING: Project large ({Brace} 100%) | +5.2% over budget as of 2024-01-01"
        " | $5,236 variance. Monitoring escalated."
    )


def test_escalation_message_renders_null_as_unknown(fact):
    rows = alerts.build_escalation_messages(alerts.alert_log(fact)).collect()
    messages = {row.project_id: row for row in rows}
    assert set(messages) == {"swings", "recovers"}
    assert messages["swings"].body.splitlines()[:6] == [
        "Critical overrun on project swings (unknown)",
        "Region: NORTH",
        "Breached on: 2024-01-01, in phase UAT",
        "Overrun: 12.0%",
        "Spend to date: $12 over budget",
        "Projection at completion: $48 over budget",
    ]


def test_escalation_message_formats_underspend_and_omits_units_for_nulls(spark):
    alert = {"alert_type": "CRITICAL", "project_id": "A"}
    log = [alert | {"projected_overrun_usd": -5686020.7, "health_score": 40.0}, alert]
    messages = alerts.build_escalation_messages(
        make_df(spark, schemas.ALERT_LOG_SCHEMA, log)
    ).collect()
    assert [message.body.splitlines()[5:7] for message in messages] == [
        ["Projection at completion: $5,686,021 under budget", "Health: 40.0/100"],
        ["Projection at completion: unknown", "Health: unknown"],
    ]


def test_summary_shows_last_non_null_values_sorted_by_overrun(fact):
    rows = summary.sort_by_overrun_desc(summary.executive_summary(fact)).collect()
    assert [
        (row.project_id, row.overrun_pct_display, row.status_flag) for row in rows
    ] == [
        ("swings", 13.0, "🔴 CRITICAL"),
        ("large", 5.2, "🟡 WARNING"),
        ("calm", 2.0, "🟢 ON TRACK"),
        ("recovers", 0.0, "🟢 ON TRACK"),
    ]
    assert rows[0].client == "B"


def test_kpi_cards_include_alerts_of_recovered_projects(fact):
    cards = measures.kpi_cards(fact).first()
    assert (cards.critical_alert_count, cards.warning_alert_count) == (2, 3)
    assert cards.budget_variance == 52 + 0 + 5236.5 + 4
    assert cards.avg_health_score == pytest.approx((61 + 100 + 84.3 + 94) / 4)
    assert (cards.variance_state, cards.health_is_green) == ("red", False)


def test_alerts_are_classified_as_active_escalated_or_resolved(fact):
    assert collect_by_alert_key(alert_history.alert_standing(fact), "standing") == {
        ("swings", "CRITICAL"): "active",
        ("swings", "WARNING"): "escalated",
        ("recovers", "CRITICAL"): "resolved",
        ("recovers", "WARNING"): "resolved",
        ("large", "WARNING"): "active",
    }


def test_day_within_budget_ends_breach_episode(fact):
    episodes = (
        alert_history.breach_episodes(fact).where("project_id = 'swings'").collect()
    )
    assert sorted(tuple(row)[1:] for row in episodes) == [
        (day(1), day(2), 2, 1, 0.12, day(1), day(3)),
        (day(4), day(4), 1, 1, 0.13, day(4), None),
    ]


def test_root_cause_contributions_sum_to_overrun(fact):
    rows = overrun_root_causes(fact).orderBy("breakdown", "contribution_rank").collect()
    assert [(row.breakdown, row.contributor, row.contribution_usd) for row in rows] == [
        ("cause", "spikes", 49),
        ("cause", "hardware", 5),
        ("cause", "delays", 2),
        ("cause", "labour", -4),
        ("phase", "UAT", 52),
    ]
    assert {(row.project_id, row.overrun_usd) for row in rows} == {("swings", 52)}


@pytest.mark.parametrize("policies_per_pass", [200, 1])
def test_threshold_sweep_counts_alerts_per_policy(spark, fact, policies_per_pass):
    policy_rows = [(1, 0.05, 0.10), (2, 0.0, 0.15), (3, 0.5, 0.6)]
    schema = schemas.ALERT_POLICIES_SCHEMA
    policies_df = make_df(
        spark, schema, [dict(zip(schema.names, row)) for row in policy_rows]
    )
    sweep_df = alert_history.threshold_sweep(fact, policies_df, policies_per_pass)
    assert sorted(map(tuple, sweep_df.collect())) == [
        (1, "CRITICAL", 3, 2, 1, 2.0),
        (1, "WARNING", 4, 3, 1, 1.0),
        (2, "CRITICAL", 1, 1, 0, 3.0),
        (2, "WARNING", 9, 4, 3, 1.0),
        (3, "CRITICAL", 0, 0, 0, None),
        (3, "WARNING", 0, 0, 0, None),
    ]
