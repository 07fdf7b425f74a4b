"""Physical plan checks for performance regressions that timings on small data would miss."""

import re
from datetime import datetime

import numpy as np
import pytest

from costline.operators.similarity import find_similar_projects
from costline.operators.stages import NUM_STAGES
from costline.operators.summary import summary_as_known
from costline.queries.catalog import discover_queries
from costline.schemas import ACTUAL_SPEND, PLANNED_SPEND
from tests.builders import (
    make_curves_df,
    override_group_limit,
    reports,
    make_report_series,
    setting,
)
from tests.faults import watching_copies


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name):
        with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
            discover_queries()[name](spark, str(awkward_dir)).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "clean_telemetry",
        "health_score",
        "alert_messages",
        "project_status_matrix",
        "summary_as_known",
        "breach_episodes",
        "active_alerts",
        "rolling_burn_rate",
        "spend_change_points",
        "overrun_root_causes",
        "fact_with_kpi",
        "fact_with_alerts",
    ],
)
def test_per_project_queries_use_one_scan_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert re.findall(r"Exchange (\w+)\((\w+)", plan) == [
        ("hashpartitioning", "project_id")
    ]
    assert "Python" not in plan


def test_summary_windows_share_one_sort(plan_of):
    assert plan_of("project_status_matrix").count("Sort [") == 1


def test_s_curve_shuffles_by_project_only_once(plan_of):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", plan_of("portfolio_s_curve")
    )
    assert sum("project_id" in keys for keys in shuffles) == 1


def test_measure_query_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("monthly_spend_matrix")
    columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    )
    # Planned spend is also read because an implausible value quarantines the report.
    assert columns == ["report_id", "date", "project_id", PLANNED_SPEND, ACTUAL_SPEND]
    assert "PushedFilters: [IsNotNull(project_id)" in plan


def test_oversized_project_is_shuffled_only_by_block(spark, plan_of):
    with override_group_limit(spark, 200):
        plan = plan_of("health_score")
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    keys = [re.sub(r"#\d+", "", shuffle) for shuffle in shuffles]
    assert keys == ["project_id", "project_id, _block"]


def test_oversized_project_materializes_only_required_columns(spark, data_root):
    with override_group_limit(spark, 1200), watching_copies() as copies:
        discover_queries()["monthly_spend_matrix"](spark, str(data_root / "sf0.01"))
    [copy] = copies
    assert copy.columns == [
        "report_id",
        "date",
        "project_id",
        PLANNED_SPEND,
        ACTUAL_SPEND,
    ]


def test_project_size_includes_rows_replicated_per_quarter(spark, capsys):
    arrival_times = [datetime(2024, 1 + 3 * (i % 4), 1) for i in range(40)]
    raw_df = reports(spark, make_report_series("A", received_at=arrival_times))
    with override_group_limit(spark, 100):
        summary_as_known(raw_df).explain()
    assert re.search(
        r"hashpartitioning\(project_id#\d+, quarter#", capsys.readouterr().out
    )


def test_similarity_join_salts_hot_cells(spark, capsys):
    curves_df = make_curves_df(spark, np.random.default_rng(1).random((40, NUM_STAGES)))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        find_similar_projects(curves_df, cell_size=16).explain()
    assert re.search(r"Join \[cell#\d+, party#", capsys.readouterr().out)


@pytest.mark.parametrize(
    "name", ["kpi_cards", "threshold_sweep", "missing_report_gaps", "rebaselined_burn"]
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))
