"""Tests that replaying a large ledger is partitioned into tasks of bounded size."""

from unittest.mock import patch

from costline.skew.oversized import TASK_ROWS_SETTING
from costline.sources.tables import InputTables
from costline.streaming.exhaustion import BudgetExhaustionMonitor
from tests.builders import override_group_limit, setting


def test_replay_partition_count_scales_with_entry_count(spark, awkward_dir, tmp_path):
    job = BudgetExhaustionMonitor(
        spark, str(tmp_path), InputTables(spark, str(awkward_dir)).catalogue
    )
    start = "timestamp_ntz '2024-01-01 00:00:00'"
    entries_df = spark.range(2400).selectExpr(
        "string(id div 20) project_id",
        f"{start} received_at",
        "id report_id",
        "1.00 amount",
    )
    affected_projects_df = spark.range(120).selectExpr(
        "string(id) project_id", "10.00 budget", "20.00 balance", f"{start} replay_from"
    )
    with (
        override_group_limit(spark, 100),
        setting(spark, TASK_ROWS_SETTING, 100),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        patch.object(job.ledger, "read_files_of", return_value=entries_df),
    ):
        crossings_df = job._replay(affected_projects_df)
        assert crossings_df.rdd.getNumPartitions() >= 24
        report_ids = sorted(
            row.replayed_100.report_id for row in crossings_df.collect()
        )
    assert report_ids == list(range(10, 2400, 20))
