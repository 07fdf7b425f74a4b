"""Test that task count, not task size, grows with row count, and that results are unchanged."""

import pytest
from pyspark.sql import functions as F

from costline.operators import charts, trends
from costline.operators.cleaning import build_report_panel
from costline.operators.master import build_accepted_panel
from costline.schemas import ACTUAL_SPEND, PLANNED_SPEND
from costline.skew.oversized import TASK_ROWS_SETTING
from tests.builders import override_group_limit, setting


def accepted(spark, num_rows):
    """Build an accepted-report panel from synthetic data with 20 reports per project."""
    raw_df = spark.range(num_rows).select(
        F.col("id").alias("report_id"),
        F.format_string("2024-01-%02d", F.col("id") % 10 + 1).alias("date"),
        F.floor(F.col("id") / 20).cast("string").alias("project_id"),
        F.lit(100.0).alias(PLANNED_SPEND),
        (F.col("id") % 7 * 30.0).alias(ACTUAL_SPEND),
    )
    with override_group_limit(spark, 100):
        return build_accepted_panel(build_report_panel(raw_df))


@pytest.mark.parametrize(
    "operator", [charts.daily_burn_series, trends.rolling_burn_rate]
)
def test_daily_series_partition_count_respects_rows_per_task(spark, operator):
    expected = sorted(accepted(spark, 2400).apply(operator).collect())
    with setting(spark, TASK_ROWS_SETTING, 100):
        daily_df = accepted(spark, 2400).apply(operator)
    assert daily_df.rdd.getNumPartitions() >= 24
    assert sorted(daily_df.collect()) == expected
