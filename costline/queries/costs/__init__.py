"""Queries for the root causes and concentration of overspend."""

from pyspark.sql import DataFrame, SparkSession

from costline.operators import root_causes
from costline.operators.hierarchy import programme_rollup
from costline.queries.inputs import load_accepted_panel, load_fact_panel, load_summary
from costline.schemas import HARDWARE_ACTUAL, HARDWARE_PLANNED, LABOUR_HOURS
from costline.sources.tables import InputTables

_HARDWARE_PHASE_COLUMNS = (HARDWARE_ACTUAL, HARDWARE_PLANNED, "deployment_status")


def overrun_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each critical project's overrun into ranked contributions by cause and by phase."""
    fact_panel = load_fact_panel(
        spark, data_dir, *_HARDWARE_PHASE_COLUMNS, "is_spike_day"
    )
    return fact_panel.apply(root_causes.overrun_root_causes)


def program_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend and critical status for each project and all its descendants."""
    return programme_rollup(
        load_summary(spark, data_dir), InputTables(spark, data_dir).catalogue()
    )
