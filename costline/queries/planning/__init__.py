"""Queries that track project performance against the plan in the project catalogue."""

from pyspark.sql import DataFrame, SparkSession

from costline.operators import plan_tracking
from costline.queries.inputs import load_accepted_panel
from costline.sources.tables import InputTables


def forecast_at_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each project's spend to its planned end date."""
    catalogue_df = InputTables(spark, data_dir).catalogue()
    return plan_tracking.forecast_at_completion(
        load_accepted_panel(spark, data_dir).rows, catalogue_df
    )


def earned_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's cost and schedule performance from the phase it has reached."""
    catalogue_df = InputTables(spark, data_dir).catalogue()
    master_panel = load_accepted_panel(spark, data_dir, "deployment_status")
    return plan_tracking.compute_earned_value(master_panel.rows, catalogue_df)


def budget_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each project's remaining budget will last at its recent run rate."""
    catalogue_df = InputTables(spark, data_dir).catalogue()
    return plan_tracking.compute_budget_runway(
        load_accepted_panel(spark, data_dir).rows, catalogue_df
    )


def phase_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned dates, reported dates and cost of each phase."""
    catalogue_df = InputTables(spark, data_dir).catalogue()
    master_panel = load_accepted_panel(spark, data_dir, "deployment_status")
    return plan_tracking.compute_phase_slippage(master_panel.rows, catalogue_df)


def rebaselined_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's burn against the approved budget in effect on each day."""
    tables = InputTables(spark, data_dir)
    return plan_tracking.rebaselined_burn(
        load_accepted_panel(spark, data_dir).rows,
        tables.catalogue(),
        tables.budget_revisions(),
    )
