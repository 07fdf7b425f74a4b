"""Queries based on sketches and ML models. SQL can express their inputs but not their results."""

from pyspark.sql import DataFrame, SparkSession

from costline.models.breach_risk import score_breach_risk
from costline.models.curve_clusters import cluster_curves
from costline.models.daily_spend import forecast_daily_spend
from costline.models.final_overrun import forecast_final_overrun
from costline.models.spike_days import score_spike_days
from costline.operators import similarity, sketches
from costline.operators.stages import overrun_curves
from costline.plans.intake import store_monthly_sketches
from costline.queries.inputs import load_fact_panel, load_raw_reports
from costline.workspace import run_folder


def approx_project_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-project medians used for imputation, in bounded memory."""
    return sketches.estimate_project_medians(load_raw_reports(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and tail quantiles of the actual-to-planned ratio, per month and overall."""
    return sketches.estimate_spend_quantiles(load_raw_reports(spark, data_dir))


def approx_active_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct projects and project-days per month, year and overall from stored sketches."""
    sketches_df = store_monthly_sketches(
        load_raw_reports(spark, data_dir), run_folder(spark, "activity")
    )
    return sketches.estimate_active_projects(sketches_df)


def similar_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each project's five nearest neighbours by overrun curve."""
    return similarity.find_similar_projects(
        load_fact_panel(spark, data_dir).apply(overrun_curves)
    )


def burn_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group projects into five clusters by overrun curve."""
    return cluster_curves(load_fact_panel(spark, data_dir).apply(overrun_curves))


def spike_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each report reflects a supply shock."""
    return score_spike_days(load_raw_reports(spark, data_dir))


def final_overrun_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each project's final overrun from its first 30 days."""
    return forecast_final_overrun(load_fact_panel(spark, data_dir, "is_spike_day").rows)


def critical_breach_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a critical breach within two weeks, per project and day."""
    return score_breach_risk(load_fact_panel(spark, data_dir).rows)


def daily_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active project's daily spend for the latest four weeks from earlier data."""
    return forecast_daily_spend(load_raw_reports(spark, data_dir))
