"""Queries for project trends over time and peer comparisons."""

from pyspark.sql import DataFrame, SparkSession

from costline.operators import stages, trends
from costline.queries.inputs import load_accepted_panel, load_fact_panel
from costline.schemas import ATTRIBUTE_COLUMNS


def rolling_burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's burn rate over the trailing week and month."""
    return load_accepted_panel(spark, data_dir).apply(trends.rolling_burn_rate)


def project_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each project's daily spend over plan."""
    return load_accepted_panel(spark, data_dir).apply(trends.spend_trend)


def spend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each project's largest level shift in spend relative to plan."""
    return load_accepted_panel(spark, data_dir).apply(trends.change_points)


def project_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each project's client, region, fleet size and deployment status."""
    return load_accepted_panel(spark, data_dir, *ATTRIBUTE_COLUMNS).apply(
        trends.attribute_history
    )


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear projection against final spend at each decile of the project timeline."""
    return stages.backtest_projection(load_fact_panel(spark, data_dir).rows)


def peer_overrun_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's overrun with its regional peers at the same timeline decile."""
    return stages.compute_peer_overrun_bands(
        load_fact_panel(spark, data_dir, "region").rows
    )
