"""Compare projects at the same stage of their timelines, regardless of duration.

A stage is a tenth of the project's reported duration, numbered 1 to 10.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.columns import alias_columns
from costline.functions.numeric import clamp, overrun_ratio
from costline.functions.ordered import last_known, last_sighting, last_row_value
from costline.skew.panel import Panel
from costline.skew.quantiles import quantile, rank_values
from costline.workspace import materialize

NUM_STAGES = 10

# Clamp curve values to plus or minus this overrun, so an outlier cannot dominate a distance.
_CURVE_LIMIT = 0.5


def _aggregate_by_stage(fact: DataFrame, **aggregates: Column) -> DataFrame:
    stage = F.ceil(F.col("days_elapsed") * NUM_STAGES / F.col("project_duration_days"))
    return fact.groupBy("project_id", stage.alias("tenth")).agg(
        *alias_columns(aggregates)
    )


def overrun_curves(fact: DataFrame) -> DataFrame:
    """Build each project's ``curve`` of end-of-stage overruns, dropping projects missing a stage."""
    stage_overruns = _aggregate_by_stage(
        fact, overrun=clamp(last_known("overrun_pct"), -_CURVE_LIMIT, _CURVE_LIMIT)
    )
    sorted_stages = F.sort_array(F.collect_list(F.struct("tenth", "overrun")))
    return (
        stage_overruns.where(F.col("overrun").isNotNull())
        .groupBy("project_id")
        .agg(sorted_stages["overrun"].alias("curve"))
        .where(F.size("curve") == NUM_STAGES)
    )


def backtest_projection(fact: DataFrame) -> DataFrame:
    """Compute the linear projection's error against each project's final spend, aggregated by stage."""
    stage_snapshots = _aggregate_by_stage(
        fact,
        projected=last_row_value("projected_final_spend_usd"),
        spent=last_row_value("cumulative_actual_usd"),
    )
    final_spend = F.max_by("spent", "tenth").over(Window.partitionBy("project_id"))
    errors = (
        stage_snapshots.withColumn("error", overrun_ratio("projected", final_spend))
        .where(F.col("error").isNotNull())
        .withColumn("size", F.abs("error"))
    )
    project_count = F.sum("frequency")
    return (
        rank_values(errors, ("tenth",), "size", signed=F.sum("error"))
        .rows.groupBy("tenth")
        .agg(
            project_count.alias("project_count"),
            (F.sum("signed") / project_count).alias("mean_error"),
            (F.sum(F.col("size") * F.col("frequency")) / project_count).alias(
                "mean_abs_error"
            ),
            quantile("size", 0.5).alias("median_abs_error"),
        )
    )


def compute_peer_overrun_bands(fact: DataFrame) -> DataFrame:
    """Benchmark each project's overrun against projects in the same region at the same stage."""
    stage_snapshots = _aggregate_by_stage(
        fact, overrun_pct=last_known("overrun_pct"), region=last_sighting("region")
    )
    latest_region = F.max("region").over(Window.partitionBy("project_id"))["value"]
    # A struct join key is null-safe, so projects with a null region still match.
    stage_overruns = materialize(
        stage_snapshots.withColumn("region", latest_region)
        .where(F.col("overrun_pct").isNotNull())
        .select("project_id", F.struct("tenth", "region").alias("peers"), "overrun_pct")
    )
    ranked = rank_values(stage_overruns, ("peers",), "overrun_pct")
    bands = ranked.rows.groupBy("peers").agg(
        quantile("overrun_pct", 0.5).alias("peer_median"),
        quantile("overrun_pct", 0.9).alias("peer_p90"),
    )
    with_peer_stats = (
        Panel.of(stage_overruns, ("peers", "overrun_pct"))
        .join(ranked.join(bands).rows)
        .rows
    )
    return with_peer_stats.select(
        "project_id",
        "peers.*",
        "overrun_pct",
        F.col("value_count").alias("peer_count"),
        "peer_median",
        "peer_p90",
        (F.col("values_below") / F.col("value_count")).alias("share_below"),
    )
