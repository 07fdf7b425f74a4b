"""Rollups that always include a grand total row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.functions.columns import alias_columns

TOTAL_LEVEL = "total"


def rollup_with_subtotals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Roll up by ``keys``, adding a ``level`` column with the row's innermost key name or ``total``.

    Spark's rollup returns no total row for empty input, which would leave a dashboard card
    blank. An all-null row is added to prevent that, so the aggregates must ignore nulls.
    """
    placeholder = rows.sparkSession.range(1, numPartitions=1).select()
    padded = rows.withColumn("_is_input", F.lit(True)).unionByName(placeholder, True)
    level = F.get(F.lit([*reversed(keys), TOTAL_LEVEL]), F.bit_count(F.grouping_id()))
    return (
        padded.rollup(*keys)
        .agg(
            level.alias("level"),
            F.count("_is_input").alias("_rows"),
            *alias_columns(aggregates)
        )
        .where((F.col("_rows") > 0) | (F.col("level") == TOTAL_LEVEL))
        .select("level", *keys, *aggregates)
    )
