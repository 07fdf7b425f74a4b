"""Test Panel's regular and skew paths against brute force, and the skew path's load balance."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costline.schemas import DOUBLE, STRING, LONG, layout
from costline.skew.oversized import find_oversized_groups
from costline.skew.panel import Panel
from costline.skew.quantiles import quantile, rank_values, with_medians
from costline.skew.running import BLOCK_COLUMN, MergeableAggregate, with_block_ids
from tests.builders import make_df, override_group_limit

ROW_SCHEMA = layout(key=STRING, position=LONG, value=DOUBLE)
KEY_VALUE_PAIRS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "", None]), st.none() | st.integers(-9, 9).map(float)
    ),
    min_size=20,
    max_size=60,
)
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=3, deadline=None, database=None, derandomize=True
)


def table(spark, pairs):
    rows = [
        {"key": key, "position": i, "value": value}
        for i, (key, value) in enumerate(pairs)
    ]
    return make_df(spark, ROW_SCHEMA, rows)


def get_non_null_values(pairs, key):
    return [value for pair_key, value in pairs if pair_key == key and value is not None]


@pytest.fixture
def lopsided(spark):
    """Return 300,000 unsorted rows, a third of which share one hot key."""
    key = F.when(F.col("id") % 3 == 0, "giant").otherwise(
        (F.col("id") % 1000).cast("string")
    )
    return spark.range(300_000).select(
        key.alias("key"),
        F.xxhash64("id").alias("position"),
        (F.hash("id") / 1000).alias("value"),
    )


@FAST_HYPOTHESIS_SETTINGS
@given(pairs=KEY_VALUE_PAIRS)
def test_running_and_group_aggregates_match_brute_force(spark, pairs):
    with override_group_limit(spark, 5):
        panel = Panel.of(table(spark, pairs), ("key",), ("position",))
        panel = with_medians(panel, {"median": F.col("value")}).accumulate(
            so_far={
                "sum": MergeableAggregate.sum("value"),
                "max": MergeableAggregate.max("value"),
            },
            overall={"min": MergeableAggregate.min("value")},
        )
        rows = panel.rows.collect()
    assert sorted(row.position for row in rows) == list(range(len(pairs)))
    for row in rows:
        group_values = get_non_null_values(pairs, row.key)
        prefix_values = get_non_null_values(pairs[: row.position + 1], row.key)
        assert row["median"] == (np.median(group_values) if group_values else None)
        assert row["min"] == min(group_values, default=None)
        assert row["sum"] == (sum(prefix_values) if prefix_values else None)
        assert row["max"] == max(prefix_values, default=None)


@FAST_HYPOTHESIS_SETTINGS
@given(pairs=KEY_VALUE_PAIRS)
def test_quantile_interpolation_matches_numpy(spark, pairs):
    fractions = [0.0, 0.5, 0.95, 1.0]
    with override_group_limit(spark, 4):
        ranked_df = rank_values(table(spark, pairs), ("key",), "value").rows
        rows = (
            ranked_df.groupBy("key")
            .agg(*[quantile("value", f) for f in fractions])
            .collect()
        )
    for key, *actual in rows:
        values = get_non_null_values(pairs, key)
        assert actual == (
            pytest.approx(np.quantile(values, fractions)) if values else [None] * 4
        )


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_panel_join_matches_dataframe_join(spark, how):
    df = table(spark, [(key, 1.0) for key in ["a", "b", None] * 4 + ["c", "d"]])
    lookup_rows = [{"key": key, "name": f"<{key}>"} for key in ("a", "c", "e", None)]
    lookup_df = make_df(spark, layout(key=STRING, name=STRING), lookup_rows)
    joined_df = Panel.of(df, ("key",)).join(lookup_df, how).rows
    assert set(joined_df.collect()) == set(df.join(lookup_df, "key", how).collect())


def test_detects_only_the_oversized_group(spark, lopsided):
    with override_group_limit(spark, 20_000):
        oversized = find_oversized_groups(lopsided, ("key",))
    assert oversized.rows.select("key").distinct().collect() == [("giant",)]
    assert oversized.size == pytest.approx(100_000, rel=0.2)


def test_default_group_limit_depends_on_partition_size(spark):
    def detect_skew(hot_key_interval):
        key = F.when(F.col("id") % hot_key_interval == 0, -1).otherwise(F.col("id"))
        return find_oversized_groups(
            spark.range(3_000_000).select(key.alias("key")), ("key",)
        )

    assert detect_skew(15) is None
    assert detect_skew(3).size == pytest.approx(1_000_000, rel=0.1)


def test_blocks_stay_under_limit_and_preserve_order(spark, lopsided):
    with override_group_limit(spark, 20_000):
        oversized = find_oversized_groups(lopsided, ("key",))
    blocks_df = with_block_ids(oversized.rows, ("key", "position"), oversized)
    block_stats_df = blocks_df.groupBy(BLOCK_COLUMN).agg(
        F.min("position"), F.max("position"), F.count("*")
    )
    _, min_positions, max_positions, sizes = zip(*sorted(block_stats_df.collect()))
    assert max(sizes) < 20_000
    assert all(end < start for end, start in zip(max_positions, min_positions[1:]))


def test_median_is_exact_when_partition_distributions_differ(spark, monkeypatch):
    monkeypatch.setattr("costline.skew.quantiles._ROWS_PER_MERGED_SKETCH", 20_000)
    ascending_df = spark.range(100_000, numPartitions=7).select(
        F.lit("giant").alias("key"), F.pow("id", 2).alias("value")
    )
    with override_group_limit(spark, 20_000):
        result_df = with_medians(
            Panel.of(ascending_df, ("key",)), {"mid": F.col("value")}
        ).rows
    assert result_df.select("mid").distinct().collect() == [
        ((49_999**2 + 50_000**2) / 2,)
    ]


def test_oversized_group_has_exact_median_and_running_count(spark, lopsided):
    with override_group_limit(spark, 20_000):
        panel = with_medians(
            Panel.of(lopsided, ("key",), ("position",)), {"mid": F.col("value")}
        )
        result_pdf = panel.accumulate(
            {"seen": MergeableAggregate.sum(F.lit(1))}
        ).oversized.toPandas()
    assert set(result_pdf.mid) == {np.median(result_pdf.value)}
    assert result_pdf.sort_values("position").seen.tolist() == list(range(1, 100_001))
