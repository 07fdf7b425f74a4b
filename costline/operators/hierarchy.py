"""Rollups over the project hierarchy, whose parent links may be deep, dangling or cyclic.

The transitive closure of project-ancestor pairs grows quadratically with chain length.
This module uses pointer doubling instead: each project keeps one row and a pointer whose
jump distance doubles every iteration, so the iteration count is logarithmic in the depth.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions.columns import alias_columns, named_struct
from costline.functions.numeric import as_amount, exact, overrun_ratio, zero_if_null
from costline.skew.panel import Panel
from costline.skew.running import MergeableAggregate
from costline.workspace import materialize, spool


def programme_rollup(summary: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Roll up member counts and spend over each catalogue project and all its descendants."""
    measures = {
        "member_count": F.lit(1).cast("long"),
        "reporting_members": F.col("is_critical_overrun").isNotNull().cast("long"),
        "critical_members": zero_if_null(F.col("is_critical_overrun").cast("long")),
        "actual": exact("cumulative_actual_usd"),
        "planned": exact("total_planned_usd"),
    }
    edges = catalogue.select("project_id", F.col("parent_project_id").alias("parent"))
    nodes = edges.join(summary, "project_id", "left").select(
        F.col("project_id").alias("node"), "parent", *alias_columns(measures)
    )
    return sum_over_descendants(nodes, list(measures)).select(
        F.col("node").alias("project_id"),
        "member_count",
        F.col("depth").alias("max_depth"),
        "reporting_members",
        "critical_members",
        as_amount("actual").alias("actual_usd"),
        as_amount("planned").alias("planned_usd"),
        overrun_ratio(as_amount("actual"), "planned").alias("overrun"),
    )


def sum_over_descendants(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over each ``node`` and all nodes that reach it through ``parent`` edges.

    Each node counts once, even in a cycle. ``depth`` is the distance to the furthest descendant.
    """
    nodes = spool(nodes.withColumn("depth", F.lit(0).cast("long")))
    state = nodes.withColumns(
        {
            "target": F.col("parent"),
            "anchor": named_struct(node="node", steps=F.lit(0).cast("long")),
        }
    )
    for step in count():
        state = spool(_pointer_doubling_step(state, measures, 2**step))
        reached_count, target_count, moved_anchor_count = (
            state.where("reached")
            .agg(F.count("*"), F.count_distinct("target"), F.count_if("anchor_moved"))
            .first()
        )
        # Reached nodes can all have distinct targets only if they all lie on cycles.
        if reached_count == target_count and not moved_anchor_count:
            break

    trees = state.where(~F.col("reached"))
    columns = ("node", *measures, "depth")
    if not reached_count:
        return trees.select(*columns)
    child_totals = trees.withColumns(
        {"node": F.col("parent"), "depth": F.col("depth") + 1}
    )
    subtree_totals = _aggregate_measures(
        nodes.select(*columns).union(child_totals.select(*columns)), "node", measures
    )
    cycles = (
        state.where("reached").select("node", "anchor").join(subtree_totals, "node")
    )
    return trees.select(*columns).union(
        _sum_over_cycles(cycles, measures).select(*columns)
    )


def _aggregate_measures(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in measures]
    return df.groupBy(key).agg(*sums, F.max("depth").alias("depth"))


def _pointer_doubling_step(
    state: DataFrame, measures: Sequence[str], distance: int
) -> DataFrame:
    """Run one iteration of pointer doubling.

    On entry, a node's sums cover its descendants fewer than ``distance`` edges away, its
    ``target`` is the ancestor ``distance`` edges up, and its ``anchor`` is the lowest ID on
    that path. In a cycle, the final anchor identifies the cycle and the node's position in it.
    """
    descendant_totals = _aggregate_measures(state, "target", measures).select(
        F.col("target").alias("node"), F.struct(*measures, "depth").alias("below")
    )
    pointers = F.struct("target", "anchor")
    target_pointers = state.select(
        F.col("node").alias("target"), pointers.alias("above")
    )
    with_target = (
        Panel.of(state.where(F.col("target").isNotNull()), ("target",))
        .join(target_pointers)
        .rows
    )
    without_target = state.where(F.col("target").isNull())

    has_lower_anchor = F.col("above.anchor.node") < F.col("anchor.node")
    target_anchor = F.col("above.anchor").withField(
        "steps", F.col("above.anchor.steps") + distance
    )
    return (
        with_target.unionByName(without_target, allowMissingColumns=True)
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            "parent",
            *[
                (zero_if_null(name) + zero_if_null(f"below.{name}")).alias(name)
                for name in measures
            ],
            F.coalesce(F.col("below.depth") + distance, "depth").alias("depth"),
            F.col("above.target").alias("target"),
            F.when(has_lower_anchor, target_anchor)
            .otherwise(F.col("anchor"))
            .alias("anchor"),
            has_lower_anchor.alias("anchor_moved"),
            F.col("below").isNotNull().alias("reached"),
        )
    )


def _sum_over_cycles(cycles: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Give each cycle node the totals of its whole cycle and attached trees, and its depth.

    Edges point towards the anchor, so a node is reached directly from nodes further
    from the anchor, and only by wrapping around the cycle from nodes nearer to it.
    """
    # Each node's row sorts just before its own ``trail`` row, so its running max excludes it.
    entries = cycles.select(
        F.col("anchor.node").alias("cycle"),
        "anchor.steps",
        "node",
        *measures,
        F.explode(F.array(F.lit(None), F.col("depth") + F.col("anchor.steps"))).alias(
            "trail"
        ),
    )
    is_node = F.col("trail").isNull()
    accumulated = Panel.of(
        materialize(entries), ("cycle",), ("steps", "trail")
    ).accumulate(
        so_far={"nearer_trail": MergeableAggregate.max("trail")},
        overall={
            "longest_trail": MergeableAggregate.max("trail"),
            "length": MergeableAggregate.max(F.col("steps") + 1),
            **{
                name: MergeableAggregate.sum(F.when(is_node, F.col(name)))
                for name in measures
            },
        },
    )
    longest_path = F.greatest("longest_trail", F.col("nearer_trail") + F.col("length"))
    return accumulated.rows.where(is_node).withColumn(
        "depth", longest_path - F.col("steps")
    )
