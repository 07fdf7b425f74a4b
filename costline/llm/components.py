"""Connected components of a graph with 64-bit integer node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.functions.columns import explode_structs, named_struct
from costline.workspace import spool

EDGE_SCHEMA = "left long, right long"


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the edges with vectorized union-find and return each node's smallest reachable index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def connected_components(edges: DataFrame, edges_per_task: int = 100_000) -> DataFrame:
    """Label each ``node`` in the edges with a ``component``, which is the id of one of its members.

    Uses randomized graph contraction: in each round, every node picks a leader from itself and its
    neighbours by lowest random rank. This shrinks the graph by a constant factor, even for long
    chains. Rounds continue until the remaining edges fit in one task. Leader selection uses partial
    aggregation, and the joins are plain joins between materialized tables, so Spark can split the
    skewed partitions caused by high-degree nodes.
    """
    leader_mappings: list[DataFrame] = []
    edges = spool(edges)
    while not leader_mappings or edges.count() > edges_per_task:
        leader_mappings.append(spool(_select_leaders(edges, seed=len(leader_mappings))))
        edges = spool(_contract_edges(edges, leader_mappings[-1]))

    labels = edges.groupBy().applyInArrow(
        _label_components_locally, "node long, component long"
    )
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("left", "right")
    candidates = explode_structs(
        *[
            named_struct(node=node, leader=leader)
            for node in endpoints
            for leader in endpoints
        ]
    )
    rank = F.xxhash64(F.lit(seed), "leader")
    return (
        edges.select(candidates)
        .groupBy("node")
        .agg(F.min_by("leader", rank).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("left", "one"), "left")
        .join(leaders.toDF("right", "other"), "right")
        .filter("one != other")
        .select(
            F.least("one", "other").alias("left"),
            F.greatest("one", "other").alias("right"),
        )
        .distinct()
    )


def _label_components_locally(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["left"].to_numpy(), edges["right"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = union_find(np.arange(len(nodes)), *indices.reshape(endpoints.shape))
    return pa.table({"node": nodes, "component": nodes[roots]})
