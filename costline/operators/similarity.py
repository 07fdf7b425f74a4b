"""Nearest-neighbour search over project overrun curves, without an all-pairs comparison.

The space is partitioned into cells of bounded size, as in a k-d tree. Each curve is first
matched within its own cell to get a search radius, and then only against the other
cells within that radius. The tree itself is stored as DataFrames.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import DCT
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costline.functions.columns import named_struct
from costline.operators.stages import NUM_STAGES
from costline.session import get_shuffle_partitions
from costline.skew.panel import Panel
from costline.skew.running import MergeableAggregate
from costline.workspace import materialize, spool

# A cell's id is its path from the root, with one quartile digit per level.
_ROOT_CELL = ""
_QUARTILES = [0.25, 0.5, 0.75]


def find_similar_projects(
    curves: DataFrame,
    neighbours: int = 5,
    tolerance: float = 0.1,
    cell_size: int = 2048,
) -> DataFrame:
    """Find each project's nearest neighbours by Euclidean distance between ``curve`` values.

    Each match's distance is at most ``1 + tolerance`` times that of the true neighbour
    of the same rank. A tolerance of 0 gives exact results but searches more cells.
    """
    top_k = neighbours + 1
    if cell_size < top_k:
        raise ValueError("a cell must have room for a project and its neighbours")
    curves = materialize(curves)

    # Projects with identical curves are interchangeable: run one query per distinct curve,
    # and keep at most top_k duplicates, since no result can include more.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("curve").orderBy("project_id")
    )
    points = _with_rotated_coordinates(
        curves.withColumn("twin", duplicate_rank).where(F.col("twin") <= top_k)
    )
    indexed_points, levels = _partition_into_cells(points, cell_size)
    packed_cells = materialize(_pack_points(indexed_points, ["cell"], "resident"))
    queries = indexed_points.where(F.col("twin") == 1)

    matches = materialize(
        _find_nearest_in_cell(
            _pack_points(queries, ["cell"], "seeker"), packed_cells, top_k
        )
    )
    if levels:
        radius = F.when(F.count("*") == top_k, F.max("distance")).otherwise(
            float("inf")
        )
        radii = matches.groupBy("project_id").agg(
            (radius / (1 + tolerance)).alias("radius")
        )
        probes = _find_cells_within_radius(queries.join(radii, "project_id"), levels)
        query_batches = spool(_batch_queries_by_cell(probes, cell_size))
        matches = matches.union(
            _find_nearest_in_cell(
                query_batches,
                _replicate_cells_per_batch(packed_cells, query_batches),
                top_k,
            )
        )

    distance_window = Window.partitionBy("project_id").orderBy(
        "distance", "similar_project_id"
    )
    top_matches = (
        matches.withColumn("place", F.row_number().over(distance_window))
        .where(F.col("place") <= top_k)
        .groupBy("project_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("distance", "similar_project_id"))
            ).alias("best")
        )
        .join(queries, "project_id")
        .select("curve", "best")
    )
    non_self_matches = F.filter(
        "best", lambda match: match["similar_project_id"] != F.col("project_id")
    )
    return (
        Panel.of(curves, ("curve",))
        .join(top_matches)
        .rows.select("project_id", F.posexplode(non_self_matches).alias("at", "match"))
        .where(F.col("at") < neighbours)
        .select(
            "project_id",
            (F.col("at") + 1).cast("long").alias("similarity_rank"),
            "match.similar_project_id",
            "match.distance",
        )
    )


def _with_rotated_coordinates(curves: DataFrame) -> DataFrame:
    """Add each curve's DCT as ``point``. This preserves distances and tightens bounding boxes."""
    vectors = curves.withColumn("vector", array_to_vector("curve"))
    rotated = DCT(inputCol="vector", outputCol="rotated").transform(vectors)
    return rotated.select(*curves.columns, vector_to_array("rotated").alias("point"))


def _compute_cell_stats(points: DataFrame, cell_size: int) -> DataFrame:
    """Compute each cell's bounding box and, if oversized, the quartiles of its highest-variance axis."""
    coordinates = [F.col("point")[axis] for axis in range(NUM_STAGES)]
    candidate_splits = [
        named_struct(
            spread=F.when(F.min(value) < F.max(value), F.var_pop(value)),
            axis=F.lit(axis),
            cuts=F.percentile_approx(value, _QUARTILES, 100),
            lowest=F.min(value),
        )
        for axis, value in enumerate(coordinates)
    ]
    best_split = F.array_max(F.array(*candidate_splits))
    return points.groupBy("cell").agg(
        F.array(
            *[
                named_struct(low=F.min(value), high=F.max(value))
                for value in coordinates
            ]
        ).alias("box"),
        F.when(
            (F.count("*") > cell_size) & best_split["spread"].isNotNull(), best_split
        ).alias("split"),
    )


def _partition_into_cells(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf ``cell``, and the cells of each level below the root."""
    value = F.col("point")[F.col("split.axis")]
    # The minimum always goes to the first child, so a cell splits even when most values are tied.
    is_above_min = value > F.col("split.lowest")
    child_index = F.size(
        F.filter("split.cuts", lambda cut: is_above_min & (cut <= value))
    )
    pending = points.withColumn("cell", F.lit(_ROOT_CELL))
    leaf_points, levels = [], []
    while True:
        pending = spool(pending)
        cells = materialize(_compute_cell_stats(pending, cell_size))
        levels.append(cells)
        if cells.where(F.col("split").isNotNull()).isEmpty():
            return reduce(DataFrame.unionByName, leaf_points, pending), levels[1:]
        with_splits = Panel.of(pending, ("cell",)).join(cells.drop("box")).rows
        leaf_points.append(with_splits.where(F.col("split").isNull()).drop("split"))
        pending = (
            with_splits.where(F.col("split").isNotNull())
            .withColumn("cell", F.concat("cell", child_index.cast("string")))
            .drop("split")
        )


def _distance_to_box() -> Column:
    def axis_distance(axis: int) -> Column:
        value = F.col("point")[axis]
        bounds = F.col("box")[axis]
        return F.greatest(bounds["low"] - value, value - bounds["high"], F.lit(0.0))

    return F.sqrt(sum(axis_distance(axis) ** 2 for axis in range(NUM_STAGES)))


def _find_cells_within_radius(queries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Traverse the tree and return one row per query and leaf cell in range, excluding its own."""
    root_queries = queries.withColumns(
        {"home": F.col("cell"), "cell": F.lit(_ROOT_CELL)}
    )
    # Rows fan out at each level, so repartition across all tasks up front.
    frontier = spool(
        root_queries.repartition(get_shuffle_partitions(queries.sparkSession), "curve")
    )
    is_within_radius = _distance_to_box() < F.col("radius")
    child = named_struct(child="cell", box="box", is_leaf=F.col("split").isNull())
    parent_id = F.left("cell", F.length("cell") - 1)
    probes = []
    for cells in levels:
        children_by_parent = cells.groupBy(parent_id.alias("cell")).agg(
            F.collect_list(child).alias("children")
        )
        in_range = spool(
            Panel.of(frontier, ("cell",))
            .join(children_by_parent)
            .rows.select("*", F.inline("children"))
            .where(is_within_radius)
            .withColumn("cell", F.col("child"))
            .select(*frontier.columns, "is_leaf")
        )
        probes.append(
            in_range.where(F.col("is_leaf") & (F.col("cell") != F.col("home")))
        )
        frontier = in_range.where(~F.col("is_leaf")).drop("is_leaf")
    return reduce(DataFrame.unionByName, probes)


def _batch_queries_by_cell(probes: DataFrame, batch_size: int) -> DataFrame:
    """Pack each cell's queries into batches of at most ``batch_size``, bounding row size under skew."""
    numbered = Panel.of(probes, ("cell",), ("project_id",)).accumulate(
        {"turn": MergeableAggregate.sum(F.lit(1))}
    )
    batched = numbered.rows.withColumn("party", F.ceil(F.col("turn") / batch_size))
    return _pack_points(batched, ["cell", "party"], "seeker")


def _replicate_cells_per_batch(
    packed_cells: DataFrame, query_batches: DataFrame
) -> DataFrame:
    """Replicate each probed cell once per query batch, so its batches can run in separate tasks."""
    batch_counts = query_batches.groupBy("cell").agg(F.max("party").alias("party"))
    batch_id = F.explode(F.sequence(F.lit(1), "party"))
    return packed_cells.join(batch_counts, "cell").withColumn("party", batch_id)


def _pack_points(points: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Collect each size-bounded group into one row with arrays of its ids and flattened curves."""
    members = F.sort_array(F.collect_list(F.struct("project_id", "curve"))).alias(
        "members"
    )
    return (
        points.groupBy(*keys)
        .agg(members)
        .select(
            *keys,
            F.col("members.project_id").alias(f"{prefix}_ids"),
            F.flatten("members.curve").alias(f"{prefix}_curves"),
        )
    )


def _find_nearest_in_cell(
    packed_queries: DataFrame, packed_cells: DataFrame, top_k: int
) -> DataFrame:
    """Find each query's ``top_k`` nearest points within the cell it is joined to."""

    def compute_top_k(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (row for batch in batches for row in batch.itertuples()):
            query_vectors = pair.seeker_curves.reshape(len(pair.seeker_ids), -1)
            candidate_vectors = pair.resident_curves.reshape(len(pair.resident_ids), -1)
            k = min(top_k, len(candidate_vectors))
            # Squared distance minus the query's squared norm, which does not affect the ranking.
            scores = (candidate_vectors**2).sum(
                axis=1
            ) - 2 * query_vectors @ candidate_vectors.T
            nearest_indices = np.argpartition(scores, k - 1, axis=1)[:, :k]
            distances = np.linalg.norm(
                candidate_vectors[nearest_indices] - query_vectors[:, np.newaxis],
                axis=2,
            )
            yield pd.DataFrame(
                {
                    "project_id": np.repeat(pair.seeker_ids, k),
                    "similar_project_id": pair.resident_ids[nearest_indices].ravel(),
                    "distance": distances.ravel(),
                }
            )

    output_schema = "project_id string, similar_project_id string, distance double"
    join_keys = [key for key in ("cell", "party") if key in packed_cells.columns]
    return packed_queries.join(packed_cells, join_keys).mapInPandas(
        compute_top_k, output_schema
    )
