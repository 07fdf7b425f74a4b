"""Link fingerprints by Hamming distance: probe each bit partition, then verify the candidates."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.llm.arrays import split_ranges_by_size, expand_ranges
from costline.llm.components import EDGE_SCHEMA, union_find
from costline.llm.joins import broadcast_if_small
from costline.llm.pigeonhole import BitPartition

_CANDIDATES_PER_BATCH = 2**19


def find_spanning_edges(
    fingerprints: DataFrame,
    plan: Sequence[BitPartition],
    max_distance: int,
    tile_rows: int,
) -> DataFrame:
    """Return edges that span the connected components of the fingerprint similarity graph.

    Two distinct fingerprints are adjacent if their Hamming distance is at most ``max_distance``.
    Each tile verifies all its candidates, but emits only a spanning forest of the matching pairs.
    """
    probes = _generate_probes(fingerprints, plan)
    expected_probes = (
        fingerprints.count() * sum(len(partition.flips()) + 1 for partition in plan) / 2
    )
    num_cells = max(1, math.ceil(4 * expected_probes / tile_rows))
    tiles = _tile_skewed_buckets(
        probes.withColumn("cell", F.pmod("bucket", F.lit(num_cells))), tile_rows
    )
    return tiles.groupBy("cell", "tile").applyInArrow(
        lambda tile: _build_spanning_forest(tile, max_distance), EDGE_SCHEMA
    )


def _generate_probes(
    fingerprints: DataFrame, plan: Sequence[BitPartition]
) -> DataFrame:
    """Emit one row per bucket that a fingerprint probes, with ``home`` marking its own bucket.

    Distance is symmetric, so only the higher of two neighbouring buckets needs to probe the other.
    """

    def build_partition_probes(partition: BitPartition) -> DataFrame:
        home_key = F.col("fingerprint").bitwiseAND(partition.mask())
        probe_key = home_key.bitwiseXOR(F.col("flip"))
        flips = F.lit(np.array(partition.flips(), np.int64))
        return (
            fingerprints.withColumn("flip", F.explode(flips))
            .filter(probe_key <= home_key)
            .select(
                "fingerprint",
                F.xxhash64(F.lit(partition.mask()), probe_key).alias("bucket"),
                (probe_key == home_key).alias("home"),
            )
        )

    return reduce(DataFrame.union, map(build_partition_probes, plan))


def _tile_skewed_buckets(probes: DataFrame, tile_rows: int) -> DataFrame:
    """Split each oversized cell into a grid of tiles to limit skew.

    Each pair of a probe-side row (``visits``) and a build-side row (``hosts``) in a cell shares
    exactly one tile.
    """
    grids = broadcast_if_small(
        probes.groupBy("cell")
        .agg(
            F.greatest(F.ceil(F.count_if("home") / tile_rows), F.lit(1)).alias(
                "height"
            ),
            F.ceil(F.count("*") / tile_rows).alias("width"),
        )
        .filter("width > 1")
    )
    height = F.col("height")
    width = F.col("width")
    tile = F.col("tile")
    grid_row = F.pmod(F.xxhash64("fingerprint", "bucket"), height)
    grid_column = F.pmod(F.xxhash64("bucket", "fingerprint"), width)
    probe_tiles = F.sequence(grid_column, height * width - 1, width)
    build_tiles = F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    tiles = F.when(
        F.col("home") & (width > 1), F.array_union(probe_tiles, build_tiles)
    ).otherwise(probe_tiles)
    return (
        probes.join(grids, "cell", "left")
        .fillna({"height": 1, "width": 1})
        .withColumn("tile", F.explode(tiles))
        .select(
            "cell",
            "tile",
            "bucket",
            "fingerprint",
            (F.col("home") & (tile - tile % width == grid_row * width)).alias("hosts"),
            (tile % width == grid_column).alias("visits"),
        )
    )


def _build_spanning_forest(tile: pa.Table, max_distance: int) -> pa.Table:
    tile = tile.sort_by("bucket")
    buckets, is_build, is_probe = (
        tile[name].to_numpy() for name in ("bucket", "hosts", "visits")
    )
    nodes, node_ids = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    bucket_starts = np.searchsorted(buckets[is_build], buckets[is_probe])
    counts = (
        np.searchsorted(buckets[is_build], buckets[is_probe], "right") - bucket_starts
    )
    build_nodes = node_ids[is_build]
    probe_nodes = node_ids[is_probe]
    bits = nodes.view(np.uint64)

    roots = np.arange(len(nodes))
    for start, end in split_ranges_by_size(counts, _CANDIDATES_PER_BATCH):
        probe_ids = np.repeat(probe_nodes[start:end], counts[start:end])
        build_ids = build_nodes[
            expand_ranges(bucket_starts[start:end], counts[start:end])
        ]
        is_match = np.bitwise_count(bits[probe_ids] ^ bits[build_ids]) <= max_distance
        roots = union_find(roots, probe_ids[is_match], build_ids[is_match])
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"left": nodes[roots[is_non_root]], "right": nodes[is_non_root]})
