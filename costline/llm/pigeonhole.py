"""Plan a Hamming-distance search using the general pigeonhole principle (Qin et al., 2018).

Split 64 bits into ``m`` partitions and assign thresholds that sum to ``d - m + 1``. Any two
fingerprints within Hamming distance ``d`` are then within the threshold in at least one partition.
A threshold of -1 excludes its partition. All such plans are exact and differ only in cost.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costline.llm.tallies import sum_count_vectors

_FINGERPRINT_BITS = 64
_HISTOGRAM_BITS = 11

BitPositions = tuple[int, ...]


class BitPartition(NamedTuple):
    """A set of bit positions and the maximum Hamming distance on them for a candidate pair."""

    bits: BitPositions
    threshold: int

    def mask(self) -> int:
        """Return the partition's bitmask as a signed 64-bit integer."""
        return _to_bitmask(self.bits)

    def flips(self) -> list[int]:
        """Return every XOR mask that flips at most ``threshold`` of the partition's bits."""
        distances = range(self.threshold + 1)
        return [
            _to_bitmask(flipped)
            for distance in distances
            for flipped in combinations(self.bits, distance)
        ]


def plan_search(
    fingerprints: DataFrame, max_distance: int, probe_cost: float
) -> list[BitPartition]:
    """Choose the cheapest partitions and thresholds for materialized, distinct fingerprints.

    ``probe_cost`` is the cost of one probe relative to verifying one candidate. Small inputs get
    many narrow exact-match partitions; large inputs get fewer, wider partitions with unequal
    thresholds. The statistics are computed over all rows and have a fixed size.
    """
    num_fingerprints = fingerprints.count()
    correlations = _compute_bit_correlations(fingerprints, num_fingerprints)
    layouts = [
        group_correlated_bits(correlations, num_partitions)
        for num_partitions in range(2, max_distance + 3)
    ]
    distributions = _estimate_distance_distributions(
        fingerprints, sum(layouts, []), max_distance
    )

    def estimate_costs(bits: BitPositions) -> list[float]:
        probe_counts = np.array(
            [math.comb(len(bits), distance) for distance in range(max_distance + 1)]
        )
        return [
            0.0,
            *np.cumsum(
                probe_cost * probe_counts + num_fingerprints * distributions[bits]
            ),
        ]

    plans = [
        (allocate_thresholds([*map(estimate_costs, layout)]), layout)
        for layout in layouts
    ]
    (_, thresholds), layout = min(plans)
    return [
        BitPartition(*partition)
        for partition in zip(layout, thresholds, strict=True)
        if partition[1] >= 0
    ]


def group_correlated_bits(
    correlations: np.ndarray, num_partitions: int
) -> list[BitPositions]:
    """Greedily build equal-width partitions around the most correlated unassigned bits.

    This concentrates bits with poor selectivity in a few partitions, which can then be given low
    thresholds.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(_FINGERPRINT_BITS))
    unassigned = list(range(_FINGERPRINT_BITS))
    layout = []
    for width in map(len, np.array_split(unassigned, num_partitions)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        layout.append(tuple(group))
    return layout


def allocate_thresholds(
    costs: Sequence[Sequence[float]],
) -> tuple[float, tuple[int, ...]]:
    """Find the minimum total cost and its thresholds by dynamic programming over the partitions.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` in partition ``i``, for ``t`` from -1 to the
    maximum distance. The values ``t + 1`` must sum to the maximum distance plus one.
    """
    best = [(cost, (units - 1,)) for units, cost in enumerate(costs[0])]
    for partition_costs in costs[1:]:
        best = [
            min(
                (
                    best[budget - units][0] + partition_costs[units],
                    (*best[budget - units][1], units - 1),
                )
                for units in range(budget + 1)
            )
            for budget in range(len(partition_costs))
        ]
    return best[-1]


def _to_bitmask(bits: BitPositions) -> int:
    return sum(-(2**bit) if bit == _FINGERPRINT_BITS - 1 else 2**bit for bit in bits)


def _iter_bit_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        raw_bytes = batch["fingerprint"].to_numpy().astype("<i8").view(np.uint8)
        yield np.unpackbits(raw_bytes, bitorder="little").reshape(
            -1, _FINGERPRINT_BITS
        ).astype(float)


def _compute_bit_correlations(
    fingerprints: DataFrame, num_fingerprints: int
) -> np.ndarray:
    def count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            (bits.T @ bits).astype(np.int64).ravel()
            for bits in _iter_bit_matrices(batches)
        )

    joint_probs = sum_count_vectors(
        fingerprints, _FINGERPRINT_BITS**2, count_cooccurrences
    ).reshape(_FINGERPRINT_BITS, -1) / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _estimate_distance_distributions(
    fingerprints: DataFrame, partitions: list[BitPositions], max_distance: int
) -> dict[BitPositions, np.ndarray]:
    """Estimate the fraction of all pairs at Hamming distance 0, 1, ... within each partition.

    Partitions are split into slices narrow enough for a histogram. Each slice's distribution is
    exact, and the slices are assumed to be independent.
    """
    slices = sorted(
        {
            bit_slice
            for bits in partitions
            for bit_slice in batched(bits, _HISTOGRAM_BITS)
        }
    )
    values = np.arange(2**_HISTOGRAM_BITS)
    weights = np.zeros((_FINGERPRINT_BITS, len(slices)))
    for slice_index, bit_slice in enumerate(slices):
        weights[list(bit_slice), slice_index] = 2 ** np.arange(len(bit_slice))
    num_bins = len(slices) * len(values)

    def count_slice_values(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for bits in _iter_bit_matrices(batches):
            bin_indices = (bits @ weights).astype(np.int64) + np.arange(
                0, num_bins, len(values)
            )
            yield np.bincount(bin_indices.ravel(), minlength=num_bins)

    def compute_distribution(histogram: np.ndarray) -> np.ndarray:
        mass_at_distance = np.zeros((max_distance + 1, len(values)))
        mass_at_distance[0] = histogram / max(histogram.sum(), 1)
        for bit in range(_HISTOGRAM_BITS):
            mass_at_distance[1:] += mass_at_distance[:-1, values ^ 1 << bit]
        return mass_at_distance @ mass_at_distance[0]

    histograms = sum_count_vectors(fingerprints, num_bins, count_slice_values).reshape(
        len(slices), -1
    )
    slice_distributions = dict(
        zip(slices, map(compute_distribution, histograms), strict=True)
    )
    return {
        bits: reduce(
            np.convolve, map(slice_distributions.get, batched(bits, _HISTOGRAM_BITS))
        )[: max_distance + 1]
        for bits in partitions
    }
