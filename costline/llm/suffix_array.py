"""Suffix and LCP arrays for a single text shard, and merging of sorted runs across shards."""

import numpy as np

from costline.llm.arrays import differs_from_previous, sliding_uint64

_INDEX_BITS = 21
_INITIAL_DEPTH = 5
_LANE_BYTES = 16

MAX_SHARD_BYTES = 2**_INDEX_BITS - 1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order (Larsson-Sadakane prefix doubling).

    Suffixes that share their first ``depth`` bytes form a group, ranked by its position in the
    array. Each pass sorts only the groups that are still tied, using the rank of the suffix
    ``depth`` bytes ahead, which doubles the depth. The sort key and suffix offset are packed
    into one 64-bit word.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.uint32)
    indices = np.arange(size)
    prefixes = sliding_uint64(data, ">")[:size].astype(np.uint64) >> 8 * (
        8 - _INITIAL_DEPTH
    )
    prefix_lengths = np.minimum(size - indices, _INITIAL_DEPTH).view(np.uint64)
    keys = (prefixes << 3 | prefix_lengths) << _INDEX_BITS | indices.view(np.uint64)
    depth = _INITIAL_DEPTH
    while len(keys):
        keys.sort()
        offsets = keys.view(np.int64) & MAX_SHARD_BYTES
        is_group_start = differs_from_previous(keys >> _INDEX_BITS)
        new_ranks = np.maximum.accumulate(indices * is_group_start) + 1
        suffixes[indices], ranks[offsets] = offsets, new_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        indices, offsets = indices[tied], offsets[tied]
        keys = (
            new_ranks[tied] << _INDEX_BITS | ranks[offsets + depth]
        ) << _INDEX_BITS | offsets
        depth *= 2
    return suffixes


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at ``limit``.

    Kasai's algorithm scans the text and resumes each comparison at the previous LCP minus one.
    This vectorized version splits the text into short lanes that advance in lockstep.
    """
    size = len(data)
    words = sliding_uint64(data).copy()
    predecessor, lcp = np.empty((2, size), np.int64)
    predecessor[suffixes] = np.append(size, suffixes)[:-1]
    lane_lcp = np.zeros(-(-size // _LANE_BYTES), np.int64)
    for step in range(_LANE_BYTES):
        offsets = np.arange(step, size, _LANE_BYTES)
        prev_offsets = predecessor[step::_LANE_BYTES].copy()
        lane_lcp = np.maximum(lane_lcp[: len(offsets)] - 1, 0)
        max_lcp = np.minimum(limit, size - np.maximum(offsets, prev_offsets))
        active_lanes = np.flatnonzero(lane_lcp < max_lcp)
        while len(active_lanes):
            matched = lane_lcp[active_lanes]
            diff_bits = (
                words[offsets[active_lanes] + matched]
                ^ words[prev_offsets[active_lanes] + matched]
            )
            matched += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lane_lcp[active_lanes] = matched
            active_lanes = active_lanes[
                (diff_bits == 0) & (matched < max_lcp[active_lanes])
            ]
        lcp[step::_LANE_BYTES] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return lcp[suffixes]


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs of distinct records that have ``string`` and ``copies`` fields.

    Runs are merged pairwise by binary search, summing the ``copies`` of equal strings.
    """
    if len(runs) == 1:
        return runs[0].copy()
    left = merge_runs(runs[: len(runs) // 2])
    right = merge_runs(runs[len(runs) // 2 :])
    insert_indices = np.searchsorted(left["string"], right["string"])
    is_match = (
        left["string"][np.minimum(insert_indices, len(left) - 1)] == right["string"]
    )
    left["copies"][insert_indices[is_match]] += right["copies"][is_match]
    return np.insert(left, insert_indices[~is_match], right[~is_match])
