"""Content-defined anchors (minimizers) for grouping identical byte windows across a corpus.

A window's anchor is the minimum hash among its substrings of about a third of its length. It
depends only on the window's content, and adjacent windows in a text usually share an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from costline.llm.arrays import differs_from_previous, sliding_uint64, splitmix64

SUBSTRING_HASH_BUCKETS = 2**21

_STRINGS_PER_CHUNK = 2**15
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class Passages(NamedTuple):
    """Runs of consecutive windows that share an anchor position and are therefore all distinct.

    Each passage has a text index, a range of window start offsets and an anchor hash.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def split_into_passages(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    is_common: np.ndarray | None = None,
) -> Passages:
    """Group all ``length``-byte windows of the texts delimited by ``offsets`` into passages.

    A text's passages do not depend on adjacent texts, so task retries produce the same result.
    Substrings whose hash bucket is flagged in ``is_common`` only anchor windows with no alternative.
    """
    segments = np.hstack(
        [
            np.empty((5, 0), np.int64),
            *_iter_anchor_chunks(data, offsets, length, is_common),
        ]
    )
    text_idx, start, end, anchor, anchor_pos = segments
    is_start = differs_from_previous(anchor_pos)
    return Passages(
        text_idx[is_start],
        start[is_start],
        end[np.roll(is_start, -1)],
        anchor[is_start],
    )


def count_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Count the candidate anchor substrings in each hash bucket."""
    return np.bincount(
        _hash_buckets(_rolling_hashes(data, _anchor_width(length))),
        minlength=SUBSTRING_HASH_BUCKETS,
    )


def _anchor_width(length: int) -> int:
    return 2 ** (max(length // 3, 1).bit_length() - 1)


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes & SUBSTRING_HASH_BUCKETS - 1


def _iter_anchor_chunks(
    data: np.ndarray, offsets: np.ndarray, length: int, is_common: np.ndarray | None
) -> Iterator[np.ndarray]:
    width = _anchor_width(length)
    position_bits = (_STRINGS_PER_CHUNK + length).bit_length()
    text_bounds = np.sort(np.concatenate([offsets[:-1], offsets[1:] - length + 1]))
    for chunk_start in range(0, len(data) - length + 1, _STRINGS_PER_CHUNK):
        hashes = _rolling_hashes(
            data[chunk_start : chunk_start + _STRINGS_PER_CHUNK + length - 1], width
        )
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        sort_keys = hashes >> 2 & -(2**position_bits) | np.arange(len(hashes))
        if is_common is not None:
            sort_keys += is_common[_hash_buckets(hashes)] * 2**62
        min_keys = _sliding_min(sort_keys, length - width + 1)
        is_start = differs_from_previous(min_keys)
        low, high = np.searchsorted(
            text_bounds, [chunk_start, chunk_start + len(min_keys)]
        )
        is_start[text_bounds[low:high] - chunk_start] = True
        start = chunk_start + np.flatnonzero(is_start)
        end = np.append(start[1:], chunk_start + len(min_keys))
        anchor_pos = min_keys[start - chunk_start] % 2**position_bits
        text_idx = np.searchsorted(offsets, start, "right") - 1
        segments = [
            text_idx,
            start - offsets[text_idx],
            end - offsets[text_idx],
            hashes[anchor_pos],
            chunk_start + anchor_pos,
        ]
        yield np.stack(segments)[:, start + length <= offsets[text_idx + 1]]


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at every position. ``width`` must be a power of two."""
    span = min(width, 8)
    hashes = splitmix64(sliding_uint64(data)[: len(data) - span + 1] & 256**span - 1)
    while span < width:
        hashes = hashes[:-span] * np.uint64(_GOLDEN_RATIO + 2 * span) + hashes[span:]
        span *= 2
    return hashes.view(np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    span = 1
    while span < width:
        stride = min(span, width - span)
        values = np.minimum(values[:-stride], values[stride:])
        span += stride
    return values
