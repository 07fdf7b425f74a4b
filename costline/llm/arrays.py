"""Helpers for splitting Arrow batches by size and processing their strings as NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_OVERHEAD_BYTES = 64


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, plus one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in split_ranges_by_size(sizes, max_bytes):
            yield batch.slice(start, end - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose sizes sum to at most ``limit``, plus one item."""
    return pairwise(
        [*run_starts((np.cumsum(sizes) - sizes) // limit).tolist(), len(sizes)]
    )


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the zero-based offsets that delimit them."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes; inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read 8 bytes as a zero-padded uint64 at every position from 0 to ``len(data)``, inclusive."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), f"{byte_order}u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, start + 1, ...`` of each range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and wherever the value changes."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(differs_from_previous(values))


def count_set_bits(
    row_indices: np.ndarray, masks: np.ndarray, row_count: int
) -> np.ndarray:
    """Count, per row and bit position, the one-byte masks that have that bit set."""
    mask_counts = np.bincount(
        row_indices << 8 | masks, minlength=row_count << 8
    ).reshape(-1, 256)
    return mask_counts @ (np.arange(256)[:, None] >> np.arange(8) & 1)


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word starts, word ends and the word count per text."""
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    word_continues = np.append(is_word_byte[:-1] & is_word_byte[1:], False)[: len(data)]
    word_continues[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(is_word_byte & ~np.roll(word_continues, 1))
    ends = np.flatnonzero(is_word_byte & ~word_continues) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_bucket(values: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash 64-bit integers uniformly into buckets numbered from 0."""
    return (splitmix64(values) >> np.uint64(1)).view(np.int64) % num_buckets


def fibonacci_hash_bucket(
    values: np.ndarray, num_buckets: int | np.ndarray
) -> np.ndarray:
    """Like :func:`hash_bucket`, but with division-free Fibonacci hashing, for under 2**31 buckets."""
    fractions = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return fractions.view(np.int64) * num_buckets >> 32
