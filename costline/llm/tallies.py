"""Sum-by-key aggregation in NumPy, with partial sums shuffled as compressed blocks.

A tally is an ``int64`` matrix with keys in the first row and values in the remaining rows.
With one entry per word of a corpus, a block takes about a fifth of the bytes and a tenth of
the time of the equivalent Spark rows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from costline.llm.arrays import run_starts

BLOCK_SCHEMA = "shard long, block binary"

_MIN_PENDING_KEYS = 2**19
_PLACES_PER_SHARD = 2**16


def sum_by_key(tally: np.ndarray, key_rows: int = 1) -> np.ndarray:
    """Sum the values for each key and return a tally sorted by key, ascending.

    The first ``key_rows`` rows hold the key and any fields it determines, and are not summed.
    """
    order = np.argsort(tally[0], kind="stable")
    starts = run_starts(tally[0, order])
    sums = np.add.reduceat(tally[key_rows:].take(order, axis=1), starts, axis=1)
    return np.vstack([tally[:key_rows].take(order[starts], axis=1), sums])


def sum_stream_by_key(
    tallies: Iterable[np.ndarray], max_keys: float = np.inf, key_rows: int = 1
) -> Iterator[np.ndarray]:
    """Sum a stream of tallies by key, flushing the partial sum whenever it exceeds ``max_keys``."""
    buffer: list[np.ndarray] = []
    pending_keys = 0
    for tally in tallies:
        buffer.append(tally)
        pending_keys += tally.shape[1]
        if pending_keys >= max(_MIN_PENDING_KEYS, buffer[0].shape[1]):
            buffer = [sum_by_key(np.hstack(buffer), key_rows)]
            pending_keys = 0
            if buffer[0].shape[1] > max_keys:
                yield buffer.pop()
    if buffer:
        yield sum_by_key(np.hstack(buffer), key_rows)


def encode_block(tally: np.ndarray) -> bytes:
    """Compress a tally with Zstandard after delta-encoding its keys and splitting into byte planes.

    Sorted keys compress best. High-order bytes that are zero throughout a row are omitted.
    """
    delta_encoded = np.array(tally, "<i8", order="C")
    delta_encoded[0, 1:] -= tally[0, :-1]
    row_maxima = delta_encoded.view("<u8").max(axis=1, initial=1).tolist()
    widths = [(value.bit_length() + 7) // 8 for value in row_maxima]
    value_bytes = delta_encoded.view(np.uint8).reshape(*tally.shape, 8)
    compressor = zstandard.ZstdCompressor(1).compressobj(sum(widths) * tally.shape[1])
    # Flush after each plane so that its entropy coding fits its own byte distribution.
    parts = [
        compressor.compress(plane.copy().data)
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in _split_byte_planes(value_bytes, widths)
    ]
    return b"".join([bytes([len(tally), *widths]), *parts, compressor.flush()])


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block produced by :func:`encode_block` into a tally."""
    widths = block[1 : 1 + block[0]]
    payload = block[1 + block[0] :]
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        sum(widths), -1
    )
    value_bytes = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    for target, plane in zip(
        _split_byte_planes(value_bytes, widths), planes, strict=True
    ):
        target[:] = plane
    tally = value_bytes.view("<i8")[:, :, 0]
    np.cumsum(tally[0], out=tally[0])
    return tally


def _split_byte_planes(
    value_bytes: np.ndarray, widths: Iterable[int]
) -> list[np.ndarray]:
    return [
        value_bytes[row, :, byte_index]
        for row, width in enumerate(widths)
        for byte_index in range(width)
    ]


def coalesce_counts(
    tallies: Iterable[np.ndarray], min_entries: int
) -> Iterator[np.ndarray]:
    """Concatenate small tallies until they reach ``min_entries``, to produce fewer blocks."""
    buffer, size = [], 0
    for tally in tallies:
        buffer.append(tally)
        size += tally.shape[-1]
        if size >= min_entries:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def dealt(tally: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Partition a tally by shard id into one encoded block per shard, preserving entry order."""
    sort_keys = np.sort(shard_ids << 32 | np.arange(len(shard_ids)))
    sorted_shard_ids = sort_keys >> 32
    order = sort_keys & 2**32 - 1
    tally, starts = tally.take(order, axis=1), run_starts(sorted_shard_ids)
    blocks = [
        encode_block(tally[:, start:end])
        for start, end in pairwise([*starts, len(shard_ids)])
    ]
    return pa.record_batch(
        {"shard": sorted_shard_ids[starts], "block": pa.array(blocks, pa.binary())}
    )


def iter_block_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of block batches as Python tuples, one at a time."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)


def iter_decoded_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Lazily decode each ``block`` into a tally."""
    return (
        decode_block(block.as_py()) for batch in batches for block in batch["block"]
    )


def _to_block_batch(shard: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"shard": [shard], "block": [encode_block(total)]})


def sum_by_shard(
    blocks_df: DataFrame,
    to_batch: Callable[[int, np.ndarray], pa.RecordBatch] = _to_block_batch,
    schema: str = BLOCK_SCHEMA,
    key_rows: int = 1,
) -> DataFrame:
    """Sum each shard's blocks, by default into one block. Tasks hold one shard's sum at a time."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(iter_block_rows(batches), itemgetter(0)):
            (total,) = sum_stream_by_key(
                (decode_block(block) for _, block in rows), key_rows=key_rows
            )
            yield to_batch(shard, total)

    return (
        blocks_df.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(sum_partition, schema)
    )


def sum_count_vectors(
    df: DataFrame,
    size: int,
    compute_vectors: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
) -> np.ndarray:
    """Sum the count vectors of length ``size`` from all partitions and collect the result."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = np.zeros(size, np.int64)
        for vector in compute_vectors(batches):
            subtotal += vector
        indices = np.flatnonzero(subtotal)
        yield dealt(
            np.stack([indices, subtotal[indices]]), indices // _PLACES_PER_SHARD
        )

    total = np.zeros(size, np.int64)
    for row in sum_by_shard(df.mapInArrow(sum_partition, BLOCK_SCHEMA)).collect():
        indices, counts = decode_block(row.block)
        total[indices] = counts
    return total
