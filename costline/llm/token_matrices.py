"""Packed token ids in binary form, ready for a training loop."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from costline.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    to_bytes_and_offsets,
    expand_ranges,
    lengths_to_offsets,
)
from costline.llm.best_fit import best_fit_decreasing
from costline.llm.tokens import (
    TEXT_BYTES_PER_BATCH,
    CachingEncoder,
    Vocabulary,
    split_into_pieces,
    select_utf8_texts,
)

SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, dtype string, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)

_CELLS_PER_BATCH = 2**20


def pack_token_matrices(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    pad_id: int = 0,
    pool_tokens: int = 2**23,
) -> DataFrame:
    """Tokenize documents and pack them with best-fit decreasing, returning one row per sequence.

    ``input_ids`` and ``position_ids`` hold ``sequence_length`` values of the NumPy ``dtype``;
    positions restart at 0 in each segment and are 0 in the padding. ``cu_seqlens`` holds the
    cumulative segment lengths, from 0 to ``n_tokens``. ``doc_ids`` and ``doc_starts`` record each
    segment's source, so a long document that was split into full sequences and a remainder can
    be reassembled. An empty text produces only the EOS token, and duplicate rows are each packed.

    Each task packs its own documents in pools of about ``pool_tokens``; nothing is shuffled.
    """
    dtype = (
        "<u2" if max(vocabulary.size, pad_id + 1, sequence_length) <= 2**16 else "<u4"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_token_pools(
            batches, CachingEncoder(vocabulary), dtype, pool_tokens
        ):
            for batch in _pack_pool(pool, sequence_length, pad_id):
                yield batch.add_column(
                    0, "sequence_id", pa.array(next_id + np.arange(len(batch)))
                )
                next_id += len(batch)

    return select_utf8_texts(documents).mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def write_token_matrices(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet to a new directory and read them back as a DataFrame.

    Row groups are kept small, so that a trainer can load them one by one as matrices.
    """
    sequences.write.option("parquet.block.size", 32 * 2**20).parquet(path)
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


class TrainingBatch(NamedTuple):
    """Matrices with one row per sequence, and each row's cumulative segment lengths."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


def as_matrices(sequences: pa.RecordBatch) -> TrainingBatch:
    """View one or more stored sequences as matrices, without copying their ids."""
    dtype = sequences["dtype"][0].as_py()
    input_ids, position_ids = (
        to_bytes_and_offsets(sequences[name])[0].view(dtype).reshape(len(sequences), -1)
        for name in ("input_ids", "position_ids")
    )
    return TrainingBatch(input_ids, position_ids, sequences["cu_seqlens"].to_pylist())


class _Pool(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch],
    encoder: CachingEncoder,
    dtype: str,
    pool_tokens: int,
) -> Iterator[_Pool]:
    buffer: list[_Pool] = []

    def flush_buffer() -> _Pool:
        doc_ids, ids, lengths = zip(*buffer, strict=True)
        buffer.clear()
        return _Pool(
            pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)
        )

    for batch in split_batches_by_bytes(
        batches, min(TEXT_BYTES_PER_BATCH, pool_tokens)
    ):
        ids, lengths = encoder.encode(batch["text"])
        buffer.append(_Pool(batch["doc_id"], ids.astype(dtype), lengths))
        if sum(len(part.ids) for part in buffer) >= pool_tokens:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _pack_pool(
    pool: _Pool, sequence_length: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    pieces = split_into_pieces(pool.lengths, sequence_length)
    source_offsets = lengths_to_offsets(pieces.length)
    sequence_indices, target_offsets = best_fit_decreasing(
        pieces.length, sequence_length
    )
    order = np.lexsort((target_offsets, sequence_indices))
    bounds = lengths_to_offsets(np.bincount(sequence_indices))
    rows_per_batch = max(1, _CELLS_PER_BATCH // sequence_length)
    for first_row in range(0, len(bounds) - 1, rows_per_batch):
        segment_bounds = bounds[first_row : first_row + rows_per_batch + 1]
        piece_indices = order[segment_bounds[0] : segment_bounds[-1]]
        segment_bounds = (segment_bounds - segment_bounds[0]).astype(np.int32)
        row_numbers = np.arange(len(segment_bounds), dtype=np.int32)
        lengths = pieces.length[piece_indices]
        flat_indices = expand_ranges(
            (sequence_indices[piece_indices] - first_row) * sequence_length
            + target_offsets[piece_indices],
            lengths,
        )

        input_ids = np.full(row_numbers[-1] * sequence_length, pad_id, pool.ids.dtype)
        input_ids[flat_indices] = pool.ids[
            expand_ranges(source_offsets[piece_indices], lengths)
        ]
        position_ids = np.zeros_like(input_ids)
        position_ids[flat_indices] = expand_ranges(np.zeros_like(lengths), lengths)
        ends = (target_offsets[piece_indices] + lengths).astype(np.int32)
        row_bounds = row_numbers * (sequence_length * input_ids.itemsize)
        doc_ids = pool.doc_ids.take(pieces.document[piece_indices])
        yield pa.record_batch(
            {
                "n_tokens": ends[segment_bounds[1:] - 1],
                "dtype": pa.repeat(input_ids.dtype.str, len(row_numbers) - 1),
                "input_ids": to_binary_array(input_ids, row_bounds),
                "position_ids": to_binary_array(position_ids, row_bounds),
                "cu_seqlens": pa.ListArray.from_arrays(
                    segment_bounds + row_numbers,
                    np.insert(ends, segment_bounds[:-1], 0),
                ),
                "doc_ids": pa.ListArray.from_arrays(segment_bounds, doc_ids),
                "doc_starts": pa.ListArray.from_arrays(
                    segment_bounds, pieces.start[piece_indices]
                ),
            }
        )
