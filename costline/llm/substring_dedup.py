"""Exact substring deduplication across a corpus, using per-shard suffix arrays.

Sharding by document would require merging every shard with all the others. Instead, shards are
built from passages sorted by anchor (see :mod:`costline.llm.anchors`). Equal substrings then
fall in the same shard unless their anchor spans a shard boundary, and only boundary substrings
are merged across shards. A substring counts as a duplicate unless one of three checks proves it
unique:

1. no other passage has its anchor, so its text does not need to be shuffled;
2. it occurs only once in its shard's suffix array;
3. it lies at a shard boundary, and the merge finds it in no other shard.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.llm.anchors import (
    SUBSTRING_HASH_BUCKETS,
    split_into_passages,
    count_substrings,
)
from costline.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    to_bytes_and_offsets,
    run_starts,
)
from costline.llm.corpus import row_key, select_texts
from costline.llm.suffix_array import (
    MAX_SHARD_BYTES,
    compute_lcp_array,
    merge_runs,
    build_suffix_array,
)
from costline.llm.tallies import sum_count_vectors
from costline.workspace import releasing_shuffles, spool

_RANGE_SCHEMA = "doc_id long, text_hash long, start long, end long"
_PASSAGE_SCHEMA = (
    "doc_id long, text_hash long, start long, anchor long, passage binary, copies long"
)
_RANGE_COLUMNS = ["doc_id", "text_hash", "start", "end"]
_TEXT_BYTES_PER_BATCH = 4 * 2**20
_COMMON_ANCHOR_MIN_PASSAGES = 128
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 200,
    shard_bytes: int = 2**19,
    strings_per_merge: int = 100_000,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, as structs of ``start`` and
    exclusive ``end``) and ``kept`` (the remaining bytes; a span may split a multibyte character)
    for every row. All occurrences are removed, including overlapping ones within a document.
    Substrings never cross documents. Texts shorter than ``length`` are unchanged, and duplicate
    rows count as separate occurrences.
    """
    if length < 2 or shard_bytes + 2 * length > MAX_SHARD_BYTES:
        raise ValueError("length must be at least 2, and a shard under 2 MB")
    texts_df = select_texts(documents).withColumn("text", F.col("text").cast("binary"))
    with releasing_shuffles(documents.sparkSession):
        unique_anchor_df = spool(
            _group_ranges_by_document(_find_unique_anchor_passages(texts_df, length))
        )
        candidates_df = spool(
            _find_candidate_passages(
                _join_unique_ranges(texts_df, unique_anchor_df), length
            )
        )
        shard_results_df = spool(
            _search_shards(
                _reanchor_passages(candidates_df, length), length, shard_bytes
            )
        )
    is_boundary = F.col("run").isNotNull()
    unique_ranges_df = (
        unique_anchor_df.select("row_key.*", F.inline(F.arrays_zip("starts", "ends")))
        .toDF(*_RANGE_COLUMNS)
        .union(shard_results_df.filter(~is_boundary).select(*_RANGE_COLUMNS))
        .union(
            _merge_shard_boundaries(
                shard_results_df.filter(is_boundary), length, strings_per_merge
            )
        )
    )
    return _join_unique_ranges(
        texts_df, _group_ranges_by_document(unique_ranges_df)
    ).mapInArrow(
        partial(_remove_duplicate_spans, length=length),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _group_ranges_by_document(ranges_df: DataFrame) -> DataFrame:
    """Collect disjoint ranges per document as sorted ``starts``/``ends``, merging adjacent ones."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    return ranges_df.groupBy(row_key()).agg(
        F.sort_array(F.array_except(starts, ends)).alias("starts"),
        F.sort_array(F.array_except(ends, starts)).alias("ends"),
    )


def _join_unique_ranges(texts_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    return (
        texts_df.select("*", row_key())
        .join(ranges_df, "row_key", "left")
        .drop("row_key")
    )


def _iter_candidate_ranges(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[bytes, list[tuple]]]:
    """Yield each text with the ranges of start offsets whose substrings are not proven unique."""
    for text, starts, ends in zip(
        *(batch[name].to_pylist() for name in ("text", "starts", "ends")), strict=True
    ):
        gaps = zip(
            [0, *(ends or ())], [*(starts or ()), len(text) - length + 1], strict=True
        )
        yield text, [(start, end) for start, end in gaps if start < end]


def _take_document_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")}


def _find_unique_anchor_passages(texts_df: DataFrame, length: int) -> DataFrame:
    """Return the passages whose anchor occurs exactly once in the corpus."""

    def list_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _TEXT_BYTES_PER_BATCH):
            passages = split_into_passages(
                *to_bytes_and_offsets(batch["text"]), length
            )._asdict()
            yield pa.record_batch(
                _take_document_keys(batch, passages.pop("text")) | passages
            )

    return (
        texts_df.mapInArrow(list_passages, f"{_RANGE_SCHEMA}, anchor long")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            *[F.max(name).alias(name) for name in _RANGE_COLUMNS],
        )
        .filter("n = 1")
    )


def _find_candidate_passages(texts_df: DataFrame, length: int) -> DataFrame:
    """Return the distinct passages not yet proven unique, with their bytes and ``copies`` count."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _TEXT_BYTES_PER_BATCH):
            regions = [
                (row_index, start, text[start : end + length - 1])
                for row_index, (text, ranges) in enumerate(
                    _iter_candidate_ranges(batch, length)
                )
                for start, end in ranges
            ]
            if not regions:
                continue
            row_indices, starts, contents = zip(*regions, strict=True)
            columns = {
                "start": starts,
                "passage": contents,
                "copies": [1] * len(regions),
            }
            yield _split_at_anchor_changes(
                pa.record_batch(
                    _take_document_keys(batch, np.array(row_indices)) | columns
                ),
                length,
            )

    return _deduplicate_passages(texts_df.mapInArrow(extract_passages, _PASSAGE_SCHEMA))


def _reanchor_passages(passages_df: DataFrame, length: int) -> DataFrame:
    """Re-split materialized passages, avoiding frequent substrings as anchors to reduce skew.

    Boilerplate and near duplicates put many distinct substrings under a few hot anchors, which
    would span shards and push all the work to the merge. The parts that distinguish those
    substrings are rare, so anchoring on them spreads the load. Frequencies are counted over all
    passages in a fixed-size vector.
    """

    def iter_substring_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches, _TEXT_BYTES_PER_BATCH, "passage"):
            yield count_substrings(to_bytes_and_offsets(batch["passage"])[0], length)

    counts = sum_count_vectors(
        passages_df.select("passage"), SUBSTRING_HASH_BUCKETS, iter_substring_counts
    )
    sc = passages_df.sparkSession.sparkContext
    common_mask_bc = sc.broadcast(
        counts >= _COMMON_ANCHOR_MIN_PASSAGES + 2 * counts.mean()
    )

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _TEXT_BYTES_PER_BATCH, "passage"):
            yield _split_at_anchor_changes(batch, length, common_mask_bc.value)

    return _deduplicate_passages(
        passages_df.mapInArrow(split_passages, _PASSAGE_SCHEMA)
    )


def _split_at_anchor_changes(
    batch: pa.RecordBatch, length: int, common_mask: np.ndarray | None = None
) -> pa.RecordBatch:
    """Split each ``passage`` where its anchor changes, preserving its location and ``copies``."""
    passages = split_into_passages(
        *to_bytes_and_offsets(batch["passage"]), length, common_mask
    )
    contents = batch["passage"].to_pylist()
    bounds = zip(
        passages.text.tolist(),
        passages.start.tolist(),
        passages.end.tolist(),
        strict=True,
    )
    return pa.record_batch(
        {
            **_take_document_keys(batch, passages.text),
            "start": batch["start"].to_numpy()[passages.text] + passages.start,
            "anchor": passages.anchor,
            "passage": [
                contents[i][start : end + length - 1] for i, start, end in bounds
            ],
            "copies": batch["copies"].take(passages.text),
        }
    )


def _deduplicate_passages(passages_df: DataFrame) -> DataFrame:
    """Deduplicate passages, summing their ``copies``.

    The location columns are only meaningful for passages with one copy. That is sufficient,
    because only those passages can contain a unique substring.
    """
    location_aggs = [
        F.max(name).alias(name) for name in ("doc_id", "text_hash", "start")
    ]
    return passages_df.groupBy("anchor", "passage").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _search_shards(passages_df: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return unique substring ranges, plus a sorted ``run`` of boundary substrings per shard.

    A hot anchor does not cause skew: its passages are spread over more shards and more tasks.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_run_id = TaskContext.get().partitionId() << 32
        for run_id, shard in enumerate(
            split_batches_by_bytes(batches, shard_bytes, "passage"), first_run_id
        ):
            yield from _search_shard(shard, run_id, length)

    return (
        passages_df.repartitionByRange("anchor", F.xxhash64("passage"))
        .sortWithinPartitions("anchor")
        .mapInArrow(
            search_partition,
            f"{_RANGE_SCHEMA}, run long, rank long, copies long, string binary",
        )
    )


def _search_shard(
    shard: pa.RecordBatch, run_id: int, length: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = to_bytes_and_offsets(shard["passage"])
    byte_to_passage = np.repeat(np.arange(len(shard), dtype=np.int32), np.diff(offsets))
    is_valid_start = (
        np.arange(length, len(data) + length) <= offsets[1:][byte_to_passage]
    )

    suffixes = build_suffix_array(data)
    substring_ids = np.cumsum(compute_lcp_array(data, suffixes, length) < length)
    valid_ranks = np.flatnonzero(is_valid_start[suffixes])
    group_starts = run_starts(substring_ids[valid_ranks])
    copies = np.add.reduceat(
        shard["copies"].to_numpy()[byte_to_passage[suffixes[valid_ranks]]], group_starts
    )
    positions = suffixes[valid_ranks[group_starts]]
    anchors = shard["anchor"].to_numpy()
    is_boundary = np.isin(anchors, anchors[[0, -1]])[byte_to_passage[positions]]

    def build_range_batch(
        start_positions: np.ndarray, range_lengths: np.ndarray | int, **run_columns
    ) -> pa.RecordBatch:
        passage_indices = byte_to_passage[start_positions]
        start = (
            shard["start"].to_numpy()[passage_indices]
            + start_positions
            - offsets[passage_indices]
        )
        null_columns = {
            name: pa.nulls(len(start_positions), pa.int64())
            for name in ("run", "rank", "copies")
        }
        null_columns["string"] = pa.nulls(len(start_positions), pa.binary())
        location_columns = _take_document_keys(shard, passage_indices) | {
            "start": start,
            "end": start + range_lengths,
        }
        return pa.record_batch(location_columns | null_columns | run_columns)

    unique_positions = np.sort(positions[~is_boundary & (copies == 1)])
    range_starts = run_starts(unique_positions - np.arange(len(unique_positions)))
    yield build_range_batch(
        unique_positions[range_starts],
        np.diff(range_starts, append=len(unique_positions)),
    )

    boundary_positions = positions[is_boundary]
    yield build_range_batch(
        boundary_positions,
        1,
        run=np.full(len(boundary_positions), run_id),
        rank=np.arange(len(boundary_positions)),
        copies=copies[is_boundary],
        string=to_binary_array(
            sliding_window_view(data, length)[boundary_positions].ravel(),
            np.arange(len(boundary_positions) + 1) * length,
        ),
    )


def _merge_shard_boundaries(
    boundary_df: DataFrame, length: int, strings_per_merge: int
) -> DataFrame:
    """Return the unique boundary substrings, merging the shards' runs within each hash bucket."""

    def merge_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by([("run", "ascending"), ("rank", "ascending")])
        fields = [("string", f"S{length}"), ("copies", "i8"), ("row", "i8")]
        records = np.empty(len(table), fields)
        data, _ = to_bytes_and_offsets(table["string"].combine_chunks())
        records["string"] = data.view(f"S{length}")
        records["copies"], records["row"] = table["copies"], np.arange(len(table))
        merged = merge_runs(np.split(records, run_starts(table["run"].to_numpy())[1:]))
        return table.select(_RANGE_COLUMNS).take(merged["row"][merged["copies"] == 1])

    num_buckets = max(1, math.ceil(boundary_df.count() / strings_per_merge))
    bucketed_df = boundary_df.withColumn(
        "merge", F.pmod(F.xxhash64("string"), F.lit(num_buckets))
    )
    return bucketed_df.groupBy("merge").applyInArrow(merge_bucket, _RANGE_SCHEMA)


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _TEXT_BYTES_PER_BATCH):
        text_sizes = []
        removed_spans = []
        deduplicated_texts = []
        for text, duplicate_ranges in _iter_candidate_ranges(batch, length):
            spans, pieces, position = [], [], 0
            for start, end in duplicate_ranges:
                if spans and start <= position:
                    start, _ = spans.pop()
                else:
                    pieces.append(text[position:start])
                position = end + length - 1
                spans.append((start, position))
            text_sizes.append(len(text))
            removed_spans.append(spans)
            deduplicated_texts.append(b"".join([*pieces, text[position:]]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": text_sizes,
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )
