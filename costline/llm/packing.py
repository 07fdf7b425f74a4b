"""Hierarchical residual bin packing of a corpus into fixed-capacity token sequences."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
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
from costline.session import sending_small_batches
from costline.workspace import spool


@dataclass(frozen=True)
class PackingRules:
    """Settings for sequence capacity, fill threshold and the amount of work per task.

    Each pool closes bins whose fill ratio reaches ``nearly_full`` and forwards as many of the
    remaining bins as later rounds can use.
    """

    capacity: int = 1024
    nearly_full: float = 0.99
    pieces_per_pool: int = 50_000
    fan_in: int = 8

    def __post_init__(self) -> None:
        if min(self.capacity, self.pieces_per_pool) < 1 or self.fan_in < 2:
            raise ValueError(
                "capacity and pool size must be positive, and fan_in at least 2"
            )


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The columns are ``sequence_id``, ``ids`` (encoded as in :func:`tokenize_into_pieces`) and
    ``pieces``. Only piece lengths go through :func:`assign_pieces_to_sequences`; the token ids
    are joined back afterwards.
    """
    pieces = tokenize_into_pieces(documents, vocabulary, rules.capacity)
    with sending_small_batches(documents.sparkSession):
        pieces = spool(pieces.withColumn("key", F.monotonically_increasing_id()))
    assignments = assign_pieces_to_sequences(
        pieces.select("key", "length"), rules
    ).drop("length")
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = (
        pieces.join(assignments, "key")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = PackingRules.capacity
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Token
    ids are encoded as little-endian uint32. Only documents longer than ``capacity`` are split,
    and only their first piece may be shorter than that. An empty text yields one piece containing
    the end-of-document id. Duplicate rows each produce their own pieces.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(vocabulary)
        for batch in split_batches_by_bytes(batches, TEXT_BYTES_PER_BATCH):
            token_ids, lengths = encoder.encode(batch["text"])
            pieces = split_into_pieces(lengths, capacity, short_first=True)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pieces.document),
                    "piece": pieces.number.astype(np.int32),
                    "start": pieces.start,
                    "length": pieces.length,
                    "ids": to_binary_array(
                        token_ids,
                        lengths_to_offsets(pieces.length) * token_ids.itemsize,
                    ),
                }
            )

    return select_utf8_texts(documents).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    Each ``length`` must be between 1 and the capacity. Pieces are hash-partitioned into pools so
    that every pool has the same length distribution, and each pool is packed with best-fit
    decreasing. Underfilled bins become the items of the next round, which merges ``fan_in`` pools
    at a time, until one pool remains. Other columns are carried through every shuffle, so they
    should be narrow.
    """
    with sending_small_batches(pieces.sparkSession):
        pending_df = spool(
            pieces.withColumns(
                {
                    "sequence_id": F.monotonically_increasing_id(),
                    "offset": F.lit(0).cast("long"),
                }
            )
        )
    num_pools = max(1, math.ceil(pending_df.count() / rules.pieces_per_pool))
    pending_df = pending_df.withColumns(
        {
            "_pool": F.pmod(F.xxhash64("sequence_id"), F.lit(num_pools)),
            "_open": F.lit(True),
        }
    )
    closed_dfs = []
    while True:
        packed_df = pending_df.groupBy("_pool").applyInArrow(
            lambda pool: _merge_bins(pool, num_pools, rules),
            pending_df.schema.toNullable(),
        )
        if num_pools == 1:
            return reduce(DataFrame.union, closed_dfs, packed_df).drop("_pool", "_open")
        packed_df = spool(packed_df)
        closed_dfs.append(packed_df.filter(~F.col("_open")))
        num_pools = math.ceil(num_pools / rules.fan_in)
        pending_df = packed_df.filter("_open").withColumn(
            "_pool", F.col("_pool") % num_pools
        )


def _merge_bins(pool: pa.Table, num_pools: int, rules: PackingRules) -> pa.Table:
    """Repack a pool's bins as indivisible items. Each new bin takes the id of its first item.

    Every later merge consumes a bin that is at least half empty, and best fit leaves at most one
    such bin in each of this round's ``num_pools`` pools. Bins with equal fill are interchangeable,
    so forwarding at most ``num_pools`` bins per fill level gives the same packing as forwarding
    all of them, and keeps the root of the merge tree small.
    """
    item_ids, item_indices = np.unique(
        pool["sequence_id"].to_numpy(), return_inverse=True
    )
    item_sizes = np.bincount(item_indices, pool["length"].to_numpy()).astype(np.int64)
    bins, offsets = best_fit_decreasing(item_sizes, rules.capacity)
    fills = np.bincount(bins, item_sizes)
    bin_ids = np.empty(len(fills), np.int64)
    bin_ids[bins[offsets == 0]] = item_ids[offsets == 0]
    fill_order = np.argsort(fills, kind="stable")
    rank_within_fill = np.empty(len(fills), np.int64)
    rank_within_fill[fill_order] = np.arange(len(fills)) - np.searchsorted(
        fills[fill_order], fills[fill_order]
    )
    is_open = (fills < rules.nearly_full * rules.capacity) & (
        rank_within_fill < num_pools
    )
    updated_columns = {
        "sequence_id": bin_ids[bins[item_indices]],
        "offset": pool["offset"].to_numpy() + offsets[item_indices],
        "_open": is_open[bins[item_indices]],
    }
    return pa.table(
        {name: updated_columns.get(name, pool[name]) for name in pool.column_names}
    )
