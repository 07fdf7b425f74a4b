"""Near-duplicate detection by SimHash fingerprints of word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from costline.llm.arrays import (
    count_set_bits,
    split_batches_by_bytes,
    to_bytes_and_offsets,
    expand_ranges,
    lengths_to_offsets,
    find_word_bounds,
)
from costline.llm.components import connected_components
from costline.llm.corpus import filter_documents, select_texts
from costline.llm.hamming import find_spanning_edges
from costline.llm.joins import HotKeys
from costline.llm.pigeonhole import plan_search
from costline.session import sending_small_batches
from costline.workspace import releasing_shuffles, spool

_TEXT_BYTES_PER_BATCH = 2**19
_SHINGLES_PER_BATCH = 2**17


@dataclass(frozen=True)
class SimHashRules:
    """SimHash settings. The first three fields define a near duplicate; the rest only affect cost.

    ``probe_cost`` is the cost of shuffling one probe, measured in candidate verifications.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    probe_cost: float = 64.0
    tile_rows: int = 16_384
    edges_per_task: int = 100_000


def compute_fingerprints(
    documents: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a 64-bit SimHash ``fingerprint`` for every row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _TEXT_BYTES_PER_BATCH):
            fingerprints = pa.array(_compute_simhash(batch["text"], rules))
            yield batch.select(["doc_id", "text_hash"]).append_column(
                "fingerprint", fingerprints
            )

    return select_texts(documents).mapInArrow(
        fingerprint_partition, "doc_id long, text_hash long, fingerprint long"
    )


def find_near_duplicates(
    documents: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Cluster documents into connected components by the Hamming distance of their fingerprints.

    Returns the columns of :func:`compute_fingerprints` plus ``component_id``, the smallest id in
    the cluster, and ``kept``, which is true for exactly one row with that id, even if rows are
    duplicated. Null ids sort last. Empty texts are clustered like any other. Only distinct
    fingerprints are searched, so exact duplicates add no search work, and they are distributed
    across tasks even if they share an id.
    """
    fingerprints_df = compute_fingerprints(documents, rules)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "row"
    )
    with releasing_shuffles(documents.sparkSession):
        with sending_small_batches(documents.sparkSession):
            indexed_df = spool(
                fingerprints_df.withColumn("row", F.monotonically_increasing_id())
            )
        first_rows_df = spool(
            indexed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        distinct_df = first_rows_df.select("fingerprint")
        plan = plan_search(distinct_df, rules.max_distance, rules.probe_cost)
        edges_df = find_spanning_edges(
            distinct_df, plan, rules.max_distance, rules.tile_rows
        )
        components_df = connected_components(edges_df, rules.edges_per_task)
        clustered_df = spool(
            components_df.toDF("fingerprint", "component").join(
                first_rows_df, "fingerprint"
            )
        )
        leaders_df = spool(
            clustered_df.groupBy("component").agg(F.min("first").alias("leader"))
        )

    with_leader_df = clustered_df.drop("first").join(leaders_df, "component")
    leader_lookup_df = first_rows_df.join(with_leader_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    joined_df = HotKeys(indexed_df, "fingerprint").join(
        indexed_df, leader_lookup_df, dealt_by="row"
    )
    return joined_df.select(
        *fingerprints_df.columns,
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`find_near_duplicates`."""
    return filter_documents(
        documents, find_near_duplicates(documents, rules), F.col("kept")
    )


def _compute_simhash(texts: pa.Array, rules: SimHashRules) -> np.ndarray:
    normalized, word_starts, word_counts = _normalize_whitespace(texts)
    shingle_counts = np.maximum(word_counts - rules.shingle_words + 1, word_counts > 0)
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word = expand_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    starts = word_starts[first_word]
    ends = (
        word_starts[
            first_word + np.minimum(word_counts, rules.shingle_words)[row_indices]
        ]
        - 1
    )

    bit_counts = np.zeros((len(texts), 8, 8), np.int64)
    seed = rules.seed
    for chunk_start in range(0, len(row_indices), _SHINGLES_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_BATCH)
        bounds = zip(starts[chunk].tolist(), ends[chunk].tolist(), strict=True)
        hashes = np.array(
            [xxh64_intdigest(normalized[i:j], seed) for i, j in bounds], "<u8"
        )
        for byte_index, hash_bytes in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            bit_counts[:, byte_index] += count_set_bits(
                row_indices[chunk], hash_bytes, len(texts)
            )
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8")[:, 0]


def _normalize_whitespace(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the lowercased words joined by spaces, their offsets and each text's word count."""
    space_terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = to_bytes_and_offsets(space_terminated)
    starts, ends, counts = find_word_bounds(data, offsets)
    return (
        b" ".join(data.tobytes().split()),
        lengths_to_offsets(ends - starts + 1),
        counts,
    )
