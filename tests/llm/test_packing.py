import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from costline.llm import queries
from costline.llm.best_fit import best_fit_decreasing
from costline.llm.corpus import read_table
from costline.llm.packing import (
    PackingRules,
    pack_documents,
    assign_pieces_to_sequences,
)
from costline.llm.token_matrices import (
    as_matrices,
    pack_token_matrices,
    write_token_matrices,
)
from costline.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.corpora import make_edge_case_rows, random_text, table, sort_rows

FRAGMENTS = [
    *"aZé ßí×яЀҁɏ\t\n\r.,!'1 \u0085 　\x1c語😀",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
]
ROWS = make_edge_case_rows() + [
    (100 + i, random_text(i, 1 + i * 7 % 90)) for i in range(150)
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return CachingEncoder(vocabulary)


def split_into_chunks(ids, capacity):
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    return [(start, ids[start:end]) for start, end in pairwise([0, *ends])]


def check_sequence_lengths(rows, capacity):
    """Assert that pieces are contiguous and within capacity; return token counts per sequence."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_tree_matches_linear_search(sizes):
    free_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min((free for free in free_capacities if free >= size), default=None)
        if best_fit:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or 16) - size)
    bins, _ = best_fit_decreasing(np.array(sizes, np.int64), 16)
    assert sorted(16 - np.bincount(bins, sizes)) == sorted(free_capacities)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    assert lengths.tolist() == [len(ids_of(text)) for text in texts]
    assert ids.tolist() == [token for text in texts for token in ids_of(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=49407)
    text = "Some  Words, split\nits own way"
    expected = (
        Tokenizer.from_str(vocabulary.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    ids, _ = CachingEncoder(vocabulary).encode(pa.array([text, " ", ""]))
    assert ids.tolist() == expected + [49407] * 3


def test_token_matrices_round_trip_all_documents(spark, vocabulary, ids_of, tmp_path):
    sequences = pack_token_matrices(
        table(spark, ROWS), vocabulary, 64, pad_id=9, pool_tokens=5000
    )
    written_df = write_token_matrices(sequences, str(tmp_path / "ids"))
    assert written_df.select("sequence_id").distinct().count() == written_df.count()

    segments = []
    for batch in pyarrow.dataset.dataset(tmp_path / "ids").to_batches():
        for row, ids, positions, bounds in zip(
            batch.to_pylist(), *as_matrices(batch), strict=True
        ):
            assert (len(ids), bounds[0], bounds[-1]) == (64, 0, row["n_tokens"])
            assert set(ids[bounds[-1] :]) <= {9} and not positions[bounds[-1] :].any()
            doc_spans = zip(
                row["doc_ids"], row["doc_starts"], bounds[:-1], bounds[1:], strict=True
            )
            for doc_id, doc_start, start, end in doc_spans:
                assert positions[start:end].tolist() == list(range(end - start))
                segments.append((doc_id, doc_start, ids[start:end].tolist()))
    assert sort_rows(segments) == sort_rows(
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in ((row[0], ids_of(row[1])) for row in ROWS)
        for start in range(0, len(ids), 64)
    )


def test_sequences_contain_all_pieces_with_remainder_first(spark, vocabulary, ids_of):
    rules = PackingRules(capacity=128, pieces_per_pool=100, fan_in=3)
    actual = []
    for sequence in pack_documents(table(spark, ROWS), vocabulary, rules).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= 128
        actual += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    assert sort_rows(actual) == sort_rows(
        (row[0], start, ids)
        for row in ROWS
        for start, ids in split_into_chunks(ids_of(row[1]), 128)
    )


def test_packing_plan_lists_every_piece_with_checksum(spark, data_dir, ids_of):
    assignments = queries.packing_plan(spark, data_dir).collect()
    assert sort_rows(row[:5] for row in assignments) == sort_rows(
        (document.doc_id, piece, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for document in read_table(spark, data_dir, "documents").collect()
        for piece, (start, ids) in enumerate(
            split_into_chunks(ids_of(document.text), 1024)
        )
    )


def test_merges_partial_bins_across_pools(spark):
    pieces = spark.range(320).selectExpr("id", "1L AS length")
    rules = PackingRules(capacity=400, pieces_per_pool=20, fan_in=4)
    assert list(
        check_sequence_lengths(
            assign_pieces_to_sequences(pieces, rules).collect(), 400
        ).values()
    ) == [320]


def test_one_pool_can_absorb_leftovers_from_all_other_pools(spark):
    ids = spark.range(15_000, numPartitions=1)
    last_id_by_pool = dict(ids.selectExpr("pmod(xxhash64(id), 100)", "id").collect())
    leftover_ids = ", ".join(str(last_id_by_pool[pool]) for pool in range(1, 100))
    length_expr = f"if(pmod(xxhash64(id), 100) = 0, 6L, if(id IN ({leftover_ids}), 4L, 10L)) AS length"
    rules = PackingRules(capacity=10, pieces_per_pool=150, fan_in=100)
    assignments = assign_pieces_to_sequences(
        ids.selectExpr("id", length_expr), rules
    ).collect()
    assert sorted(row.id for row in assignments) == list(range(15_000))
    assert len(check_sequence_lengths(assignments, 10)) == 15_000 - 99


def test_preserves_bins_that_cannot_be_merged(spark):
    pieces = spark.range(300).selectExpr("id", "6L AS length")
    rules = PackingRules(capacity=10, pieces_per_pool=50)
    assignments = assign_pieces_to_sequences(pieces, rules).collect()
    assert sorted(row.id for row in assignments) == list(range(300))
    assert len(check_sequence_lengths(assignments, 10)) == 300


def test_both_packing_queries_are_near_optimal(spark, data_dir):
    assignments = queries.packing_plan(spark, data_dir).collect()
    sequence_lengths = check_sequence_lengths(assignments, 1024)
    assert len(sequence_lengths) <= 1.02 * math.ceil(sequence_lengths.total() / 1024)

    sequences = queries.packed_token_matrices(spark, data_dir).collect()
    assert len(sequences) <= 1.02 * math.ceil(sequence_lengths.total() / 2048)
    token_counts = defaultdict(int)
    for row in sequences:
        for doc_id, length in zip(row.doc_ids, np.diff(row.cu_seqlens), strict=True):
            token_counts[doc_id] += length
    assert token_counts == {
        row.doc_id: row.start + row.length for row in sorted(assignments)
    }
