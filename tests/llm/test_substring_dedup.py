import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costline.llm import queries
from costline.llm.anchors import split_into_passages, count_substrings
from costline.llm.arrays import to_bytes_and_offsets
from costline.llm.corpus import read_table
from costline.llm.substring_dedup import remove_duplicate_substrings
from costline.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm.corpora import make_edge_case_rows, random_text, table, sort_rows

repetitive_bytes = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"abab", b"a" * 23, b"\x00" * 9]),
    max_size=40,
).map(b"".join)


def brute_force_dedup(rows, length):
    """Yield each row's id, size, removed spans and remaining bytes by counting all substrings."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        kept = bytes(
            byte for byte, is_removed in zip(text, mask, strict=True) if not is_removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", mask)
        ], kept


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_duplicate_substrings(
        table(spark, rows), length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, [*map(tuple, r.removed)], bytes(r.kept)) for r in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, length))


@settings(deadline=None)
@given(repetitive_bytes | st.binary(max_size=80), st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    sorted_suffixes = [b"", *(text[start:] for start in suffix_array)]
    expected = [
        min(limit, len(commonprefix(sorted_suffixes[i : i + 2])))
        for i in range(len(text))
    ]
    assert compute_lcp_array(data, suffix_array, limit).tolist() == expected


@settings(deadline=None)
@given(st.lists(repetitive_bytes | st.binary(max_size=80)), st.integers(2, 60))
def test_equal_substrings_share_anchor_but_not_passage(texts, length):
    anchors, starts = {}, []
    passages = split_into_passages(
        *to_bytes_and_offsets(pa.array(texts, pa.binary())), length
    )
    for text_idx, start, end, anchor in zip(*passages, strict=True):
        substrings = [texts[text_idx][i : i + length] for i in range(start, end)]
        assert len(set(substrings)) == len(substrings)
        assert all(
            anchors.setdefault(substring, anchor) == anchor for substring in substrings
        )
        starts += [(text_idx, i) for i in range(start, end)]
    assert starts == [
        (n, i) for n, text in enumerate(texts) for i in range(len(text) - length + 1)
    ]


def test_passages_are_independent_of_preceding_text():
    def get_passages_after(preceding_text):
        passages = split_into_passages(
            *to_bytes_and_offsets(pa.array([preceding_text, random_text(1, 20_000)])),
            200,
        )
        return np.stack(passages)[:, passages.text == 1].tolist()

    assert get_passages_after("") == get_passages_after(random_text(2, 777))


def test_dedup_respects_min_length_and_document_boundaries(spark):
    at_limit, below_limit, split_text = (
        random_text(size, 80)[:size] for size in (200, 199, 300)
    )
    rows = [
        (20, f"1{at_limit}2"),
        (21, f"3{at_limit}"),
        (22, f"4{below_limit}5"),
        (23, f"6{below_limit}7"),
    ]
    rows += [
        (24, split_text[:150]),
        (25, split_text[150:]),
        (26, split_text),
        (27, "z" * 200),
        (28, "y" * 201),
    ]
    assert_matches_brute_force(spark, make_edge_case_rows() + rows, 200)


@pytest.mark.parametrize("length, shard_bytes", [(7, 300), (50, 2000)])
def test_common_passage_is_merged_across_shards(spark, length, shard_bytes):
    rng = random.Random(length)
    common = random_text(0, 8)
    affixes = [random_text(seed, 6) for seed in range(40)]
    rows = [
        (
            i,
            f"{random_text(100 + i, 10)} {rng.choice(affixes)} {common} {rng.choice(affixes)}é{i}",
        )
        for i in range(90)
    ]
    assert_matches_brute_force(
        spark, rows, length, shard_bytes=shard_bytes, strings_per_merge=500
    )


def make_boilerplate_texts(count):
    return [
        f"{random_text(i, 40)} {random_text(0, 60)} {random_text(count + i, 40)}"
        for i in range(1, count + 1)
    ]


def test_anchoring_on_rare_substrings_reduces_boilerplate_skew():
    texts = make_boilerplate_texts(300)
    data, offsets = to_bytes_and_offsets(pa.array(texts))

    def max_substrings_per_anchor(common_mask):
        anchors = {}
        for text_idx, start, end, anchor in zip(
            *split_into_passages(data, offsets, 200, common_mask), strict=True
        ):
            for i in range(offsets[text_idx] + start, offsets[text_idx] + end):
                assert anchors.setdefault(data[i : i + 200].tobytes(), anchor) == anchor
        return max(Counter(anchors.values()).values())

    common_mask = count_substrings(data, 200) >= 10
    assert 10 * max_substrings_per_anchor(common_mask) < max_substrings_per_anchor(None)


def test_dedup_handles_boilerplate_and_many_near_duplicates(spark):
    words = random_text(-1, 150).split()
    edited = [
        " ".join([*words[: i % 150], f"é{i // 2}", *words[i % 150 :]])
        for i in range(400)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(make_boilerplate_texts(400) + edited + edited[:5])), 200
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    documents = read_table(spark, data_dir, "documents").collect()
    assert sort_rows(
        queries.repeated_string_removal(spark, data_dir).collect()
    ) == sort_rows(
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, size, spans, kept in brute_force_dedup(documents, 200)
    )
