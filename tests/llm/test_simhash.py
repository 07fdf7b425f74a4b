import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from costline.llm import queries
from costline.llm.components import EDGE_SCHEMA, connected_components
from costline.llm.corpus import read_table
from costline.llm.hamming import find_spanning_edges
from costline.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    group_correlated_bits,
    plan_search,
)
from costline.llm.simhash import find_near_duplicates
from tests.llm.corpora import make_edge_case_rows, random_text, table, sort_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_near_duplicates(fingerprints):
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints, [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4]
    )


def brute_force_dedup(rows):
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    groups = group_near_duplicates([fingerprint for _, fingerprint in doc_fingerprints])
    for doc_id, fp in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in groups[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


@pytest.fixture(scope="module")
def prints():
    """Return fingerprints from one dense cluster and from random walks of 3 to 6 bits per step."""
    rng = random.Random(1)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [flip_random_bits(12345, rng.randint(1, 4)) for _ in range(200)]
    for _ in range(40):
        values.append(rng.getrandbits(64))
        for _ in range(8):
            values.append(flip_random_bits(values[-1], rng.randint(3, 6)))
    return sorted({value - 2**63 for value in values})


@given(
    st.lists(
        st.lists(st.integers(0, 50), min_size=6, max_size=6), min_size=1, max_size=4
    )
)
def test_threshold_allocation_minimizes_cost_with_full_recall(costs):
    valid_allocations = [
        t for t in product(range(-1, 5), repeat=len(costs)) if sum(t) == 5 - len(costs)
    ]
    allocation_costs = [
        (sum(c[t + 1] for c, t in zip(costs, ts, strict=True)), ts)
        for ts in valid_allocations
    ]
    assert allocate_thresholds(costs) in allocation_costs
    assert allocate_thresholds(costs)[0] == min(allocation_costs)[0]


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 4
    partitions = group_correlated_bits(-0.5 * (group_ids[:, None] == group_ids), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_plan_excludes_partitions_of_constant_bits(spark):
    fingerprints_df = spark.range(3000).selectExpr(
        "shiftleft(xxhash64(id), 24) AS fingerprint"
    )
    plan = plan_search(fingerprints_df, 4, probe_cost=0.1)
    assert sum(partition.threshold + 1 for partition in plan) == 5
    assert all(max(partition.bits) >= 24 for partition in plan)
    assert len({partition.threshold for partition in plan}) > 1


@pytest.mark.parametrize(
    "thresholds, tile_rows",
    [((0, 0, 0, 0, 0), 40), ((1, -1, 2), 2000), ((1, 0, 1), 150)],
)
def test_all_plans_find_same_components_without_emitting_all_pairs(
    spark, prints, thresholds, tile_rows
):
    num_partitions = len(thresholds)
    plan = [
        BitPartition(tuple(range(i, 64, num_partitions)), t)
        for i, t in enumerate(thresholds)
        if t >= 0
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in prints], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, plan, 4, tile_rows).collect()
    assert reference_connected_components(prints, edges) == group_near_duplicates(
        prints
    )
    assert len(edges) < 10 * len(prints)


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(-1, -i) for i in range(2, 100)]
        + [(500, 501)] * 2
    )
    labels = dict(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA), 30).collect()
    )
    actual = {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    }
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    page = random_text(9, 1500)
    rows = make_edge_case_rows() + [(100 + i, f"{page} visitor {i}") for i in range(30)]
    rows += [
        (None, page),
        (50, "One  TWO\nthree"),
        (51, "one two three"),
        (52, "É"),
        (53, "é"),
    ]
    actual = find_near_duplicates(table(spark, rows)).collect()
    expected = list(brute_force_dedup(rows))
    assert sort_rows(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == sort_rows(expected)
    kept_rows = [row for row in actual if row.kept]
    assert all(row.doc_id == row.component_id for row in kept_rows)
    assert len(kept_rows) == len(
        set(group_near_duplicates([row[1] for row in expected]).values())
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_dedup(read_table(spark, data_dir, "documents").collect())
    actual = queries.simhash_components(spark, data_dir).drop("kept").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    )


def test_keeps_exactly_one_of_many_identical_rows(spark, no_broadcast):
    duplicates_df = table(spark, [(None, random_text(1, 20))] * 400).repartition(4)
    rows = find_near_duplicates(duplicates_df).collect()
    assert len(rows) == 400 and sum(row.kept for row in rows) == 1
