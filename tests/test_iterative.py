"""Tests for the iterative operators against brute-force reference implementations."""

import random
import statistics
from math import nan

import numpy as np
import pytest

from costline.operators.hierarchy import sum_over_descendants
from costline.operators.outlier_limits import compute_converged_limits
from costline.operators.similarity import find_similar_projects
from costline.schemas import STRING, LONG, layout
from tests.builders import make_curves_df, make_df, reports, make_report_series


def reference_converged_limits(values):
    inliers, iterations = values, 0
    while len(inliers) > 1:
        mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
        next_inliers = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        if next_inliers == inliers:
            break
        inliers, iterations = next_inliers, iterations + 1
    final_stddev = statistics.stdev(inliers) if len(inliers) > 1 else nan
    num_removed = len(values) - len(inliers)
    return (
        iterations,
        len(inliers),
        num_removed,
        statistics.mean(inliers),
        final_stddev,
        min(inliers),
        max(inliers),
    )


@pytest.mark.usefixtures("either_route")
def test_outlier_limits_converge(spark):
    rng = random.Random(1)
    projects = {
        "nested errors": [rng.gauss(100, 5) for _ in range(60)]
        + [1e3, -1e4, 1e5, 1e6, 1e12],
        "flat once cleaned": [1234.57] * 20 + [123457.0],
        "flat": [0.1] * 30,
        "ties": [1.0, 2.0] * 10,
        "single": [5.0],
    }
    raw_df = reports(
        spark,
        make_report_series("no values", actual=[None, nan, None]),
        *[
            make_report_series(name, actual=[None, *values, nan])
            for name, values in projects.items()
        ],
    )
    rows = compute_converged_limits(raw_df).collect()
    assert [row.project_id for row in rows if row.kept_stddev is None] == ["single"]
    limits_by_project = {
        name: tuple(np.array(limits, dtype=float)) for name, *limits in rows
    }
    assert limits_by_project == {
        name: pytest.approx(
            reference_converged_limits(values), rel=1e-9, abs=0, nan_ok=True
        )
        for name, values in projects.items()
    }
    assert limits_by_project["nested errors"][0] >= 5


def reference_rollup(parents):
    totals = dict.fromkeys(parents, (0, 0))
    for weight, start in enumerate(parents):
        node, visited = start, set()
        while node in parents and node not in visited:
            totals[node] = (
                totals[node][0] + weight,
                max(totals[node][1], len(visited)),
            )
            visited.add(node)
            node = parents[node]
    return totals


def make_random_graph(num_nodes, seed):
    rng = random.Random(seed)
    names = [f"n{i}" for i in range(num_nodes)]
    return {name: rng.choice([*names, "unknown", None]) for name in names}


def make_parent_chain(prefix, length, last_parent):
    parents = {f"{prefix}{i}": f"{prefix}{i + 1}" for i in range(length - 1)}
    return parents | {f"{prefix}{length - 1}": last_parent}


def assert_rollup_matches_reference(spark, parents):
    rows = [
        {"node": n, "parent": p, "weight": i}
        for i, (n, p) in enumerate(parents.items())
    ]
    nodes_df = make_df(spark, layout(node=STRING, parent=STRING, weight=LONG), rows)
    actual = sum_over_descendants(nodes_df, ["weight"]).collect()
    assert {row.node: (row.weight, row.depth) for row in actual} == reference_rollup(
        parents
    )


def test_rollup_handles_chains_cycles_and_random_graphs(spark):
    assert_rollup_matches_reference(
        spark,
        make_random_graph(200, seed=3)
        | make_parent_chain("deep", 150, "unknown")
        | make_parent_chain("ring", 37, "ring0")
        | make_parent_chain("tail", 50, "ring20")
        | make_parent_chain("pair", 2, "pair0")
        | make_parent_chain("self", 3, "self2"),
    )


@pytest.mark.usefixtures("either_route")
def test_rollup_handles_parent_with_many_children(spark):
    children = {f"child{i}": "ring1" for i in range(9)}
    assert_rollup_matches_reference(
        spark, children | make_parent_chain("ring", 3, "ring0") | {"alone": None}
    )


def test_rollup_handles_isolated_cycle(spark):
    assert_rollup_matches_reference(spark, make_parent_chain("ring", 6, "ring0"))


def assert_neighbours_within_tolerance(spark, curves, tolerance, **options):
    neighbours_pdf = find_similar_projects(
        make_curves_df(spark, curves), tolerance=tolerance, **options
    ).toPandas()
    k = min(5, len(curves) - 1)
    assert len(neighbours_pdf) == len(curves) * k
    for project_id, matches in neighbours_pdf.sort_values("similarity_rank").groupby(
        "project_id"
    ):
        distances = np.linalg.norm(curves - curves[int(project_id)], axis=1)
        neighbour_ids = matches.similar_project_id.astype(int)
        assert list(matches.similarity_rank) == list(range(1, k + 1))
        assert neighbour_ids.is_unique and int(project_id) not in set(neighbour_ids)
        assert matches.distance.is_monotonic_increasing
        np.testing.assert_allclose(
            matches.distance, distances[neighbour_ids], atol=1e-12
        )
        nearest_distances = np.sort(distances)[1 : k + 1]
        assert (matches.distance <= nearest_distances * (1 + tolerance) + 1e-12).all()


@pytest.mark.parametrize("tolerance", [0.0, 0.1])
def test_neighbours_are_found_across_cells(spark, tolerance):
    random_walks = (
        np.random.default_rng(1).normal(0, 0.03, (300, 10)).cumsum(axis=1).round(4)
    )
    duplicates = np.full((150, 10), 0.5)
    assert_neighbours_within_tolerance(
        spark,
        np.vstack([random_walks, random_walks[:3], duplicates]),
        tolerance,
        cell_size=30,
    )


@pytest.mark.parametrize("projects", [1, 3])
def test_small_portfolio_returns_fewer_neighbours(spark, projects):
    assert_neighbours_within_tolerance(spark, np.eye(10)[:projects] / 10, tolerance=0.0)
