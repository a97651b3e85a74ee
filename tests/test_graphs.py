"""Tests that check reachability and connected components against pure-Python reference implementations."""

from __future__ import annotations

import random

import pytest

from tests.support import assert_rows, create_comparison, create_df
from twinsift.analysis.relations import (
    find_affected_descendants,
    group_by_shared_identifiers,
)
from twinsift.operators import graphs


def make_random_edges(seed: int) -> list[tuple[int, int]]:
    """Generate random edges with cycles, self-loops, a hub node and a long chain of shuffled node IDs."""
    rng = random.Random(seed)
    chain = rng.sample(range(1000, 1300), 300)
    random_edges = [(rng.randrange(-20, 80), rng.randrange(-20, 80)) for _ in range(90)]
    cycle_edges = [(500, 501), (501, 502), (502, 500), (503, 503)]
    return (
        random_edges
        + cycle_edges
        + [(40, neighbor) for neighbor in range(200, 300)]
        + list(zip(chain, chain[1:]))
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record every DataFrame that a graph algorithm materializes."""
    materialized_dfs, materialize = [], graphs.written
    monkeypatch.setattr(
        graphs, "written", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    return materialized_dfs


def test_connected_components_match_reference_in_few_passes(spark, passes):
    edges = make_random_edges(seed=1)
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_rows(
        graphs.connected_components(create_df(spark, "a long, b long", edges)), expected
    )
    assert len(passes) < 15


def test_nearest_sources_match_bfs_in_few_passes(spark, passes):
    edges = make_random_edges(seed=2)
    sources = [-5, 3, 17, 40, 999, edges[-299][0]]
    nearest = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = [
            (child, frontier[parent])
            for parent, child in edges
            if parent in frontier and child not in nearest
        ]
        frontier = {
            child: (hops + 1, source)
            for child, (hops, source) in sorted(candidates, reverse=True)
        }
        nearest = nearest | frontier
    sources_df = create_df(spark, "node long", zip(sources))
    actual_df = graphs.nearest_sources(
        sources_df, create_df(spark, "parent long, node long", edges)
    )
    assert_rows(
        actual_df,
        [(node, *hops_and_source) for node, hops_and_source in nearest.items()],
    )
    assert len(passes) < 15


def test_differences_propagate_to_descendants_via_edges_from_both_sides(spark):
    unchanged = [(3, 1, 0), (3, 2, 0), (4, 3, 0), (5, None, 0), (6, 99, 0), (8, 7, 0)]
    left = [(1, None, 0), (2, None, 0), (7, 5, 0), (None, 5, 0)]
    right = [(1, None, 1), (2, 4, 0)]
    comparison = create_comparison(
        spark, "id long, parent long, v int", unchanged + left, unchanged + right
    )
    expected = [(1, 0, 1), (2, 0, 2), (3, 1, 1), (4, 2, 1), (7, 0, 7), (8, 1, 7)]
    assert_rows(find_affected_descendants(comparison, "parent"), expected)


def test_entities_are_grouped_transitively_by_identifiers_in_same_column(spark):
    left = [
        (1, "m", None),
        (2, "m", "t"),
        (4, "", ""),
        (5, "t", None),
        (None, "m", "u"),
    ]
    right = [(3, None, "t"), (2, "n", None), (6, "", "u"), (7, "n", None)]
    groups_df = group_by_shared_identifiers(
        create_comparison(spark, "id long, mail string, tax string", left, right),
        ["mail", "tax"],
    )
    assert_rows(
        groups_df,
        [(member, 1, 2, 3) for member in (1, 2, 3, 7)]
        + [(4, 4, 1, 0), (5, 5, 1, 0), (6, 6, 0, 1)],
    )
