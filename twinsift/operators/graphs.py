"""Graph reachability over edges between integer node ids.

Both algorithms use path compression, so a chain of a million edges takes about twenty iterations instead of a
million. Each iteration is written to shared storage, and each join matches at most one lookup row per id, which
lets adaptive query execution (AQE) split a high-degree node across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import exprs
from twinsift.operators.joins import null_safe_lookup
from twinsift.sources.scratch import written

# Longer than any real path. Caps path lengths, which keep doubling in a cycle that no source can reach.
_ENDLESS = 1 << 60


def connected_components(links: DataFrame) -> DataFrame:
    """Given undirected edges ``(a, b)``, return each ``node`` with the smallest id in its component as ``root``.

    Root nodes are excluded. This is the alternating star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Leaf nodes, such as the duplicates of a row, skip the iterations
    and are assigned to their neighbour's component at the end.
    """
    links = written(
        links.where("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
    )
    nodes_df = _find_min_neighbours(links)
    leaves_df = nodes_df.where("is_leaf").selectExpr("node", "lowest AS root")
    nodes_df = nodes_df.where("NOT is_leaf")
    if nodes_df.isEmpty():
        return leaves_df

    links = null_safe_lookup(links, nodes_df, ["node"], "left_semi")
    while True:
        links = written(_contract_stars(links, nodes_df.drop("is_leaf")))
        nodes_df = _find_min_neighbours(links)
        if nodes_df.where("NOT is_leaf").isEmpty():
            return _shortcut_edges(leaves_df, nodes_df.drop("is_leaf")).union(
                nodes_df.drop("is_leaf")
            )


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    """Return the minimum neighbour, ``lowest``, of each ``node`` that has a neighbour with a smaller id.

    ``is_leaf`` is true if that is the node's only neighbour.
    """
    return written(
        links.selectExpr("stack(2, node, root, root, NULL) AS (node, root)")
        .groupBy("node")
        .agg(
            *exprs(
                "min(root) AS lowest",
                "min(root) = max(root) AND count(root) = count(*) AS is_leaf",
            )
        )
        .where("lowest IS NOT NULL")
    )


def _shortcut_edges(links: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = null_safe_lookup(
        links, min_neighbours_df.withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _contract_stars(links: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Run large-star, then small-star, reconnecting each node's other neighbours to its minimum neighbour."""
    large_star_df = _shortcut_edges(links, min_neighbours_df).distinct()
    joined_df = null_safe_lookup(
        large_star_df,
        large_star_df.groupBy("node").agg(F.min("root").alias("lowest")),
        ["node"],
    )
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def nearest_sources(sources_df: DataFrame, links: DataFrame) -> DataFrame:
    """Return each source or descendant ``node`` with its nearest ``source`` and the distance in ``hops``.

    Ties are broken by the smallest source id. ``sources_df`` has distinct ids in the ``node`` column. ``links`` are
    directed edges from ``parent`` to ``node``; cycles and multiple parents are allowed. Single-parent chains halve
    in length on each iteration, while a node with multiple parents needs an iteration of its own.
    """
    seeds_df = sources_df.selectExpr(
        "node", "named_struct('hops', 0L, 'source', node) AS nearest"
    )
    parent_edges_df = null_safe_lookup(
        links.where("node != parent").distinct(), sources_df, ["node"], "left_anti"
    )
    initial_df = parent_edges_df.selectExpr(
        "node", "parent", "1L AS length"
    ).unionByName(seeds_df, allowMissingColumns=True)
    return (
        _iterate_until_converged(initial_df, _propagate_sources)
        .where("nearest IS NOT NULL")
        .groupBy("node")
        .agg(F.min("nearest").alias("nearest"))
        .select("node", "nearest.*")
    )


def _propagate_sources(links: DataFrame) -> DataFrame:
    """Propagate the nearest source along each edge, and jump to the grandparent unless there are several."""
    parents_df = links.groupBy(F.col("node").alias("known")).agg(
        *exprs(
            "min(nearest) AS above",
            "count(*) > 1 AS forks",
            "min(parent) AS next_parent",
            "min(length) AS next_length",
        )
    )
    candidate_source = "if(above IS NULL, NULL, named_struct('hops', above.hops + length, 'source', above.source))"
    updated_df = null_safe_lookup(
        links.where("parent IS NOT NULL"),
        parents_df.withColumnRenamed("known", "parent"),
        ["parent"],
    ).selectExpr(
        "node",
        "if(forks, parent, next_parent) AS parent",
        f"if(forks, length, least(length + next_length, {_ENDLESS})) AS length",
        f"least(nearest, {candidate_source}) AS nearest",
        f"NOT nearest <=> least(nearest, {candidate_source}) AS changed",
    )
    return updated_df.unionByName(
        links.where("parent IS NULL").withColumn("changed", F.lit(False))
    )


def _iterate_until_converged(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` repeatedly until no row is flagged as ``changed``."""
    rows = written(rows)
    while True:
        updated_df = written(step(rows))
        rows = updated_df.drop("changed")
        if updated_df.where("changed").isEmpty():
            return rows
