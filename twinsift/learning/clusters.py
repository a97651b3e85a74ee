"""Divisive clustering of the changed rows of a wide table by which columns changed.

Each change is a binary vector with one entry per column. Starting from a single cluster, each step splits on the
column that most reduces the sum of squared distances. On binary vectors this outperforms randomly initialized
k-means, is deterministic, and gives each cluster a readable description.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifiers, array_of, literal, working_name
from twinsift.functions.pairs import changed_positions
from twinsift.operators.comparison import Comparison
from twinsift.operators.pairing import unambiguous_changes
from twinsift.sources.scratch import checkpointed

_PATTERN = working_name("pattern")


@dataclass(frozen=True, eq=False)
class _ChangeCluster:
    """A cluster of changes defined by ``conditions``, which maps column indices to changed (True) or unchanged (False).

    ``together`` is the co-occurrence matrix: for each pair of columns, the number of rows in which both changed.
    """

    conditions: dict[int, bool]
    size: int
    together: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.together.diagonal() / max(self.size, 1)

    @cached_property
    def gains(self) -> np.ndarray:
        """The reduction in the sum of squared distances from splitting on each column."""
        changed_counts = self.together.diagonal()
        scatter_matrix = self.together - np.outer(changed_counts, self.mean)
        size_products = changed_counts * (self.size - changed_counts)
        return np.divide(
            self.size * (scatter_matrix**2).sum(axis=1),
            size_products,
            out=np.zeros_like(size_products),
            where=size_products > 0,
        )


def cluster_changes(comparison: Comparison, groups: int = 8) -> DataFrame:
    """Assign every unambiguous change to one of at most ``groups`` clusters.

    Returns:
        The keys, ``changed_count``, ``group_no``, the ``squared_distance`` to the cluster centroid, which separates
        typical rows from outliers, and the cluster's ``description``, such as "price and not tax".
    """
    names = comparison.values
    keys = quote_identifiers(comparison.keys)
    pattern_expr = f"{changed_positions(names)} AS {_PATTERN}"
    changes_df = checkpointed(
        unambiguous_changes(comparison).selectExpr(*keys, pattern_expr)
    )
    clusters = _split_clusters(
        checkpointed(changes_df.groupBy(_PATTERN).count()), len(names), groups
    )

    def describe_cluster(cluster: _ChangeCluster) -> str:
        parts = (
            names[index] if changed else f"not {names[index]}"
            for index, changed in cluster.conditions.items()
        )
        return literal(" and ".join(parts))

    cluster_id = f"int(array_position({array_of(_conditions_sql(cluster.conditions) for cluster in clusters)}, true) - 1)"
    centroids = array_of(
        array_of(f"{change_rate}D" for change_rate in cluster.mean)
        for cluster in clusters
    )
    squared_diffs = f"transform({centroids}[group_no], (mean, column) -> pow(int(array_contains({_PATTERN}, column)) - mean, 2))"
    return changes_df.withColumn("group_no", F.expr(cluster_id)).selectExpr(
        *keys,
        f"size({_PATTERN}) AS changed_count",
        "group_no",
        f"aggregate({squared_diffs}, 0D, (total, square) -> total + square) AS squared_distance",
        f"{array_of(map(describe_cluster, clusters))}[group_no] AS description",
    )


def _split_clusters(
    patterns_df: DataFrame, num_columns: int, max_clusters: int
) -> list[_ChangeCluster]:
    """Split until there are ``max_clusters`` clusters or all are homogeneous.

    Each split aggregates the statistics of one child and derives the other's by subtracting from the parent.
    """
    clusters = [_compute_cluster_stats(patterns_df, num_columns, {})]
    while len(clusters) < max_clusters:
        parent = max(clusters, key=lambda cluster: cluster.gains.max())
        if not parent.gains.any():
            break
        split_index = int(parent.gains.argmax())
        child = _compute_cluster_stats(
            patterns_df, num_columns, parent.conditions | {split_index: True}
        )
        sibling = _ChangeCluster(
            parent.conditions | {split_index: False},
            parent.size - child.size,
            parent.together - child.together,
        )
        clusters = [cluster for cluster in clusters if cluster is not parent] + [
            child,
            sibling,
        ]
    return clusters


def _compute_cluster_stats(
    patterns_df: DataFrame, num_columns: int, conditions: dict[int, bool]
) -> _ChangeCluster:
    """Compute a cluster's co-occurrence matrix in one aggregation, collecting at most one count per column pair.

    A sentinel index appended to every pattern gives the cluster size.
    """
    members_df = patterns_df.where(_conditions_sql(conditions)).select(
        F.array_append(_PATTERN, num_columns).alias("columns"), "count"
    )
    column_pairs_df = members_df.selectExpr(
        "explode(columns) AS one", "explode(columns) AS other", "count"
    )
    counts = np.zeros((num_columns + 1, num_columns + 1))
    for i, j, change_count in (
        column_pairs_df.groupBy("one", "other").agg(F.sum("count")).collect()
    ):
        counts[i, j] = change_count
    return _ChangeCluster(
        conditions,
        int(counts[num_columns, num_columns]),
        counts[:num_columns, :num_columns],
    )


def _conditions_sql(conditions: dict[int, bool]) -> str:
    predicates = (
        f"array_contains({_PATTERN}, {index}) = {changed}"
        for index, changed in conditions.items()
    )
    return " AND ".join(["true", *predicates])
