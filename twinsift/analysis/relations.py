"""Graph analysis of differences across related rows. Comparisons must have a single integer key, the id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import (
    quote_identifiers,
    array_of,
    exprs,
    quote_identifier,
)
from twinsift.functions.types import as_text
from twinsift.operators.cancellation import ON_LEFT, ON_RIGHT, count_row_occurrences
from twinsift.operators.comparison import Comparison
from twinsift.operators.graphs import connected_components, nearest_sources
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.key_counts import differing_keys
from twinsift.sources.scratch import checkpointed


def find_affected_descendants(comparison: Comparison, parent_column: str) -> DataFrame:
    """Return every differing id and its descendants, following the parent references on both sides.

    ``hops`` is the distance from the nearest differing id, and ``source_id`` is the smallest id at that distance.
    """
    [key] = quote_identifiers(comparison.keys)
    non_null_comparison = comparison.without_null_keys()
    sources_df = differing_keys(non_null_comparison).selectExpr(f"{key} AS node")
    edges_df = non_null_comparison.rows.selectExpr(
        f"{key} AS node", f"{quote_identifier(parent_column)} AS parent"
    )
    return nearest_sources(sources_df, edges_df).selectExpr(
        f"node AS {key}", "int(hops) AS hops", "source AS source_id"
    )


def group_by_shared_identifiers(
    comparison: Comparison, identifier_columns: Sequence[str]
) -> DataFrame:
    """Assign each id on either side the ``group_id`` of its connected component, linked by shared identifiers.

    ``left_ids`` and ``right_ids`` count the group's members per side. Nulls and empty strings create no edges.
    Each id is linked to the smallest id with the same identifier rather than pairwise, so the edge count stays
    linear even when millions of ids share a placeholder value.
    """
    [key] = quote_identifiers(comparison.keys)
    non_null_comparison = comparison.without_null_keys()
    identifiers_sql = array_of(
        as_text(quote_identifier(name), non_null_comparison.type_of(name))
        for name in identifier_columns
    )
    identifiers_df = non_null_comparison.rows.selectExpr(
        f"{key} AS a", f"posexplode({identifiers_sql}) AS (kind, value)"
    ).where("value != ''")
    shared_identifiers_df = (
        identifiers_df.groupBy("kind", "value")
        .agg(*exprs("min(a) AS b", "max(a) AS last"))
        .where("b < last")
    )
    components_df = connected_components(
        null_safe_lookup(
            identifiers_df, shared_identifiers_df, ["kind", "value"], "inner"
        )
    )

    ids_df = count_row_occurrences(non_null_comparison.only()).selectExpr(
        f"{key} AS node", f"{ON_LEFT} AS on_left", f"{ON_RIGHT} AS on_right"
    )
    members_df = checkpointed(
        ids_df.join(components_df, "node", "left").withColumn(
            "group_id", F.coalesce("root", "node")
        )
    )
    group_sizes_df = members_df.groupBy("group_id").agg(
        *exprs("count_if(on_left) AS left_ids", "count_if(on_right) AS right_ids")
    )
    return null_safe_lookup(members_df, group_sizes_df, ["group_id"]).selectExpr(
        f"node AS {key}", "group_id", "left_ids", "right_ids"
    )
