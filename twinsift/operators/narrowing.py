"""Prefilter a comparison to the relevant keys before running expensive row-level operations.

The first pass shuffles only keys, or keys and row digests. If the selected key set is small enough to broadcast,
all other rows are dropped in the scan stage. Otherwise, the rows are filtered with a shuffle join.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from twinsift.functions.names import (
    all_not_null,
    quote_identifiers,
    exprs,
    working_name,
)
from twinsift.operators.cancellation import (
    LEFT_ROW_COUNT,
    ON_ONE_SIDE,
    RIGHT_ROW_COUNT,
    SUM_ROW_COUNTS,
    count_row_occurrences,
)
from twinsift.operators.comparison import Comparison
from twinsift.operators.crowding import get_skew_threshold
from twinsift.operators.joins import (
    broadcast_if_small,
    null_safe_lookup,
    estimated_bytes_sql,
)
from twinsift.sources.scratch import checkpointed

_DIFFERS = working_name("differs")


def narrow_to_differing_keys(comparison: Comparison) -> Comparison:
    """Keep all rows for keys whose left and right row sets differ. This does not change the diff.

    Before a regular diff, this is worthwhile if rows are wide and differences are rare: the tables are read twice,
    but full rows are shuffled only for the differing keys.
    """
    key_counts_df = (
        count_row_occurrences(comparison.digested())
        .groupBy(quote_identifiers(comparison.keys))
        .agg(*exprs(*SUM_ROW_COUNTS, f"bool_or({ON_ONE_SIDE}) AS {_DIFFERS}"))
    )
    return _filter_to_keys(comparison, key_counts_df.where(_DIFFERS))


def filter_to_one_sided_keys(comparison: Comparison) -> Comparison:
    """Keep all rows for keys that exist on only one side."""
    return _filter_to_keys(
        comparison, count_row_occurrences(comparison.only()).where(ON_ONE_SIDE)
    )


def filter_to_invalid_keys(comparison: Comparison) -> Comparison:
    """Keep all rows for keys that contain a null or are duplicated on either side."""
    is_invalid = f"greatest({LEFT_ROW_COUNT}, {RIGHT_ROW_COUNT}) > 1 OR NOT {all_not_null(comparison.keys)}"
    return _filter_to_keys(
        comparison, count_row_occurrences(comparison.only()).where(is_invalid)
    )


def _filter_to_keys(comparison: Comparison, key_counts_df: DataFrame) -> Comparison:
    """Filter to the keys in ``key_counts_df`` (one row per key), using its per-side row counts to detect skew."""
    key_counts_df = checkpointed(key_counts_df)
    keys_df = key_counts_df.select(quote_identifiers(comparison.keys))
    skew_expr = f"count_if({LEFT_ROW_COUNT} + {RIGHT_ROW_COUNT} > {get_skew_threshold(comparison)}) > 0"
    estimated_bytes, is_skewed = key_counts_df.selectExpr(
        estimated_bytes_sql(keys_df.schema), skew_expr
    ).first()
    filtered_df = null_safe_lookup(
        comparison.rows,
        broadcast_if_small(keys_df, estimated_bytes),
        comparison.keys,
        "inner",
    )
    return replace(comparison, rows=filtered_df, crowded=is_skewed)
