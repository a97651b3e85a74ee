"""Compute the size of a diff per key without generating row pairs.

Only keys and row digests are shuffled, and both aggregations combine rows map-side, so the cost is
linear in the input size even when one key would produce trillions of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import (
    quote_identifiers,
    exprs,
    quote_identifier,
    working_name,
)
from twinsift.operators.cancellation import (
    ON_LEFT,
    ON_ONE_SIDE,
    ON_RIGHT,
    SUM_ROW_COUNTS,
    count_row_occurrences,
)
from twinsift.operators.comparison import Comparison
from twinsift.operators.rules import Labels

LEFT_ONLY = working_name("left_only")
RIGHT_ONLY = working_name("right_only")
SHARED = working_name("shared")

KEY_DIFFERS = f"({LEFT_ONLY} + {RIGHT_ONLY} > 0)"
DIFF_ROWS = f"greatest({LEFT_ONLY} * {RIGHT_ONLY}, {LEFT_ONLY}, {RIGHT_ONLY})"

_COUNT_ONE_SIDED = (
    f"count_if(NOT {ON_RIGHT}) AS {LEFT_ONLY}",
    f"count_if(NOT {ON_LEFT}) AS {RIGHT_ONLY}",
)


def key_counts(comparison: Comparison) -> DataFrame:
    """Count the distinct ``LEFT_ONLY``, ``RIGHT_ONLY`` and ``SHARED`` rows for each key."""
    grouped_by_key = count_row_occurrences(comparison.digested()).groupBy(
        quote_identifiers(comparison.keys)
    )
    return grouped_by_key.agg(
        *exprs(*_COUNT_ONE_SIDED, f"count_if(NOT {ON_ONE_SIDE}) AS {SHARED}")
    )


def differing_keys(comparison: Comparison, *, count_rows: bool = False) -> DataFrame:
    """Return the keys in the diff with ``LEFT_ONLY`` and ``RIGHT_ONLY`` counts. Shared rows are shuffled only once.

    ``count_rows`` adds ``LEFT_ROW_COUNT`` and ``RIGHT_ROW_COUNT``, which sum to each side's total row count. Shared
    rows are counted under the null key, which is then returned whether or not it satisfies ``KEY_DIFFERS``.
    """
    row_counts_df = count_row_occurrences(comparison.digested())
    keys = quote_identifiers(comparison.keys)
    if not count_rows:
        return (
            row_counts_df.where(ON_ONE_SIDE)
            .groupBy(keys)
            .agg(*exprs(*_COUNT_ONE_SIDED))
        )
    group_exprs = (f"if({ON_ONE_SIDE}, {key}, NULL) AS {key}" for key in keys)
    return row_counts_df.groupBy(exprs(*group_exprs)).agg(
        *exprs(*_COUNT_ONE_SIDED, *SUM_ROW_COUNTS)
    )


def key_marker(labels: Labels = Labels()) -> str:
    """Build a SQL expression over ``differing_keys`` for the marker shared by all of a key's diff rows."""
    return labels.marker(f"{LEFT_ONLY} > 0", f"{RIGHT_ONLY} > 0")


def diff_sizes(comparison: Comparison, labels: Labels = Labels()) -> DataFrame:
    """Return each differing key's marker, unmatched ``left_rows`` and ``right_rows`` counts, and ``diff_rows``."""
    return differing_keys(comparison).selectExpr(
        *quote_identifiers(comparison.keys),
        f"{key_marker(labels)} AS {quote_identifier(labels.diff_column)}",
        f"{LEFT_ONLY} AS left_rows",
        f"{RIGHT_ONLY} AS right_rows",
        f"{DIFF_ROWS} AS diff_rows",
    )


def diff_counts(comparison: Comparison, labels: Labels = Labels()) -> DataFrame:
    """Return the ``row_count`` for each marker that occurs in the diff."""
    marker = F.expr(key_marker(labels)).alias(labels.diff_column)
    return (
        differing_keys(comparison)
        .groupBy(marker)
        .agg(F.expr(f"sum({DIFF_ROWS}) AS row_count"))
    )


def key_states(comparison: Comparison) -> DataFrame:
    """Return each key's ``key_state``: ``D`` (left only), ``I`` (right only), ``C`` (changed) or null (unchanged).

    Unlike a diff row's marker, the state also considers matching rows: a key that keeps its row and gains
    another counts as changed.
    """
    marker = Labels().marker(
        f"{LEFT_ONLY} + {SHARED} > 0", f"{RIGHT_ONLY} + {SHARED} > 0"
    )
    state_expr = f"if({KEY_DIFFERS}, {marker}, NULL) AS key_state"
    return key_counts(comparison).selectExpr(
        *quote_identifiers(comparison.keys), state_expr
    )
