"""Use checksums to verify that two sides are identical in a single scan, without shuffling individual rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.digests import DIGEST_COLUMNS, digest_select_exprs
from twinsift.functions.names import quote_identifiers, working_name
from twinsift.operators.comparison import IS_LEFT, Comparison

# Sum digests in chunks small enough that four trillion rows cannot overflow a bigint.
_PIECE_BITS = 21
_PIECES = [
    f"(shiftright({digest_column}, {chunk_index * _PIECE_BITS}) & {(1 << _PIECE_BITS) - 1})"
    for digest_column in DIGEST_COLUMNS
    for chunk_index in range(64 // _PIECE_BITS)
]
_IS_UNEQUAL = working_name("is_unequal")


def unequal_groups(comparison: Comparison, group: Sequence[str]) -> DataFrame:
    """Return the values of ``group`` (a few compared columns) whose row digest sums differ between the sides.

    All other groups have the same rows and duplicate counts on both sides. A returned group may differ only in its
    duplicate counts.
    """
    group_columns = quote_identifiers(group)
    digests_df = comparison.rows.selectExpr(
        *group_columns,
        IS_LEFT,
        *digest_select_exprs(comparison.rows.schema, comparison.columns),
    )
    is_unequal = " OR ".join(
        f"sum(if({IS_LEFT}, 1, -1) * {chunk}) != 0" for chunk in _PIECES
    )
    return (
        digests_df.groupBy(group_columns)
        .agg(F.expr(is_unequal).alias(_IS_UNEQUAL))
        .where(_IS_UNEQUAL)
        .drop(_IS_UNEQUAL)
    )
