"""Diff tables with intentionally non-unique keys, pairing each row at most once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.ordered import with_running_totals
from twinsift.operators.pairing import get_unmatched_rows, pair_rows
from twinsift.operators.row_diff import pairs_to_diff_rows
from twinsift.operators.rules import Labels


def diff_by_position(comparison: Comparison, labels: Labels = Labels()) -> DataFrame:
    """Number the unmatched rows per key and side in value order, then pair rows with the same ``pair_no``.

    The diff never has more rows than its input. ``pair_no`` follows the key columns in the result.
    """
    unmatched = get_unmatched_rows(comparison)
    numbered_df = with_running_totals(
        unmatched.rows,
        group=[*unmatched.keys, IS_LEFT],
        order=unmatched.values or unmatched.keys,
        totals={"pair_no": "1"},
        small_groups=not unmatched.crowded,
    )
    by_position = Comparison(
        numbered_df, (*unmatched.keys, "pair_no"), unmatched.values, crowded=False
    )
    return pairs_to_diff_rows(
        pair_rows(by_position), by_position.keys, by_position.values, labels
    )
