"""Compute the first rows of a sorted diff without computing the full diff."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifiers, working_name
from twinsift.operators.cancellation import drop_matching_rows
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.key_counts import DIFF_ROWS, differing_keys, key_marker
from twinsift.operators.ordered import RANK, top_n_per_group, with_running_totals
from twinsift.operators.pairing import pair_rows, as_one_sided_pairs
from twinsift.operators.row_diff import pairs_to_diff_rows
from twinsift.operators.rules import Labels

SAMPLE_ROWS = 100

_CUMULATIVE_ROWS = working_name("rows_so_far")


def first_differences(
    comparison: Comparison,
    limit: int = SAMPLE_ROWS,
    labels: Labels = Labels(),
    *,
    per: Sequence[str] = (),
    differing: DataFrame | None = None,
) -> DataFrame:
    """Return a deterministic sample: the first ``limit`` diff rows, ordered by marker, key and values.

    The top keys are selected from the per-key counts, and only their rows are fetched and paired. Only the
    first ``limit`` rows on each side of a key can contribute to its first ``limit`` pairs.

    Args:
        per: Key columns to group by, with a separate sample for each group. Must have low cardinality.
        differing: The comparison's precomputed ``differing_keys``, if available.
    """
    keys, values = comparison.keys, comparison.values
    if differing is None:
        differing = differing_keys(comparison)
    top_keys_df = top_n_per_group(
        differing, per, [F.expr(key_marker(labels)), *keys], limit
    )
    top_keys_df = with_running_totals(
        top_keys_df, per, [RANK], {_CUMULATIVE_ROWS: DIFF_ROWS}, small_groups=True
    )
    sample_keys_df = top_keys_df.where(
        f"{_CUMULATIVE_ROWS} - {DIFF_ROWS} < {limit}"
    ).select(quote_identifiers(keys))

    # Each sample broadcasts at most ``limit`` keys, which have at most 4 * ``limit`` rows after trimming.
    candidates = comparison.with_rows(
        null_safe_lookup(comparison.rows, F.broadcast(sample_keys_df), keys, "inner")
    )
    unmatched = drop_matching_rows(candidates)
    if values:
        trimmed_df = top_n_per_group(
            unmatched.rows, [*keys, IS_LEFT], values, limit
        ).coalesce(1)
        pairs_df = pair_rows(replace(unmatched, rows=trimmed_df, crowded=False))
    else:
        pairs_df = as_one_sided_pairs(unmatched)
    diff_df = pairs_to_diff_rows(pairs_df, keys, values, labels)
    sort_columns = [name for name in diff_df.columns if name != labels.changed_column]
    return top_n_per_group(diff_df, per, sort_columns, limit).drop(RANK)
