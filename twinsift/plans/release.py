"""Use a comparison as a quality gate: publish only the candidate partitions that pass to the target table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifier
from twinsift.functions.types import require_same_types
from twinsift.operators.comparison import Comparison
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.key_counts import LEFT_ONLY, SHARED, key_counts
from twinsift.operators.rules import Rules
from twinsift.sources.scratch import written
from twinsift.sources.stored_table import StoredTable


def release_passing_partitions(
    target: StoredTable,
    candidate_df: DataFrame,
    quarantine: StoredTable,
    max_mismatch_rate: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Compare each target partition with the candidate data and overwrite the partitions that pass.

    A partition is 'released' if at most ``max_mismatch_rate`` of its distinct target rows have no match in the
    candidate; added rows never block a release. 'held' partitions are left unchanged, and ``quarantine`` is
    overwritten with their candidate rows. Duplicates are preserved, and the operation is idempotent for both tables.

    Returns:
        One row per partition value, with the ``decision``, the number of distinct target rows (``left_rows``)
        and how many of those are unmatched (``unconfirmed``).
    """
    if not (partition_col := target.partition_column()):
        raise ValueError(f"{target.path} has no partitions to judge")
    comparison = Comparison.of(
        current_df := target.read(), candidate_df, Rules([partition_col])
    )
    require_same_types(candidate_df, current_df)
    left_count_expr = f"({LEFT_ONLY} + {SHARED})"
    decisions_df = written(
        key_counts(comparison).selectExpr(
            quote_identifier(partition_col),
            f"if({LEFT_ONLY} <= {max_mismatch_rate}BD * {left_count_expr}, 'released', 'held') AS decision",
            f"{left_count_expr} AS left_rows",
            f"{LEFT_ONLY} AS unconfirmed",
        )
    )
    # There is only one decision per table partition, so these are small enough to broadcast.
    released_df, held_df = (
        F.broadcast(decisions_df.where(F.col("decision") == decision))
        for decision in ("released", "held")
    )
    quarantine.replace(
        null_safe_lookup(candidate_df, held_df, [partition_col], "left_semi"),
        partition_by=partition_col,
    )
    target.replace_partitions(
        null_safe_lookup(candidate_df, released_df, [partition_col], "left_semi"),
        [row[0] for row in released_df.collect()],
    )
    return decisions_df
