"""Partition fingerprints that two systems can compute independently and compare without exchanging rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twinsift.functions.digests import DIGEST_COLUMNS, digest_select_exprs
from twinsift.functions.names import quote_identifiers, exprs
from twinsift.functions.types import with_comparable_types
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.rules import Rules


def fingerprints(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Compute each partition's distinct row count (``rows``) and a 32-digit hexadecimal ``fingerprint``.

    Row order and duplicates do not affect the result. Column order and types do, so they must match on both sides.
    """
    df = with_comparable_types(df)
    partition_columns = quote_identifiers(partition_columns)
    digest_xors = ", ".join(f"bit_xor({digest_col})" for digest_col in DIGEST_COLUMNS)
    return (
        df.selectExpr(*partition_columns, *digest_select_exprs(df.schema, df.columns))
        .distinct()
        .groupBy(partition_columns)
        .agg(
            *exprs(
                "count(*) AS rows",
                f"format_string('%016x%016x', {digest_xors}) AS fingerprint",
            )
        )
    )


def compare_fingerprints(
    left_df: DataFrame, right_df: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Compare two ``fingerprints`` results by partition. Only partitions where ``same`` is false need a diff."""
    side_filters = {"left": IS_LEFT, "right": f"NOT {IS_LEFT}"}
    count_exprs = (
        f"sum(if({side_filter}, rows, 0)) AS {side}_rows"
        for side, side_filter in side_filters.items()
    )
    fingerprint_exprs = (
        f"max(if({side_filter}, fingerprint, NULL)) AS {side}_fingerprint"
        for side, side_filter in side_filters.items()
    )
    return (
        Comparison.of(left_df, right_df, Rules(partition_columns))
        .rows.groupBy(quote_identifiers(partition_columns))
        .agg(*exprs(*count_exprs, *fingerprint_exprs))
        .selectExpr("*", "left_fingerprint <=> right_fingerprint AS same")
    )
