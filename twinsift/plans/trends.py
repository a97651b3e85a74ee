"""Track differences across comparison runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twinsift.functions.names import quote_identifiers, exprs
from twinsift.operators.comparison import Comparison
from twinsift.operators.key_counts import key_states
from twinsift.sources.stored_table import StoredTable


def store_findings(comparison: Comparison, findings: StoredTable) -> None:
    """Save the state of every differing key so that later runs do not need the current snapshots."""
    findings.replace(_findings(comparison))


def trends_since(comparison: Comparison, findings: StoredTable) -> DataFrame:
    """Return ``first_state``, ``second_state`` and ``trend`` for keys that differ in the stored or current run."""
    previous_df = findings.read().withColumnRenamed("key_state", "first_state")
    current_df = _findings(comparison).withColumnRenamed("key_state", "second_state")
    trend = "CASE WHEN second_state IS NULL THEN 'resolved' WHEN first_state IS NULL THEN 'new' ELSE 'persisting' END"
    return (
        previous_df.unionByName(current_df, allowMissingColumns=True)
        .groupBy(quote_identifiers(comparison.keys))
        .agg(
            *exprs(
                "max(first_state) AS first_state", "max(second_state) AS second_state"
            )
        )
        .selectExpr("*", f"{trend} AS trend")
    )


def _findings(comparison: Comparison) -> DataFrame:
    return key_states(comparison).where("key_state IS NOT NULL")
