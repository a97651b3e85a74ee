"""Synchronize a target table with its source by merging in only the changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifiers
from twinsift.functions.types import with_comparable_types
from twinsift.operators.cancellation import drop_matching_rows
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.joins import broadcast_if_small, null_safe_lookup
from twinsift.operators.key_counts import key_states
from twinsift.operators.rules import Rules
from twinsift.sources.scratch import checkpointed
from twinsift.sources.stored_table import StoredTable

ACTION = "sync_action"


class SyncError(RuntimeError):
    """The target still differs from its source after a merge, e.g. because the source changed during the sync."""


def initialize_target(target: StoredTable, rows: DataFrame) -> None:
    """Overwrite the target with the deduplicated rows, setting ``sync_action`` to 'kept'."""
    target.replace(
        with_comparable_types(rows).distinct().withColumn(ACTION, F.lit("kept"))
    )


def synchronize(
    target: StoredTable, source: DataFrame, keys: Sequence[str], changes: StoredTable
) -> None:
    """Write the change set to ``changes``, merge it into the target, and verify that no differences remain."""
    rules = Rules(keys, exclude=[ACTION])
    changes.replace(compute_change_set(Comparison.of(target.read(), source, rules)))
    merge_changes(target, changes.read(), keys)
    if not drop_matching_rows(
        Comparison.of(target.read(), source, rules).digested()
    ).rows.isEmpty():
        raise SyncError(f"{target.path} still differs from its source")


def compute_change_set(comparison: Comparison) -> DataFrame:
    """Return the changes needed to make the left side match the right, for the differing keys only.

    The result contains all distinct right rows for 'inserted' and 'updated' keys, and the left rows to remove
    for 'deleted' keys.
    """
    keys = quote_identifiers(comparison.keys)
    action_expr = f"CASE key_state WHEN 'D' THEN 'deleted' WHEN 'I' THEN 'inserted' ELSE 'updated' END AS {ACTION}"
    actions_df = checkpointed(
        key_states(comparison)
        .where("key_state IS NOT NULL")
        .selectExpr(*keys, action_expr)
    )
    return (
        null_safe_lookup(
            comparison.rows, broadcast_if_small(actions_df), comparison.keys, "inner"
        )
        .where(f"NOT {IS_LEFT} OR {ACTION} = 'deleted'")
        .drop(IS_LEFT)
        .distinct()
    )


def merge_changes(target: StoredTable, changes: DataFrame, keys: Sequence[str]) -> None:
    """Apply a stored change set's upserts and deletes, replacing all rows for each key. The merge is idempotent."""
    changed_keys_df = broadcast_if_small(
        changes.select(quote_identifiers(keys)).distinct()
    )
    unchanged_df = null_safe_lookup(target.read(), changed_keys_df, keys, "left_anti")
    target.replace(unchanged_df.unionByName(changes.where(f"{ACTION} != 'deleted'")))
