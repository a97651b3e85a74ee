"""Read and apply a change log of upserts and deletes, tolerating out-of-order and duplicate events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import (
    all_not_null,
    quote_identifiers,
    literal,
    struct_of,
    quote_identifier,
    working_name,
)
from twinsift.operators.joins import broadcast_if_small, null_safe_lookup

_LATEST = working_name("latest")


@dataclass(frozen=True)
class ChangeLog:
    """The schema of a change log. An upsert contains the full new row; a delete contains only the key.

    Attributes:
        keys: Columns that identify the changed row.
        values: Non-key columns.
        sequence: Integer column that orders the changes. Events with the same sequence number are duplicates.
        operation: String column that holds ``upsert`` or ``delete``.
    """

    keys: Sequence[str]
    values: Sequence[str]
    sequence: str = "change_no"
    operation: str = "op"
    upsert: str = "upsert"
    delete: str = "delete"

    @property
    def columns(self) -> list[str]:
        """The key and value columns of the source table."""
        return [*self.keys, *self.values]

    @property
    def is_upsert(self) -> str:
        """SQL predicate that matches upsert events. Never evaluates to null."""
        return f"({quote_identifier(self.operation)} <=> {literal(self.upsert)})"

    @property
    def is_valid(self) -> str:
        """SQL predicate requiring a known operation and non-null key and sequence columns. Never evaluates to null."""
        is_known_operation = f"({self.is_upsert} OR {quote_identifier(self.operation)} <=> {literal(self.delete)})"
        return f"({is_known_operation} AND {all_not_null([*self.keys, self.sequence])})"

    def valid(self, changes_df: DataFrame) -> DataFrame:
        """Return the valid events, with the table's columns, the sequence number and the operation."""
        return changes_df.where(self.is_valid).select(
            quote_identifiers([*self.columns, self.sequence, self.operation])
        )

    def latest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest valid event per key by sequence number. Partial aggregation handles hot keys."""
        event_struct = struct_of([*self.values, self.sequence, self.operation])
        keys = quote_identifiers(self.keys)
        latest_event = F.expr(
            f"max_by({event_struct}, {quote_identifier(self.sequence)}) AS {_LATEST}"
        )
        return (
            self.valid(changes_df)
            .groupBy(keys)
            .agg(latest_event)
            .select(*keys, f"{_LATEST}.*")
        )

    def applied(
        self,
        target_df: DataFrame,
        changes_df: DataFrame,
        *,
        with_sequence: bool = False,
    ) -> DataFrame:
        """Apply materialized changes to a table. Each key's latest event replaces or deletes all rows with that key.

        With ``with_sequence``, the table also holds the sequence number of the change that wrote each row. The table
        is not shuffled if the set of changed keys is small enough to broadcast.
        """
        columns = quote_identifiers(
            [*self.columns, self.sequence] if with_sequence else self.columns
        )
        changed_keys_df = broadcast_if_small(
            self.valid(changes_df).select(quote_identifiers(self.keys)).distinct()
        )
        unchanged_df = null_safe_lookup(
            target_df.select(columns), changed_keys_df, self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            self.latest(changes_df).where(self.is_upsert).select(columns)
        )
