"""Change analysis across a series of full snapshots stored in one table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinsift.functions.names import (
    quote_identifiers,
    exprs,
    quote_identifier,
    working_name,
)
from twinsift.functions.types import with_comparable_types
from twinsift.sources.frames import metadata_frame

_SNAPSHOT_NUMBER = working_name("snapshot_no")
_SNAPSHOT_NUMBERS = working_name("snapshot_nos")

# Gaps and islands over a sorted array of snapshot numbers: the start and exclusive end of each consecutive run.
_NEXT_SNAPSHOT_NUMBERS = f"transform({_SNAPSHOT_NUMBERS}, number -> number + 1)"
_RUN_STARTS = f"array_except({_SNAPSHOT_NUMBERS}, {_NEXT_SNAPSHOT_NUMBERS})"
_RUN_ENDS = f"array_except({_NEXT_SNAPSHOT_NUMBERS}, {_SNAPSHOT_NUMBERS})"


class SnapshotSeries:
    """Snapshots identified by a date column. The dates present count as consecutive, regardless of calendar gaps.

    Every analysis starts from one aggregation that collects the snapshots containing each distinct row, so the
    table is shuffled once rather than once per snapshot pair. Those arrays and the calendar have at most one
    entry per day, regardless of table size. Rows with a null date are ignored.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], date_column: str) -> None:
        self.rows = with_comparable_types(rows)
        self.keys = list(keys)
        self.date_column = date_column
        self.columns = [name for name in rows.columns if name != date_column]

    @cached_property
    def _sizes(self) -> list[tuple[date, int]]:
        snapshot_date = F.col(quote_identifier(self.date_column))
        return sorted(
            map(
                tuple,
                self.rows.where(snapshot_date.isNotNull())
                .groupBy(snapshot_date)
                .count()
                .collect(),
            )
        )

    @property
    def dates(self) -> list[date]:
        """The snapshot dates in ascending order."""
        return [snapshot_date for snapshot_date, _ in self._sizes]

    def snapshot(self, snapshot_date: date) -> DataFrame:
        """Return the rows of one snapshot, without the date column."""
        return self.rows.where(
            F.col(quote_identifier(self.date_column)) == snapshot_date
        ).drop(self.date_column)

    def before(self, cutoff_date: date) -> SnapshotSeries:
        """Return the series of snapshots taken before ``cutoff_date``."""
        return SnapshotSeries(
            self.rows.where(F.col(quote_identifier(self.date_column)) < cutoff_date),
            self.keys,
            self.date_column,
        )

    def _calendar(self) -> DataFrame:
        calendar_rows = [
            (number, snapshot_date, row_count)
            for number, (snapshot_date, row_count) in enumerate(self._sizes)
        ]
        schema = f"{_SNAPSHOT_NUMBER} int, {quote_identifier(self.date_column)} date, row_count bigint"
        return metadata_frame(self.rows.sparkSession, calendar_rows, schema)

    def _date_of(self, number_sql: str) -> str:
        """Build SQL that maps a snapshot number to its date, or to null if it is out of range."""
        date_literals = ", ".join(
            f"DATE '{snapshot_date.isoformat()}'" for snapshot_date in self.dates
        )
        return f"get(CAST(array({date_literals}) AS array<date>), {number_sql})"

    def _presence(self) -> DataFrame:
        numbered_df = self.rows.join(
            F.broadcast(self._calendar().drop("row_count")), self.date_column
        )
        return _collect_snapshot_numbers(numbered_df, self.columns)

    def validity_periods(self) -> DataFrame:
        """Return each distinct row once per run of consecutive snapshots, with ``valid_from`` and ``valid_to``."""
        columns = quote_identifiers(self.columns)
        periods_sql = (
            f"inline(arrays_zip({_RUN_STARTS}, {_RUN_ENDS})) AS (valid_from, valid_to)"
        )
        bound_exprs = (
            f"{self._date_of(bound)} AS {bound}" for bound in ("valid_from", "valid_to")
        )
        return (
            self._presence()
            .selectExpr(*columns, periods_sql)
            .selectExpr(*columns, *bound_exprs)
        )

    def churn(self) -> DataFrame:
        """Count inserted, deleted, changed and unchanged rows between each pair of consecutive snapshots."""
        keys = quote_identifiers(self.keys)
        additions_sql = (
            f"transform({_RUN_STARTS}, number -> struct(number, 1 AS came, 0 AS went))"
        )
        removals_sql = (
            f"transform({_RUN_ENDS}, number -> struct(number, 0 AS came, 1 AS went))"
        )
        changes_df = (
            self._presence()
            .selectExpr(
                *keys,
                f"inline(concat({additions_sql}, {removals_sql})) AS ({_SNAPSHOT_NUMBER}, came, went)",
            )
            .groupBy(*keys, _SNAPSHOT_NUMBER)
            .agg(*exprs("sum(came) AS came", "sum(went) AS went"))
            .groupBy(_SNAPSHOT_NUMBER)
            .agg(
                *exprs(
                    "sum(if(went = 0, came, 0)) AS inserted",
                    "sum(if(came = 0, went, 0)) AS deleted",
                    "sum(came * went) AS changed",
                    "sum(came) AS arrived",
                    "sum(came - went) AS growth",
                )
            )
        )
        count_columns = ("row_count", "inserted", "deleted", "changed", "unchanged")
        # An unpartitioned window is safe here: the calendar has only one row per snapshot.
        distinct_row_count = F.sum("growth").over(Window.orderBy(_SNAPSHOT_NUMBER))
        return (
            self._calendar()
            .join(changes_df, _SNAPSHOT_NUMBER, "left")
            .fillna(0)
            .withColumn("unchanged", distinct_row_count - F.col("arrived"))
            .where(f"{_SNAPSHOT_NUMBER} > 0")
            .withColumn(
                "previous_date", F.expr(self._date_of(f"{_SNAPSHOT_NUMBER} - 1"))
            )
            .select(quote_identifier(self.date_column), "previous_date", *count_columns)
        )

    def aging(self) -> DataFrame:
        """Report when, for how many snapshots and in how many episodes each key differs from the first snapshot.

        Keys that never differ are omitted. An episode is a run of consecutive differing snapshots. ``open_since``
        is the start of the episode that includes the latest snapshot, if there is one.
        """
        keys = quote_identifiers(self.keys)
        last_number = max(len(self.dates) - 1, 0)
        differing_snapshots_sql = f"if({_SNAPSHOT_NUMBERS}[0] = 0, array_except(sequence(0, {last_number}), {_SNAPSHOT_NUMBERS}), {_SNAPSHOT_NUMBERS})"
        differing_df = self._presence().selectExpr(
            *keys, f"explode({differing_snapshots_sql}) AS {_SNAPSHOT_NUMBER}"
        )
        open_episode_start = f"if(array_max({_SNAPSHOT_NUMBERS}) = {last_number}, array_max({_RUN_STARTS}), NULL)"
        return _collect_snapshot_numbers(differing_df, self.keys).selectExpr(
            *keys,
            f"{self._date_of(f'{_SNAPSHOT_NUMBERS}[0]')} AS first_differed",
            f"bigint(size({_SNAPSHOT_NUMBERS})) AS differing_snapshots",
            f"bigint(size({_RUN_STARTS})) AS episodes",
            f"{self._date_of(open_episode_start)} AS open_since",
        )


def _collect_snapshot_numbers(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return df.groupBy(quote_identifiers(group_columns)).agg(
        F.expr(f"sort_array(collect_set({_SNAPSHOT_NUMBER})) AS {_SNAPSHOT_NUMBERS}")
    )
