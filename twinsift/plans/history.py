"""Store a series of full snapshots as rows with validity periods (SCD Type 2)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.analysis.snapshots import SnapshotSeries
from twinsift.functions.names import quote_identifiers, exprs
from twinsift.functions.types import with_comparable_types
from twinsift.sources.files import join_path
from twinsift.sources.scratch import checkpointed
from twinsift.sources.stored_table import StoredTable


class History:
    """History table with one ``valid_from``/``valid_to`` period per distinct row and run of consecutive snapshots.

    Closed periods are immutable and stored append-only. A merge reads and rewrites only the open periods, so its
    cost is that of one snapshot regardless of the history's length. Both tables are versioned by snapshot date.
    The open periods are written last and determine the history's committed version.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._ended = StoredTable(spark, join_path(folder, "ended"))
        self._open = StoredTable(spark, join_path(folder, "open"))

    def backfill(self, series: SnapshotSeries) -> None:
        """Initialize the history from a series of snapshots in one pass."""
        if self._open.version() is not None:
            raise ValueError("The history has been started already")
        self._store(
            series.validity_periods(), max(series.dates, default=date.min).toordinal()
        )

    def merge(self, snapshot: DataFrame, snapshot_date: date) -> None:
        """Merge the next snapshot into the history. Merging the latest snapshot again is a no-op."""
        version = snapshot_date.toordinal()
        committed_version = self._open.version()
        if version == committed_version:
            return
        if committed_version is not None and version < committed_version:
            raise ValueError(
                f"The history is already at {date.fromordinal(committed_version)}, after {snapshot_date}"
            )
        effective_date = F.lit(snapshot_date)
        periods = with_comparable_types(snapshot).withColumns(
            {"valid_from": effective_date, "valid_to": F.lit(None).cast("date")}
        )
        if committed_version is not None:
            periods = periods.unionByName(
                self._open.read().withColumn("valid_to", effective_date)
            )
        is_current = "bool_or(valid_to IS NULL)"
        merged = periods.groupBy(quote_identifiers(snapshot.columns)).agg(
            *exprs(
                "min(valid_from) AS valid_from",
                f"if({is_current}, NULL, max(valid_to)) AS valid_to",
            )
        )
        self._store(merged, version)

    def _store(self, periods: DataFrame, version: int) -> None:
        closed_version = self._ended.version()
        if closed_version not in (self._open.version(), version):
            raise ValueError(
                f"Repeat the interrupted step for {date.fromordinal(closed_version)} first"
            )
        periods = checkpointed(periods)
        self._ended.append(periods.where("valid_to IS NOT NULL"), version)
        self._open.replace(periods.where("valid_to IS NULL"), version)

    def read(self) -> DataFrame:
        """Return all periods. ``valid_to`` is the date of the first snapshot without the row, or null if current."""
        open_periods = self._open.read()
        committed_date = date.fromordinal(self._open.version())
        return open_periods.unionByName(
            self._ended.read().where(F.col("valid_to") <= committed_date)
        )
