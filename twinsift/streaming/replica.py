"""Incremental replication of a snapshot from its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifiers, quote_identifier
from twinsift.functions.types import require_same_types, with_comparable_types
from twinsift.operators.change_log import ChangeLog
from twinsift.operators.joins import null_safe_lookup
from twinsift.sources.files import join_path
from twinsift.sources.frames import empty_frame
from twinsift.sources.stored_table import StoredTable
from twinsift.streaming.buckets import BucketingStrategy, HashBucketing
from twinsift.streaming.job import Batch, StreamingJob


class SnapshotReplicator(StreamingJob):
    """Merges each batch of a change log into ``target``, a stored copy of a snapshot. Takes one stream.

    For each key, the change with the highest sequence number wins, regardless of arrival order. A second table tracks
    that number, including for deleted keys, so a stale upsert cannot reinsert them. Invalid changes are written to
    ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        snapshot: DataFrame,
        log: ChangeLog,
        buckets: BucketingStrategy = HashBucketing(),
    ) -> None:
        super().__init__(spark, folder, buckets)
        self._snapshot = with_comparable_types(
            snapshot.select(quote_identifiers(log.columns))
        )
        self._log = log
        self._target, self._newest = self._table("target"), self._table("newest")
        self._quarantine = StoredTable(spark, join_path(folder, "quarantine"))

    def _prepare(self, changes: DataFrame) -> DataFrame:
        log = self._log
        bucket_expr = self.buckets.of(self._log.keys)
        changes = with_comparable_types(changes).selectExpr("*", bucket_expr)
        require_same_types(changes, self._snapshot)
        empty_df = empty_frame(self.spark, changes.schema)
        null_sequence = F.lit(None).cast(changes.schema[log.sequence].dataType)
        self._target.create(
            self._snapshot.distinct()
            .withColumn(log.sequence, null_sequence)
            .selectExpr("*", bucket_expr)
        )
        self._newest.create(self._numbers(empty_df))
        self._quarantine.replace(empty_df.drop(self.buckets.column), version=0)
        return changes

    def _apply(self, batch: Batch) -> None:
        """Quarantine invalid changes and merge the latest change for each key into the target.

        Sequence numbers are written first and determine which changes to merge, so a replay selects the same ones.
        """
        log = self._log
        bucket_column = self.buckets.column
        self._quarantine.append(
            batch.rows.where(f"NOT {log.is_valid}").drop(bucket_column), batch.version
        )
        sequences_df = self._newest.read(batch).unionByName(self._numbers(batch.rows))
        max_sequence = F.max(quote_identifier(log.sequence)).alias(log.sequence)
        self._newest.rewrite(
            sequences_df.groupBy(*quote_identifiers(log.keys), bucket_column).agg(
                max_sequence
            ),
            batch,
        )

        latest_changes = null_safe_lookup(
            batch.rows,
            self._newest.read(batch).drop(bucket_column),
            [*log.keys, log.sequence],
            "left_semi",
        )
        latest_changes = Batch.of(
            latest_changes, self.buckets, batch.version, batch.cleanup
        )
        merged_df = log.applied(
            self._target.read(latest_changes), latest_changes.rows, with_sequence=True
        )
        self._target.rewrite(
            merged_df.selectExpr("*", self.buckets.of(log.keys)), latest_changes
        )

    def _numbers(self, changes: DataFrame) -> DataFrame:
        log = self._log
        return changes.where(log.is_valid).select(
            *quote_identifiers([*log.keys, log.sequence]), self.buckets.column
        )

    def result(self) -> DataFrame:
        """Return the current rows with the sequence number of their last change, or null for original snapshot rows."""
        return self._target.read()

    def quarantined(self) -> DataFrame:
        """Return the invalid changes as they were received."""
        return self._quarantine.read()
