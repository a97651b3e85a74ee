"""Continuous diff between two streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinsift.functions.digests import DIGEST_COLUMNS, digest_select_exprs
from twinsift.functions.names import quote_identifiers, exprs, quote_identifier
from twinsift.operators.cancellation import ON_LEFT, ON_ONE_SIDE, count_row_occurrences
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.rules import Rules
from twinsift.sources.frames import empty_frame
from twinsift.streaming.buckets import BucketingStrategy, HashBucketing
from twinsift.streaming.job import Batch, StreamingJob


class StreamingDiff(StreamingJob):
    """Tracks unmatched rows, those seen on only one side, in ``open_rows``. Takes two streams, left and right.

    Once a row has arrived on both sides, it is permanently matched and is removed from the table in the same batch.
    There is no watermark, so Spark's state holds the key and digest of every distinct row, distributed evenly by digest.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules,
        buckets: BucketingStrategy = HashBucketing(),
    ) -> None:
        super().__init__(spark, folder, buckets)
        self._rules = rules
        self._open_rows = self._table("open_rows")

    def _prepare(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Build a stream with one update per distinct row in each batch. ``IS_LEFT`` is null for matched rows."""
        comparison = Comparison.of(left, right, self._rules)
        keys = quote_identifiers(comparison.keys)
        digests_df = comparison.rows.selectExpr(
            *keys,
            *digest_select_exprs(comparison.rows.schema, comparison.columns),
            IS_LEFT,
        )
        updates_df = count_row_occurrences(
            Comparison(digests_df, comparison.keys, DIGEST_COLUMNS)
        ).selectExpr(
            *keys,
            *DIGEST_COLUMNS,
            f"if({ON_ONE_SIDE}, {ON_LEFT}, NULL) AS {IS_LEFT}",
            self.buckets.of(comparison.keys),
        )
        self._open_rows.create(empty_frame(self.spark, updates_df.schema))
        return updates_df

    def _apply(self, batch: Batch) -> None:
        batch_digests_df = batch.broadcast_if_small(batch.rows.select(*DIGEST_COLUMNS))
        unaffected_df = null_safe_lookup(
            self._open_rows.read(batch), batch_digests_df, DIGEST_COLUMNS, "left_anti"
        )
        self._open_rows.rewrite(
            unaffected_df.unionByName(batch.rows.where(f"{IS_LEFT} IS NOT NULL")), batch
        )

    def result(self) -> DataFrame:
        """Return the diff marker and the ``left_open`` and ``right_open`` counts for each key with unmatched rows."""
        unmatched_df = self._open_rows.read()
        labels = self._rules.labels
        marker_expr = labels.marker(f"bool_or({IS_LEFT})", f"bool_or(NOT {IS_LEFT})")
        return unmatched_df.groupBy(
            quote_identifiers(unmatched_df.drop(*DIGEST_COLUMNS, IS_LEFT).columns)
        ).agg(
            *exprs(
                f"{marker_expr} AS {quote_identifier(labels.diff_column)}",
                f"count_if({IS_LEFT}) AS left_open",
                f"count_if(NOT {IS_LEFT}) AS right_open",
            )
        )
