"""Streaming validation of incoming rows against a static baseline snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.digests import (
    DIGEST_COLUMNS,
    digest_hash_exprs,
    digest_select_exprs,
)
from twinsift.functions.names import quote_identifiers, quote_identifier, working_name
from twinsift.functions.types import require_same_types, with_comparable_types
from twinsift.operators.change_log import ChangeLog
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.rules import Rules
from twinsift.operators.validation import validate
from twinsift.sources.frames import empty_frame
from twinsift.streaming.buckets import BucketingStrategy, HashBucketing, RangeBucketing
from twinsift.streaming.job import Batch, StreamingJob

_KEY_DIGEST = (working_name("key_digest_a"), working_name("key_digest_b"))
_NUMBER = working_name("number")


class _BaselineJob(StreamingJob):
    """Base job that stores the baseline's row and key digests, so batches are validated without rereading it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DataFrame,
        keys: Sequence[str],
        buckets: BucketingStrategy,
    ) -> None:
        super().__init__(spark, folder, buckets)
        self._baseline = with_comparable_types(baseline)
        self._known_rows, self._known_keys = self._table("baseline_rows"), self._table(
            "baseline_keys"
        )
        schema = self._baseline.schema
        key_digest_exprs = (
            f"{expr} AS {name}"
            for expr, name in zip(digest_hash_exprs(schema, keys, salt=1), _KEY_DIGEST)
        )
        self._digests = [
            *digest_select_exprs(schema, schema.names),
            *key_digest_exprs,
            buckets.of(keys),
        ]

    def _store_baseline(self) -> None:
        digests_df = self._baseline.selectExpr(*self._digests)
        self._known_rows.create(digests_df.drop(*_KEY_DIGEST).distinct())
        self._known_keys.create(digests_df.drop(*DIGEST_COLUMNS).distinct())

    def _with_digests(self, df: DataFrame) -> DataFrame:
        """Add the digest and bucket columns. The input must have the baseline's columns and types."""
        df = with_comparable_types(df)
        require_same_types(df, self._baseline)
        return df.selectExpr("*", *self._digests)

    def _unconfirmed(
        self, batch: Batch, accepted: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows missing from the baseline, with a ``finding`` column.

        The finding is 'mismatch' if the key exists in the baseline and 'unknown_key' otherwise.
        ``accepted`` holds the digests of additional rows to exclude from the result.
        """
        known_rows_df = self._known_rows.read(batch).select(*DIGEST_COLUMNS)
        known_rows_df = (
            known_rows_df
            if accepted is None
            else known_rows_df.union(accepted.select(*DIGEST_COLUMNS))
        )
        known_keys_df = self._known_keys.read(batch).select(
            *_KEY_DIGEST, F.lit("mismatch").alias("finding")
        )
        unmatched_df = null_safe_lookup(
            batch.rows,
            _prune_to_batch_keys(known_rows_df, batch),
            DIGEST_COLUMNS,
            "left_anti",
        )
        unmatched_df = null_safe_lookup(
            unmatched_df, _prune_to_batch_keys(known_keys_df, batch), _KEY_DIGEST
        )
        return unmatched_df.withColumn(
            "finding", F.coalesce("finding", F.lit("unknown_key"))
        ).drop(*_KEY_DIGEST)


def _prune_to_batch_keys(lookup_df: DataFrame, batch: Batch) -> DataFrame:
    """Filter a lookup table to a small batch's join keys and broadcast it. Return it unchanged for a large batch.

    The first column is the join key. Its values are unique, so the filtered table has no more rows than the batch.
    """
    if not batch.is_small:
        return lookup_df
    join_key = lookup_df.columns[0]
    return F.broadcast(
        lookup_df.join(F.broadcast(batch.rows.select(join_key)), join_key, "left_semi")
    )


class BaselineValidator(_BaselineJob):
    """Appends each distinct incoming row that is missing from the baseline to ``findings``. Takes one stream.

    Rows are deduplicated against the stored findings, so the streaming query is stateless.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DataFrame,
        rules: Rules,
        buckets: BucketingStrategy = HashBucketing(),
    ) -> None:
        keys, values = rules.keys_and_values(baseline.columns)
        self._all_columns = baseline.columns
        self._columns = quote_identifiers(keys + values)
        self._rules = rules
        super().__init__(spark, folder, baseline.select(self._columns), keys, buckets)
        self._findings = self._table("findings")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        validate(self._all_columns, stream.columns, self._rules)
        incoming_df = self._with_digests(stream.select(self._columns))
        self._store_baseline()
        empty_df = empty_frame(self.spark, incoming_df.schema).drop(*_KEY_DIGEST)
        self._findings.create(empty_df.selectExpr("'' AS finding", "*"))
        return incoming_df

    def _apply(self, batch: Batch) -> None:
        self._findings.append(
            self._unconfirmed(batch, accepted=self._findings.read(batch)).distinct(),
            batch,
        )

    def result(self) -> DataFrame:
        """Return each distinct unmatched row with its ``finding``: 'mismatch' or 'unknown_key'."""
        return self._findings.read().drop(*DIGEST_COLUMNS)


class MismatchMonitor(_BaselineJob):
    """Compares change log upserts with the baseline and stores counts per time window in ``windows``. Takes one stream.

    Late changes count toward their event-time window with no lateness limit, so a watermark could never evict state.
    The query is therefore stateless and deduplicates redelivered changes against a stored table of sequence numbers.
    """

    _COUNTS = ("matching", "mismatching", "unknown_keys")
    _NUMBER_BUCKETS, _WINDOW_BUCKETS = RangeBucketing(1 << 24), HashBucketing(4)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DataFrame,
        log: ChangeLog,
        moment: str,
        window: str = "1 hour",
        buckets: BucketingStrategy = HashBucketing(),
    ) -> None:
        super().__init__(
            spark,
            folder,
            baseline.select(quote_identifiers(log.columns)),
            log.keys,
            buckets,
        )
        self._log = log
        self._moment = moment
        self._window = window
        self._windows = self._table("windows", self._WINDOW_BUCKETS)
        self._counted = self._table("counted", self._NUMBER_BUCKETS)

    def _prepare(self, changes: DataFrame) -> DataFrame:
        upserts_df = self._with_digests(
            changes.where(f"{self._log.is_valid} AND {self._log.is_upsert}")
        ).selectExpr(
            f"{quote_identifier(self._log.sequence)} AS {_NUMBER}",
            self._NUMBER_BUCKETS.of([self._log.sequence]),
            quote_identifier(self._moment),
            *DIGEST_COLUMNS,
            *_KEY_DIGEST,
            self.buckets.column,
        )
        self._store_baseline()
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"window_start {changes.schema[self._moment].dataType.simpleString()}, {counts_ddl}"
        self._windows.create(self._totals(empty_frame(self.spark, schema)))
        self._counted.create(self._numbers(empty_frame(self.spark, upserts_df.schema)))
        return upserts_df

    def _apply(self, batch: Batch) -> None:
        """Update the window counts with the upserts that have not been counted yet.

        Sequence numbers are written last, so a batch replayed after a crash does not drop its changes as duplicates.
        """
        sequence_batch = Batch.of(
            self._numbers(batch.rows),
            self._NUMBER_BUCKETS,
            batch.version,
            batch.cleanup,
        )
        counted_df = _prune_to_batch_keys(
            self._counted.read(sequence_batch).select(_NUMBER), batch
        )
        deduped_batch = replace(
            batch,
            rows=batch.cached(
                null_safe_lookup(
                    batch.rows.distinct(), counted_df, [_NUMBER], "left_anti"
                )
            ),
        )
        delta_batch = Batch.of(
            self._totals(self._terms(deduped_batch)),
            self._WINDOW_BUCKETS,
            batch.version,
            batch.cleanup,
        )
        self._windows.rewrite(
            self._totals(self._windows.read(delta_batch).unionByName(delta_batch.rows)),
            delta_batch,
        )
        self._counted.append(self._numbers(deduped_batch.rows), sequence_batch)

    def _numbers(self, upserts_df: DataFrame) -> DataFrame:
        return upserts_df.select(_NUMBER, self._NUMBER_BUCKETS.column)

    def _terms(self, batch: Batch) -> DataFrame:
        """Build count deltas: count every upsert as matching, then reclassify the unmatched ones by finding."""
        window_start = F.window(F.col(quote_identifier(self._moment)), self._window)[
            "start"
        ].alias("window_start")
        increments_df = batch.rows.select(window_start, F.lit(1).alias("matching"))
        corrections_df = self._unconfirmed(batch).select(
            window_start,
            F.lit(-1).alias("matching"),
            F.expr("int(finding = 'mismatch') AS mismatching"),
            F.expr("int(finding = 'unknown_key') AS unknown_keys"),
        )
        return increments_df.unionByName(
            corrections_df, allowMissingColumns=True
        ).fillna(0, self._COUNTS)

    def _totals(self, counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy("window_start").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
        rate_expr = "try_divide(mismatching, matching + mismatching) AS mismatch_rate"
        return totals_df.selectExpr(
            "*", rate_expr, self._WINDOW_BUCKETS.of(["window_start"])
        )

    def result(self) -> DataFrame:
        """Return ``matching``, ``mismatching``, ``unknown_keys`` and ``mismatch_rate`` for each ``window_start``."""
        return self._windows.read()
