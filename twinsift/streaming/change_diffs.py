"""Diffs between consecutive row versions, computed from a change log of full row images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinsift.functions.digests import DIGEST_COLUMNS, digest_select_exprs
from twinsift.functions.names import quote_identifiers, struct_of, working_name
from twinsift.functions.pairs import LEFT_ROW, RIGHT_ROW
from twinsift.functions.types import with_comparable_types
from twinsift.operators.change_log import ChangeLog
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.row_diff import label_columns
from twinsift.operators.rules import Labels
from twinsift.sources.frames import empty_frame
from twinsift.streaming.buckets import BucketingStrategy, HashBucketing
from twinsift.streaming.job import Batch, StreamingJob

_NUMBER, _ROW, _SINCE, _BLOCK, _ENTRY, _IS_CONTEXT = map(
    working_name, ("number", "row", "since", "block", "entry", "is_context")
)


class ChangeDiffTracker(StreamingJob):
    """Stores each change's diff against its key's previous version in ``diffs``, skipping no-ops. Takes one stream.

    A late change also affects the next version's diff. For each key in a batch, all diffs from its earliest
    new change onward are therefore recomputed and overwritten.

    ``block_size`` limits how many changes of a single key a task has to sort, even for hot keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: ChangeLog,
        buckets: BucketingStrategy = HashBucketing(),
        block_size: int = 1 << 18,
    ) -> None:
        super().__init__(spark, folder, buckets)
        self._log, self._block_size = log, block_size
        self._keys = quote_identifiers(log.keys)
        self._sequence, self._previous = quote_identifiers(
            [log.sequence, f"previous_{log.sequence}"]
        )
        self._versions, self._diffs = self._table("versions"), self._table("diffs")

    def _prepare(self, changes: DataFrame) -> DataFrame:
        valid_df = with_comparable_types(self._log.valid(changes))
        versions_df = valid_df.selectExpr(
            *self._keys,
            *digest_select_exprs(valid_df.schema, self._log.keys),
            f"{self._sequence} AS {_NUMBER}",
            f"if({self._log.is_upsert}, {struct_of(self._log.values)}, NULL) AS {_ROW}",
            self.buckets.of(self._log.keys),
        )
        empty_df = empty_frame(self.spark, versions_df.schema)
        self._versions.create(empty_df)
        self._diffs.create(self._diffs_of(empty_df.withColumn(_SINCE, F.col(_NUMBER))))
        return versions_df

    def _apply(self, batch: Batch) -> None:
        self._versions.append(batch.rows.distinct(), batch)
        min_sequence_df = batch.broadcast_if_small(
            batch.rows.groupBy(*DIGEST_COLUMNS).agg(F.min(_NUMBER).alias(_SINCE))
        )
        affected_versions_df = batch.cached(
            null_safe_lookup(
                self._versions.read(batch), min_sequence_df, DIGEST_COLUMNS, "inner"
            )
        )
        diffs_df = self._diffs.read(batch)
        with_cutoff_df = null_safe_lookup(
            diffs_df.selectExpr(
                "*", *digest_select_exprs(diffs_df.schema, self._log.keys)
            ),
            min_sequence_df,
            DIGEST_COLUMNS,
        )
        unaffected_diffs_df = with_cutoff_df.where(
            f"{_SINCE} IS NULL OR {self._sequence} < {_SINCE}"
        ).drop(*DIGEST_COLUMNS, _SINCE)
        self._diffs.rewrite(
            unaffected_diffs_df.unionByName(self._diffs_of(affected_versions_df)), batch
        )

    def _diffs_of(self, versions_df: DataFrame) -> DataFrame:
        """Compute the diff for each version from ``_SINCE`` onward, excluding no-op changes."""
        labels = Labels()
        pairs_df = self._with_predecessors(versions_df).selectExpr(
            f"{_ENTRY}.{_NUMBER} AS {self._sequence}",
            *self._keys,
            f"previous.{_NUMBER} AS {self._previous}",
            f"previous.{_ROW} AS {LEFT_ROW}",
            f"{_ENTRY}.{_ROW} AS {RIGHT_ROW}",
        )
        changed_df = pairs_df.where(
            f"{self._previous} IS NULL OR NOT {LEFT_ROW} <=> {RIGHT_ROW}"
        )
        labelled_df = changed_df.selectExpr(
            "*",
            *label_columns(self._log.values, labels),
            self.buckets.of(self._log.keys),
        )
        marker_expr = (
            f"if({RIGHT_ROW} IS NULL, '{labels.deleted}', {labels.diff_column})"
        )
        return labelled_df.withColumn(labels.diff_column, F.expr(marker_expr)).drop(
            LEFT_ROW, RIGHT_ROW
        )

    def _with_predecessors(self, versions_df: DataFrame) -> DataFrame:
        """Pair each version with the previous one, sorting each key's versions within blocks of sequence numbers.

        Each block's last version is carried over to the next block as context. All versions before ``_SINCE``
        form a single block with a null ID, of which only the last version is used.
        """
        entries_df = versions_df.selectExpr(
            *self._keys,
            f"if({_NUMBER} < {_SINCE}, NULL, {_NUMBER} div {self._block_size}) AS {_BLOCK}",
            f"struct({_NUMBER}, {_ROW}) AS {_ENTRY}",
        )
        carryover_df = (
            entries_df.groupBy(*self._keys, _BLOCK)
            .agg(F.max(_ENTRY).alias(_ENTRY), F.lit(True).alias(_IS_CONTEXT))
            .withColumn(
                _BLOCK,
                F.lead(_BLOCK).over(Window.partitionBy(self._keys).orderBy(_BLOCK)),
            )
        )
        block_window = Window.partitionBy(*self._keys, _BLOCK).orderBy(
            f"{_ENTRY}.{_NUMBER}"
        )
        is_duplicate = f"previous.{_NUMBER} <=> {_ENTRY}.{_NUMBER}"
        return (
            entries_df.withColumn(_IS_CONTEXT, F.lit(False))
            .unionByName(carryover_df)
            .where(f"{_BLOCK} IS NOT NULL")
            .withColumn("previous", F.lag(_ENTRY).over(block_window))
            .where(f"NOT ({_IS_CONTEXT} OR {is_duplicate})")
        )

    def result(self) -> DataFrame:
        """Return one row per change, excluding no-ops.

        Each row has the sequence number, keys, previous sequence number, diff marker and ``changed_columns``.
        """
        return self._diffs.read()
