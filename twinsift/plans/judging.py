"""Compare the left and right sides of a dataset and produce a verdict."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.operators.cancellation import LEFT_ROW_COUNT, RIGHT_ROW_COUNT
from twinsift.operators.checksums import unequal_groups
from twinsift.operators.comparison import Comparison
from twinsift.operators.first_differences import first_differences
from twinsift.operators.key_counts import DIFF_ROWS, KEY_DIFFERS, differing_keys
from twinsift.operators.row_diff import diff_rows
from twinsift.operators.rules import Rules
from twinsift.operators.validation import SchemaProblem, schema_problem
from twinsift.sources.datasets import DATASET_NO, Dataset, read_batch
from twinsift.sources.frames import union_all
from twinsift.sources.scratch import checkpointed
from twinsift.verdicts import Status, Verdict

_log = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    """Row counts for each side of a dataset, including duplicates; ``None`` for a missing side."""

    left: int | None
    right: int | None


class _BatchStats(NamedTuple):
    """Row counts and diff counts by dataset index, plus the checkpointed differing keys of a batch."""

    sizes: list[RowCounts]
    diff_counts: dict[int, int]
    differing: DataFrame


class DatasetBatch:
    """Compare a single dataset or a batch from ``batch_by_schema``, using the dataset index as an extra key.

    Batching lets a thousand daily folders run as a few large jobs instead of thousands of small ones. The full diff
    is never materialized: checksums detect identical sides, other verdicts come from per-key counts, and samples
    use only the rows of the first few keys.
    """

    def __init__(self, datasets: Sequence[Dataset], rules: Rules = Rules()) -> None:
        self.datasets = datasets
        self.rules = rules
        self._left = read_batch(datasets, "left")
        self._right = read_batch(datasets, "right")

    @property
    def missing(self) -> Status | None:
        """The status indicating which sides are missing, or ``None`` if both exist."""
        if self._left is None:
            return Status.BOTH_MISSING if self._right is None else Status.LEFT_MISSING
        return Status.RIGHT_MISSING if self._right is None else None

    @cached_property
    def _ignored(self) -> list[str]:
        sides = (
            side
            for side in (self.datasets[0].left, self.datasets[0].right)
            if side is not None
        )
        return sorted(
            {
                name
                for side in sides
                for name in side.columns
                if self.rules.ignores(name)
            }
        )

    @cached_property
    def _problem(self) -> SchemaProblem | None:
        return schema_problem(
            self.datasets[0].left.columns, self.datasets[0].right.columns, self.rules
        )

    @cached_property
    def _comparison(self) -> Comparison:
        keys, values = self.rules.keys_and_values(self.datasets[0].left.columns)
        return Comparison.of_columns(
            self._left, self._right, [DATASET_NO, *keys], values
        )

    @cached_property
    def sizes(self) -> list[RowCounts]:
        """Row counts for each dataset, in order, computed in a single job that reads no data columns."""
        sides = list(enumerate([self._left, self._right]))
        side_dfs = [
            df.selectExpr(DATASET_NO, f"{side} AS side")
            for side, df in sides
            if df is not None
        ]
        count_records = (
            union_all(side_dfs).groupBy(DATASET_NO, "side").count().collect()
            if side_dfs
            else []
        )
        counts = {(index, side): count for index, side, count in count_records}
        return [
            RowCounts(
                *(
                    None if df is None else counts.get((index, side), 0)
                    for side, df in sides
                )
            )
            for index in range(len(self.datasets))
        ]

    @cached_property
    def _tally(self) -> _BatchStats:
        """Compute batch stats, trying row counts and checksums first unless a partition exists on only one side.

        Partitions on an ignored column, such as the load date, do not indicate a difference in the compared data.
        """
        ignored_prefixes = [f"/{name}=" for name in self._ignored]
        for folder in self.datasets[0].lone_folders:
            if not any(prefix in folder for prefix in ignored_prefixes):
                return self._tally_in_one_scan()
        return self._tally_after_checksums()

    def _tally_in_one_scan(self) -> _BatchStats:
        """Count and compare rows in a single scan. A dataset with subfolders always gets its own batch."""
        [dataset] = self.datasets
        comparison = Comparison.of(dataset.left, dataset.right, self.rules)
        counts_df = checkpointed(differing_keys(comparison, count_rows=True))
        sum_exprs = (
            f"coalesce(sum({column}), 0)"
            for column in (LEFT_ROW_COUNT, RIGHT_ROW_COUNT, DIFF_ROWS)
        )
        left_count, right_count, diff_count = counts_df.selectExpr(*sum_exprs).first()
        diff_keys_df = counts_df.where(KEY_DIFFERS).withColumn(DATASET_NO, F.lit(0))
        return _BatchStats(
            [RowCounts(left_count, right_count)], {0: diff_count}, diff_keys_df
        )

    def _tally_after_checksums(self) -> _BatchStats:
        """Compute batch stats, skipping the per-key comparison for datasets whose checksums match.

        Checksums require an extra scan, so they are only computed when both sides have the same row count.
        """
        comparison = self._comparison
        if same_size := {
            index
            for index, row_counts in enumerate(self.sizes)
            if row_counts.left == row_counts.right
        }:
            mismatches = unequal_groups(
                comparison.where(_dataset_filter(same_size)), [DATASET_NO]
            ).collect()
            comparison = comparison.where(
                ~_dataset_filter(same_size - {index for [index] in mismatches})
            )
        diff_keys_df = checkpointed(differing_keys(comparison))
        diff_counts = dict(
            diff_keys_df.groupBy(DATASET_NO).agg(F.expr(f"sum({DIFF_ROWS})")).collect()
        )
        return _BatchStats(self.sizes, diff_counts, diff_keys_df)

    def verdicts(self) -> list[Verdict]:
        """Return one verdict per dataset, in order. Raises if any dataset cannot be read or compared."""
        return [
            replace(self._verdict(index), ignored_columns=self._ignored)
            for index in range(len(self.datasets))
        ]

    def _verdict(self, index: int) -> Verdict:
        dataset = self.datasets[index]
        if self.missing:
            return Verdict(dataset.name, self.missing, *self.sizes[index])
        if self._problem:
            columns = {
                "left_columns": dataset.left.columns,
                "right_columns": dataset.right.columns,
            }
            message = self._problem.message
            return Verdict(
                dataset.name,
                Status.SCHEMA_MISMATCH,
                *self.sizes[index],
                **columns,
                message=message,
            )
        row_counts = self._tally.sizes[index]
        diff_count = self._tally.diff_counts.get(index, 0)
        return Verdict(
            dataset.name,
            Status.DIFFERENT if diff_count else Status.MATCH,
            *row_counts,
            diff_count,
        )

    def samples(self, count: int) -> DataFrame:
        """Return the first ``count`` diff rows of each dataset, with the dataset index in ``DATASET_NO``."""
        filtered = self._comparison.where(_dataset_filter(self._tally.diff_counts))
        return first_differences(
            filtered,
            count,
            self.rules.labels,
            per=[DATASET_NO],
            differing=self._tally.differing,
        )


def _dataset_filter(indices: Iterable[int]) -> Column:
    """Build a predicate that selects datasets in a batch by index. Spark prunes the other datasets' files."""
    return F.col(DATASET_NO).isin(sorted(indices))


@dataclass(frozen=True)
class ComparisonResult:
    """A verdict and its underlying diff."""

    verdict: Verdict
    dataset: Dataset
    rules: Rules

    @cached_property
    def diff(self) -> DataFrame | None:
        """All diff rows if the status is ``DIFFERENT``, otherwise ``None``."""
        if self.verdict.status != Status.DIFFERENT:
            return None
        return diff_rows(
            Comparison.of(self.dataset.left, self.dataset.right, self.rules),
            self.rules.labels,
        )


def judge_dataset(dataset: Dataset, rules: Rules = Rules()) -> ComparisonResult:
    """Validate and compare one dataset, either side of which may be missing. Errors produce a failure verdict."""
    try:
        [verdict] = DatasetBatch([dataset], rules).verdicts()
    except Exception as error:
        verdict = failure_verdict(dataset.name, error)
    return ComparisonResult(verdict, dataset, rules)


def failure_verdict(dataset: str, error: Exception) -> Verdict:
    """Log an error and return a failure verdict for the dataset."""
    verdict = Verdict.failure(dataset, error)
    _log.warning("Dataset %s failed: %s", dataset, verdict.message)
    _log.debug("Cause of the failure of %s", dataset, exc_info=error)
    return verdict
