"""Per-dataset comparison results and the summary table built from them."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import astuple, dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from twinsift.sources.frames import metadata_frame

SUMMARY_SCHEMA = """
    dataset string, status string, left_count bigint, right_count bigint, diff_count bigint,
    left_columns array<string>, right_columns array<string>, message string, sample_path string, attempt int,
    ignored_columns array<string>, is_valid boolean
"""


class Status(StrEnum):
    """The outcome of comparing the left and right sides of a dataset."""

    MATCH = "MATCH"
    DIFFERENT = "DIFFERENT"
    SCHEMA_MISMATCH = "SCHEMA_MISMATCH"
    LEFT_MISSING = "LEFT_MISSING"
    RIGHT_MISSING = "RIGHT_MISSING"
    BOTH_MISSING = "BOTH_MISSING"
    FAILED = "FAILED"


@dataclass(frozen=True)
class Verdict:
    """The comparison result for one dataset.

    Attributes:
        left_count, right_count: Row counts, including duplicates; ``None`` for a missing side or after a failure.
        diff_count: Row count of the full diff, if the sides could be compared.
        left_columns, right_columns: All column names, including ignored ones; set on a schema mismatch.
        message: The reason for a schema mismatch or a failure.
        sample_path: The directory containing a sample of the diff, if one was written.
        attempt: The attempt of a resumable run that completed the dataset, starting at 1.
        ignored_columns: Columns excluded by the rules on either side, sorted ascending; empty after a failure.
    """

    dataset: str
    status: Status
    left_count: int | None = None
    right_count: int | None = None
    diff_count: int | None = None
    left_columns: list[str] | None = None
    right_columns: list[str] | None = None
    message: str | None = None
    sample_path: str | None = None
    attempt: int = 1
    ignored_columns: list[str] = field(default_factory=list)

    @classmethod
    def failure(cls, dataset: str, error: Exception) -> Verdict:
        """Create a ``FAILED`` verdict from a read, comparison or write error, omitting the stack trace."""
        reason = str(error).split("\n\tat ")[0].strip()
        return cls(dataset, Status.FAILED, message=f"{type(error).__name__}: {reason}")

    @classmethod
    def from_json(cls, text: str) -> Verdict:
        """Deserialize a verdict from the output of ``to_json``."""
        fields = json.loads(text)
        return cls(**fields | {"status": Status(fields["status"])})

    def to_json(self) -> str:
        """Serialize the verdict as a single line of JSON."""
        return json.dumps(vars(self))

    @property
    def is_valid(self) -> bool:
        """Whether the sides match, ignoring duplicate rows, or are both missing."""
        return self.status in (Status.MATCH, Status.BOTH_MISSING)


def build_summary(spark: SparkSession, verdicts: Iterable[Verdict]) -> DataFrame:
    """Build a summary DataFrame with one row per verdict, containing its fields and ``is_valid``."""
    return metadata_frame(
        spark,
        [(*astuple(verdict), verdict.is_valid) for verdict in verdicts],
        SUMMARY_SCHEMA,
    )


def get_invalid_datasets(summary: DataFrame) -> DataFrame:
    """Return the summary rows where ``is_valid`` is false, sorted by dataset name."""
    return summary.where("NOT is_valid").orderBy("dataset")


def get_failed_datasets(summary: DataFrame) -> DataFrame:
    """Return the summary rows whose comparison failed with an error, sorted by dataset name."""
    return summary.where(f"status = '{Status.FAILED}'").orderBy("dataset")
