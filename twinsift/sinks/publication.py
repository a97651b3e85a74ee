"""Publish the full diff as a table for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from twinsift.operators.comparison import Comparison
from twinsift.operators.row_diff import diff_rows
from twinsift.operators.rules import Rules
from twinsift.sources.stored_table import StoredTable


def publish_diff(
    left_df: DataFrame, right_df: DataFrame, rules: Rules, table: StoredTable
) -> None:
    """Validate and compare the inputs, then overwrite the table with the diff, partitioned by diff type.

    Any Parquet reader can read the table's path. The previous diff stays in place until the new one is fully
    written, so it survives a failed write. A successful write replaces it entirely.
    """
    diff_df = diff_rows(Comparison.of(left_df, right_df, rules), rules.labels)
    table.replace(diff_df, partition_by=rules.labels.diff_column)
