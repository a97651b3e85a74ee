"""Apply or revert a diff to reconstruct one side from the other, so only one side needs to be stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifiers, quote_identifier
from twinsift.functions.types import with_comparable_types
from twinsift.operators.cancellation import left_only_rows
from twinsift.operators.comparison import Comparison
from twinsift.operators.rules import Rules


def apply_diff(left: DataFrame, diff_df: DataFrame, rules: Rules) -> DataFrame:
    """Reconstruct the right side's distinct rows, with the columns and types compared under ``rules``."""
    old_df, new_df = _split_diff_sides(diff_df, left.columns, rules)
    return _replace_rows(left, old_df, new_df)


def revert_diff(right: DataFrame, diff_df: DataFrame, rules: Rules) -> DataFrame:
    """Reconstruct the left side's distinct rows, with the columns and types compared under ``rules``."""
    old_df, new_df = _split_diff_sides(diff_df, right.columns, rules)
    return _replace_rows(right, new_df, old_df)


def _split_diff_sides(
    diff_df: DataFrame, columns: list[str], rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Split a diff into its left and right rows. A row appears once for each pair it belongs to."""
    labels = rules.labels
    keys, values = rules.keys_and_values(columns)

    def extract_side(side_index: int, excluded_marker: str) -> DataFrame:
        side_columns = [labels.side_columns(name)[side_index] for name in values]
        side_df = diff_df.where(
            F.col(quote_identifier(labels.diff_column)) != excluded_marker
        )
        return side_df.select(quote_identifiers(keys + side_columns)).toDF(
            *keys, *values
        )

    return extract_side(0, excluded_marker=labels.inserted), extract_side(
        1, excluded_marker=labels.deleted
    )


def _replace_rows(
    df: DataFrame, deletes_df: DataFrame, inserts_df: DataFrame
) -> DataFrame:
    combined = Comparison.of_columns(
        with_comparable_types(df), inserts_df, inserts_df.columns, ()
    )
    return left_only_rows(
        Comparison.of_columns(combined.rows, deletes_df, deletes_df.columns, ())
    )
