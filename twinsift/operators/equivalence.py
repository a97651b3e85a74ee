"""Diff tables by normalized text or JSON value instead of exact equality.

Keys that match exactly also match after normalization, so they are filtered out first and never normalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.json_values import canonical_json
from twinsift.functions.names import (
    quote_identifiers,
    exprs,
    quote_identifier,
    working_name,
)
from twinsift.functions.text import normalize_text
from twinsift.functions.types import is_text
from twinsift.operators.cancellation import (
    ON_LEFT,
    ON_ONE_SIDE,
    SUM_ROW_COUNTS,
    count_row_occurrences,
)
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.crowding import repartition_if_unskewed
from twinsift.operators.narrowing import narrow_to_differing_keys
from twinsift.operators.pairing import pair_rows
from twinsift.operators.row_diff import pairs_to_diff_rows, diff_rows
from twinsift.operators.rules import Labels

_CANONICAL = working_name("canonical")


def diff_by_normalized_text(
    comparison: Comparison, labels: Labels = Labels()
) -> DataFrame:
    """The diff when case, spacing, Unicode form and empty against null are irrelevant in all text outside the key.

    The diff shows the normalized texts.
    """
    normalized_columns = {
        name: normalize_text(F.col(quote_identifier(name)))
        for name in comparison.values
        if is_text(comparison.type_of(name))
    }
    return diff_rows(
        narrow_to_differing_keys(comparison).with_values(normalized_columns), labels
    )


def diff_by_json_value(
    comparison: Comparison, column: str, labels: Labels = Labels()
) -> DataFrame:
    """Return the diff with a text column compared as JSON, ignoring differences in serialization.

    The output contains the original text. If a value has several serializations, the one that sorts first is used.
    """
    candidates = repartition_if_unskewed(narrow_to_differing_keys(comparison))
    json_column = quote_identifier(column)
    other_columns = quote_identifiers(
        name for name in comparison.columns if name != column
    )
    unmatched_df = (
        count_row_occurrences(candidates)
        .withColumn(_CANONICAL, canonical_json(F.col(json_column)))
        .groupBy(*other_columns, _CANONICAL)
        .agg(*exprs(f"min({json_column}) AS {json_column}", *SUM_ROW_COUNTS))
        .where(ON_ONE_SIDE)
        .selectExpr(*other_columns, json_column, f"{ON_LEFT} AS {IS_LEFT}")
    )
    return pairs_to_diff_rows(
        pair_rows(candidates.with_rows(unmatched_df)),
        comparison.keys,
        comparison.values,
        labels,
    )
