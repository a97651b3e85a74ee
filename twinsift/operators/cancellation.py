"""Set operations between the two sides, each implemented as a single aggregation.

Rows are grouped by all columns, so hot keys are distributed across the cluster and partial aggregation combines
duplicate rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from twinsift.functions.names import quote_identifiers, exprs, working_name
from twinsift.operators.comparison import IS_LEFT, Comparison

LEFT_ROW_COUNT = working_name("left_copies")
RIGHT_ROW_COUNT = working_name("right_copies")
COUNT_ROWS_PER_SIDE = (
    f"count_if({IS_LEFT}) AS {LEFT_ROW_COUNT}",
    f"count_if(NOT {IS_LEFT}) AS {RIGHT_ROW_COUNT}",
)
SUM_ROW_COUNTS = (
    f"sum({LEFT_ROW_COUNT}) AS {LEFT_ROW_COUNT}",
    f"sum({RIGHT_ROW_COUNT}) AS {RIGHT_ROW_COUNT}",
)

ON_LEFT = f"({LEFT_ROW_COUNT} > 0)"
ON_RIGHT = f"({RIGHT_ROW_COUNT} > 0)"
ON_ONE_SIDE = f"({ON_LEFT} != {ON_RIGHT})"


def count_row_occurrences(comparison: Comparison) -> DataFrame:
    """Return each distinct row with its per-side counts, ``LEFT_ROW_COUNT`` and ``RIGHT_ROW_COUNT``."""
    return comparison.rows.groupBy(quote_identifiers(comparison.columns)).agg(
        *exprs(*COUNT_ROWS_PER_SIDE)
    )


def drop_matching_rows(comparison: Comparison) -> Comparison:
    """Keep the distinct rows present on only one side (the symmetric difference), ignoring duplicate counts."""
    unmatched_df = count_row_occurrences(comparison).where(ON_ONE_SIDE)
    columns = quote_identifiers(comparison.columns)
    return comparison.with_rows(
        unmatched_df.selectExpr(*columns, f"{ON_LEFT} AS {IS_LEFT}")
    )


def common_rows(comparison: Comparison) -> DataFrame:
    """Return the distinct rows present on both sides."""
    return (
        count_row_occurrences(comparison)
        .where(f"NOT {ON_ONE_SIDE}")
        .drop(LEFT_ROW_COUNT, RIGHT_ROW_COUNT)
    )


def left_only_rows(comparison: Comparison) -> DataFrame:
    """Return the distinct rows present only on the left side."""
    return (
        count_row_occurrences(comparison)
        .where(f"NOT {ON_RIGHT}")
        .drop(LEFT_ROW_COUNT, RIGHT_ROW_COUNT)
    )


def right_only_rows(comparison: Comparison) -> DataFrame:
    """Return the distinct rows present only on the right side."""
    return (
        count_row_occurrences(comparison)
        .where(f"NOT {ON_LEFT}")
        .drop(LEFT_ROW_COUNT, RIGHT_ROW_COUNT)
    )


def multiplicity_mismatches(comparison: Comparison) -> DataFrame:
    """Return the distinct rows whose ``left_copies`` and ``right_copies`` differ, such as rows loaded twice."""
    mismatched_df = count_row_occurrences(comparison).where(
        f"{LEFT_ROW_COUNT} != {RIGHT_ROW_COUNT}"
    )
    return mismatched_df.withColumnsRenamed(
        {LEFT_ROW_COUNT: "left_copies", RIGHT_ROW_COUNT: "right_copies"}
    )
