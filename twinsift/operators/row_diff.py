"""Row-level diff of two tables: inserted, deleted and changed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from twinsift.functions.names import quote_identifiers, quote_identifier
from twinsift.functions.pairs import (
    HAS_BOTH_ROWS,
    LEFT_ROW,
    RIGHT_ROW,
    changed_columns_sql,
    changed_positions,
    differs,
    left_value,
    right_value,
)
from twinsift.operators.comparison import Comparison
from twinsift.operators.pairing import differing_pairs
from twinsift.operators.rules import Labels, Rules


def diff(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = (),
    *,
    exclude: Sequence[str] = (),
    exclude_patterns: Sequence[str] = (),
    labels: Labels = Labels(),
) -> DataFrame:
    """Validate the schemas of two tables and return their row-level diff. See ``Rules`` for the arguments.

    Rows are deduplicated, and rows present on both sides are dropped. The remaining left and right rows are
    cross-joined within each key and reported as changes (``C``); unmatched rows are reported as deleted (``D``, left)
    or inserted (``I``, right). Equality is null-safe, including for keys; NaN equals NaN and -0.0 equals 0.0.

    Returns:
        ``diff_type``, ``changed_columns``, the keys, and ``left_X`` and ``right_X`` for each other column X.
        For a change, ``changed_columns`` has one ``::``-separated entry per X, containing its name if it differs.

    Raises:
        SchemaMismatch: The non-excluded column names differ between the sides or are incompatible with the keys.
        IncomparableTypes: A column's left and right types have no common type.
    """
    return diff_rows(
        Comparison.of(left, right, Rules(keys, exclude, exclude_patterns, labels)),
        labels,
    )


def diff_rows(comparison: Comparison, labels: Labels = Labels()) -> DataFrame:
    """Return the diff of a prepared comparison, in the format described in ``diff``."""
    return pairs_to_diff_rows(
        differing_pairs(comparison), comparison.keys, comparison.values, labels
    )


def diff_without_values(comparison: Comparison, labels: Labels = Labels()) -> DataFrame:
    """Return a compact diff for wide tables: only the two label columns, the keys and ``changed_count``."""
    return differing_pairs(comparison).selectExpr(
        *label_columns(comparison.values, labels),
        *quote_identifiers(comparison.keys),
        f"if({HAS_BOTH_ROWS}, size({changed_positions(comparison.values)}), 0) AS changed_count",
    )


def pairs_to_diff_rows(
    pairs: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    labels: Labels = Labels(),
    is_changed: Callable[[str], str] = differs,
) -> DataFrame:
    """Convert row pairs to diff rows. ``is_changed`` builds the SQL predicate for listing a column as changed."""
    value_exprs = []
    for name in values:
        left_name, right_name = quote_identifiers(labels.side_columns(name))
        value_exprs += [
            f"{left_value(name)} AS {left_name}",
            f"{right_value(name)} AS {right_name}",
        ]
    return pairs.selectExpr(
        *label_columns(values, labels, is_changed),
        *quote_identifiers(keys),
        *value_exprs,
    )


def label_columns(
    values: Sequence[str],
    labels: Labels = Labels(),
    is_changed: Callable[[str], str] = differs,
) -> list[str]:
    """Build the SQL select expressions for a pair's diff type and its list of changed columns.

    The list uses a one-row generator instead of an alias. Spark's constraint propagation doubles the constraints
    derived from an alias for every value selected alongside it, so planning a filter on a wide diff would never finish.
    """
    diff_type_sql = labels.marker(f"{LEFT_ROW} IS NOT NULL", f"{RIGHT_ROW} IS NOT NULL")
    changed_list_sql = (
        f"if({HAS_BOTH_ROWS}, {changed_columns_sql(values, is_changed)}, '')"
    )
    return [
        f"{diff_type_sql} AS {quote_identifier(labels.diff_column)}",
        f"stack(1, {changed_list_sql}) AS {quote_identifier(labels.changed_column)}",
    ]
