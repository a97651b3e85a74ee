"""Key quality checks: duplicates, candidate keys, format changes, gaps, differing ranges and orphaned foreign keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import (
    NAME_SEPARATOR,
    all_not_null,
    quote_identifiers,
    array_of,
    exprs,
    literal,
    struct_of,
    quote_identifier,
    working_name,
)
from twinsift.functions.scalars import varies
from twinsift.functions.text import fold_case_and_whitespace
from twinsift.functions.types import is_text
from twinsift.operators.cancellation import (
    LEFT_ROW_COUNT,
    ON_LEFT,
    ON_ONE_SIDE,
    ON_RIGHT,
    RIGHT_ROW_COUNT,
    count_row_occurrences,
)
from twinsift.operators.comparison import IS_LEFT, SIDE_NAME, Comparison
from twinsift.operators.narrowing import filter_to_invalid_keys
from twinsift.operators.ordered import with_running_totals
from twinsift.operators.rules import Labels
from twinsift.sources.frames import empty_frame, union_all
from twinsift.sources.scratch import checkpointed, written

_COPIES, _LEFT_ROWS, _RIGHT_ROWS = map(
    working_name, ("copies", "left_rows", "right_rows")
)
_KEY_SCORE_SCHEMA = (
    "key_columns string, left_keys bigint, right_keys bigint, shared_keys bigint, "
    "left_uniqueness double, right_uniqueness double"
)
_UNSUPPORTED_TYPE_ERRORS = (
    "UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE",
    "EMPTY_SCHEMA_NOT_SUPPORTED_FOR_DATASOURCE",
)


def find_duplicate_or_null_keys(comparison: Comparison) -> DataFrame:
    """Find the keys on each ``side`` that are duplicated or contain a null.

    Each key is returned with its row count, distinct row count and ``conflicting_columns``.
    """
    conflict_exprs = [
        f"if({varies(quote_identifier(name))}, {literal(name)}, NULL)"
        for name in comparison.values
    ]
    return (
        filter_to_invalid_keys(comparison)
        .rows.groupBy(IS_LEFT, *quote_identifiers(comparison.columns))
        .agg(F.count("*").alias(_COPIES))
        .groupBy(F.expr(f"{SIDE_NAME} AS side"), *quote_identifiers(comparison.keys))
        .agg(
            *exprs(
                f"sum({_COPIES}) AS row_count",
                "count(*) AS version_count",
                f"concat_ws({', '.join([literal(NAME_SEPARATOR), *conflict_exprs])}) AS conflicting_columns",
            )
        )
        .where(f"row_count > 1 OR NOT {all_not_null(comparison.keys)}")
    )


def score_candidate_keys(
    comparison: Comparison, columns: Sequence[str], max_width: int = 2
) -> DataFrame:
    """Count the left, right and shared distinct values of each combination of up to ``max_width`` columns.

    Uniqueness is the ratio of distinct values to distinct rows. The distinct rows are computed once, eagerly, and
    stored in a columnar format. Each candidate is then aggregated separately, so a task holds at most one key per
    input row regardless of the number of candidates.
    """
    candidates = [
        candidate
        for width in range(1, max_width + 1)
        for candidate in combinations(columns, width)
    ]
    if not candidates:
        return empty_frame(comparison.rows.sparkSession, _KEY_SCORE_SCHEMA)
    distinct_df = count_row_occurrences(comparison.digested(keep=columns))
    materialized_df = _materialize_columnar(
        distinct_df.select(
            *quote_identifiers(dict.fromkeys(columns)), LEFT_ROW_COUNT, RIGHT_ROW_COUNT
        )
    )
    return union_all(
        _score_candidate_key(materialized_df, candidate) for candidate in candidates
    )


def _materialize_columnar(df: DataFrame) -> DataFrame:
    """Materialize as Parquet to allow column pruning, falling back to a checkpoint for unsupported types."""
    try:
        return written(df)
    except AnalysisException as error:
        if error.getCondition() not in _UNSUPPORTED_TYPE_ERRORS:
            raise
        return checkpointed(df)


def _score_candidate_key(
    distinct_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return a single row of metrics for a candidate key, even if both sides are empty."""
    return (
        distinct_df.groupBy(quote_identifiers(key_columns))
        .agg(
            *exprs(
                f"count_if({ON_LEFT}) AS {_LEFT_ROWS}",
                f"count_if({ON_RIGHT}) AS {_RIGHT_ROWS}",
            )
        )
        .selectExpr(
            f"{literal(NAME_SEPARATOR.join(key_columns))} AS key_columns",
            f"count_if({_LEFT_ROWS} > 0) AS left_keys",
            f"count_if({_RIGHT_ROWS} > 0) AS right_keys",
            f"count_if({_LEFT_ROWS} > 0 AND {_RIGHT_ROWS} > 0) AS shared_keys",
            f"try_divide(count_if({_LEFT_ROWS} > 0), sum({_LEFT_ROWS})) AS left_uniqueness",
            f"try_divide(count_if({_RIGHT_ROWS} > 0), sum({_RIGHT_ROWS})) AS right_uniqueness",
        )
    )


def find_key_format_changes(comparison: Comparison) -> DataFrame:
    """Find deleted and inserted keys that differ only in case, whitespace, or empty string versus null.

    The result has one row per normalized key, with each side's smallest variant in ``left_X`` and ``right_X`` for
    every key column X, and the variant counts in ``left_spellings`` and ``right_spellings``. Variants present on
    both sides are ignored.
    """
    normalized_key = [
        (
            fold_case_and_whitespace(F.col(quote_identifier(name)))
            if is_text(comparison.type_of(name))
            else F.col(quote_identifier(name))
        )
        for name in comparison.keys
    ]
    raw_key = struct_of(comparison.keys)
    side_filters = {"left": ON_LEFT, "right": ON_RIGHT}
    return (
        count_row_occurrences(comparison.only())
        .where(ON_ONE_SIDE)
        .groupBy(F.struct(*normalized_key))
        .agg(
            *(
                F.expr(f"min(if({side_filter}, {raw_key}, NULL)) AS {side}_key")
                for side, side_filter in side_filters.items()
            ),
            *(
                F.expr(f"count_if({side_filter}) AS {side}_spellings")
                for side, side_filter in side_filters.items()
            ),
        )
        .where("left_spellings > 0 AND right_spellings > 0")
        .select(
            *(
                F.col(f"{side}_key")[name].alias(f"{side}_{name}")
                for name in comparison.keys
                for side in side_filters
            ),
            "left_spellings",
            "right_spellings",
        )
    )


def find_unmatched_key_runs(comparison: Comparison) -> DataFrame:
    """Find maximal runs of consecutive left-only (D) or right-only (I) values of a single-column key.

    Keys are consecutive if no key in the data lies between them. All keys in a run are preceded by the same number
    of keys from the other side, so runs of any length are found by aggregation (gaps and islands).
    """
    [key] = comparison.keys
    key_counts_df = count_row_occurrences(comparison.without_null_keys().only())
    running_total_exprs = {
        "left_passed": f"int({ON_LEFT})",
        "right_passed": f"int({ON_RIGHT})",
    }
    diff_type = Labels().marker(ON_LEFT, ON_RIGHT)
    return (
        with_running_totals(key_counts_df, [], [key], running_total_exprs)
        .where(ON_ONE_SIDE)
        .groupBy(
            *exprs(
                f"{diff_type} AS diff_type",
                f"if({ON_LEFT}, right_passed, left_passed) AS run",
            )
        )
        .agg(
            *exprs(
                f"min({quote_identifier(key)}) AS first_id",
                f"max({quote_identifier(key)}) AS last_id",
                "count(*) AS key_count",
            )
        )
        .drop("run")
    )


def find_differing_key_ranges(
    comparison: Comparison, widths: Sequence[int]
) -> DataFrame:
    """Find, for each width, the aligned ranges of a single integer key where the sides differ, with row counts.

    Wider ranges are rolled up from the narrowest, whose width must divide all others, so the tables are read
    once for all levels.
    """
    [key], min_width = quote_identifiers(comparison.keys), min(widths)
    if min_width < 1 or any(width % min_width for width in widths):
        raise ValueError("Every width must be a multiple of the narrowest")
    return (
        count_row_occurrences(comparison.without_null_keys().digested())
        .groupBy(F.expr(f"{key} - pmod({key}, {min_width}L) AS start"))
        .agg(
            *exprs(
                f"count_if({ON_LEFT}) AS left_rows",
                f"count_if({ON_RIGHT}) AS right_rows",
                f"bool_or({ON_ONE_SIDE}) AS differs",
            )
        )
        .withColumn(
            "width", F.expr(f"explode({array_of(f'{width}L' for width in widths)})")
        )
        .groupBy("width", F.expr("start - pmod(start, width) AS range_start"))
        .agg(
            *exprs(
                "sum(left_rows) AS left_rows",
                "sum(right_rows) AS right_rows",
                "bool_or(differs) AS differs",
            )
        )
        .where("differs")
        .drop("differs")
    )


def diff_orphaned_foreign_keys(
    children: Comparison, foreign_key: str, parents: Comparison
) -> DataFrame:
    """Find foreign key values that are orphaned on exactly one side, with each side's state and child row count.

    The state is UNUSED if no child references the value, OK if it is a key in ``parents``, and ORPHAN otherwise.
    """
    [parent_key], foreign_key_col = quote_identifiers(parents.keys), quote_identifier(
        foreign_key
    )
    key_values_df = children.rows.selectExpr(
        foreign_key_col, IS_LEFT, "true AS is_child"
    ).union(parents.rows.selectExpr(parent_key, IS_LEFT, "false"))
    state_exprs, count_exprs = [], []
    for side, side_filter in (("left", IS_LEFT), ("right", f"NOT {IS_LEFT}")):
        child_count = f"count_if({side_filter} AND is_child)"
        has_parent = f"bool_or({side_filter} AND NOT is_child)"
        state_exprs.append(
            f"if({child_count} = 0, 'UNUSED', if({has_parent}, 'OK', 'ORPHAN')) AS {side}_state"
        )
        count_exprs.append(f"{child_count} AS {side}_children")
    return (
        key_values_df.where(f"{foreign_key_col} IS NOT NULL")
        .groupBy(foreign_key_col)
        .agg(*exprs(*state_exprs, *count_exprs))
        .where("(left_state = 'ORPHAN') != (right_state = 'ORPHAN')")
    )
