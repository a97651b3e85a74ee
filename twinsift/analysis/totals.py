"""Financial reconciliation: control totals and variance analysis between the two sides.

``amount_column`` names a decimal column. All sums are exact, include duplicate rows, and treat null as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifiers, exprs, quote_identifier
from twinsift.operators.cancellation import (
    COUNT_ROWS_PER_SIDE,
    LEFT_ROW_COUNT,
    ON_LEFT,
    ON_RIGHT,
    RIGHT_ROW_COUNT,
    count_row_occurrences,
)
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.ordered import top_n_per_group, with_running_totals


def _decimal_total_sql(
    comparison: Comparison, amount_column: str, alias: str, total_sql: str
) -> str:
    """Build SQL that casts a total to a maximum-precision decimal with the amount column's scale."""
    return f"CAST(coalesce({total_sql}, 0) AS decimal(38, {comparison.type_of(amount_column).scale})) AS {alias}"


def _aggregate_side_totals(
    comparison: Comparison, group_columns: Sequence[str], amount_column: str
) -> DataFrame:
    return comparison.rows.groupBy(quote_identifiers(group_columns)).agg(
        *exprs(
            *COUNT_ROWS_PER_SIDE,
            _decimal_total_sql(
                comparison,
                amount_column,
                "left_total",
                f"sum(if({IS_LEFT}, {quote_identifier(amount_column)}, NULL))",
            ),
            _decimal_total_sql(
                comparison,
                amount_column,
                "right_total",
                f"sum(if({IS_LEFT}, NULL, {quote_identifier(amount_column)}))",
            ),
        )
    )


def reconcile(
    comparison: Comparison,
    group_columns: Sequence[str],
    account_column: str,
    amount_column: str,
) -> DataFrame:
    """Compare row counts, distinct account counts and totals per group, which is ``balanced`` if all three match."""
    metrics = ("count", "accounts", "total")
    return (
        _aggregate_side_totals(
            comparison, [*group_columns, account_column], amount_column
        )
        .groupBy(quote_identifiers(group_columns))
        .agg(
            *exprs(
                f"sum({LEFT_ROW_COUNT}) AS left_count",
                f"sum({RIGHT_ROW_COUNT}) AS right_count",
                f"count_if({ON_LEFT} AND {quote_identifier(account_column)} IS NOT NULL) AS left_accounts",
                f"count_if({ON_RIGHT} AND {quote_identifier(account_column)} IS NOT NULL) AS right_accounts",
                "sum(left_total) AS left_total",
                "sum(right_total) AS right_total",
            )
        )
        .withColumn(
            "balanced",
            F.expr(
                " AND ".join(f"left_{metric} = right_{metric}" for metric in metrics)
            ),
        )
    )


def compute_variance_bridge(
    comparison: Comparison, group_columns: Sequence[str], amount_column: str
) -> DataFrame:
    """Break down each group's variance as ``left_total - removed + added + changed + repeats = right_total``.

    Over distinct rows, ``removed`` and ``added`` are the amounts of left-only and right-only keys, and ``changed``
    is the net change for keys on both sides. ``repeats`` is the net effect of duplicate rows.
    """
    quoted_amount = quote_identifier(amount_column)
    key_totals_df = (
        count_row_occurrences(comparison.digested(keep=[*group_columns, amount_column]))
        .groupBy(quote_identifiers([*group_columns, *comparison.keys]))
        .agg(
            *exprs(
                f"bool_or({ON_LEFT}) AS on_left",
                f"bool_or({ON_RIGHT}) AS on_right",
                f"sum({quoted_amount} * {LEFT_ROW_COUNT}) AS left_all",
                f"sum({quoted_amount} * {RIGHT_ROW_COUNT}) AS right_all",
                f"sum(if({ON_LEFT}, {quoted_amount}, 0)) AS left_once",
                f"sum(if({ON_RIGHT}, {quoted_amount}, 0)) AS right_once",
            )
        )
    )
    terms = {
        "left_total": "left_all",
        "removed": "if(on_right, 0, left_once)",
        "added": "if(on_left, 0, right_once)",
        "changed": "if(on_left AND on_right, right_once - left_once, 0)",
        "repeats": "(right_all - right_once) - (left_all - left_once)",
        "right_total": "right_all",
    }
    total_exprs = (
        _decimal_total_sql(comparison, amount_column, name, f"sum({term})")
        for name, term in terms.items()
    )
    return key_totals_df.groupBy(quote_identifiers(group_columns)).agg(
        *exprs(*total_exprs)
    )


def rank_account_discrepancies(
    comparison: Comparison,
    group_columns: Sequence[str],
    account_column: str,
    amount_column: str,
    count: int = 20,
) -> DataFrame:
    """Rank each group's top ``count`` accounts by absolute ``gap`` as ``gap_rank``; ties go to the smaller account."""
    discrepancies_df = (
        _aggregate_side_totals(
            comparison.where(f"{quote_identifier(account_column)} IS NOT NULL"),
            [*group_columns, account_column],
            amount_column,
        )
        .withColumn("gap", F.expr("right_total - left_total"))
        .where("gap != 0")
    )
    ranked_df = top_n_per_group(
        discrepancies_df,
        group_columns,
        [F.abs("gap").desc(), account_column],
        count,
        "gap_rank",
    )
    return ranked_df.select(
        *quote_identifiers(group_columns),
        "gap_rank",
        quote_identifier(account_column),
        "left_total",
        "right_total",
        "gap",
    )


def find_running_balance_breaks(
    comparison: Comparison,
    group_columns: Sequence[str],
    time_column: str,
    amount_column: str,
) -> DataFrame:
    """Find the times at which the ``gap`` between a group's running balances changes, numbered by ``break_no``."""
    non_null_comparison = comparison.where(
        f"{quote_identifier(time_column)} IS NOT NULL AND {quote_identifier(amount_column)} IS NOT NULL"
    )
    totals_df = _aggregate_side_totals(
        non_null_comparison, [*group_columns, time_column], amount_column
    ).drop(LEFT_ROW_COUNT, RIGHT_ROW_COUNT)
    is_break = "left_total != right_total"
    running_totals = {
        "break_no": f"int({is_break})",
        "left_running": "left_total",
        "right_running": "right_total",
    }
    return (
        with_running_totals(totals_df, group_columns, [time_column], running_totals)
        .where(is_break)
        .selectExpr(
            *quote_identifiers([*group_columns, time_column]),
            *running_totals,
            "right_running - left_running AS gap",
        )
    )
