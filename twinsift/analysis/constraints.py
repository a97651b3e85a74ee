"""Detect data quality regressions and improvements using row-level constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifiers, array_of, literal, working_name
from twinsift.operators.comparison import IS_LEFT, Comparison


def compare_constraint_violations(
    comparison: Comparison, constraints: Mapping[str, str]
) -> DataFrame:
    """Count, per constraint, the keys that violate it on each side and the keys whose status changed.

    ``constraints`` maps names to SQL predicates. A key violates a constraint if the predicate is false for any of
    its rows; null passes, as in a CHECK clause. ``broken_keys`` and ``repaired_keys`` count only keys present on
    both sides.
    """
    violation_flags, metric_structs = [], []
    for index, (name, condition) in enumerate(constraints.items()):
        left_flag = working_name(f"before_{index}")
        right_flag = working_name(f"after_{index}")
        for flag, side_filter in (
            (left_flag, F.col(IS_LEFT)),
            (right_flag, ~F.col(IS_LEFT)),
        ):
            violation_flags.append(
                F.bool_or(
                    F.when(side_filter, F.expr(condition).eqNullSafe(False))
                ).alias(flag)
            )
        metric_structs.append(f"""struct({literal(name)} AS constraint_name,
                count_if({left_flag}) AS left_violations, count_if({right_flag}) AS right_violations,
                count_if({right_flag} AND NOT {left_flag}) AS broken_keys,
                count_if({left_flag} AND NOT {right_flag}) AS repaired_keys)""")
    key_violations_df = comparison.rows.groupBy(quote_identifiers(comparison.keys)).agg(
        *violation_flags
    )
    return key_violations_df.selectExpr(
        f"{array_of(metric_structs)} AS figures"
    ).selectExpr("inline(figures)")
