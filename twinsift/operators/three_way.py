"""Three-way diff and merge of two tables derived from a common base."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import (
    all_not_null,
    quote_identifiers,
    exprs,
    struct_of,
    working_name,
)
from twinsift.functions.types import with_comparable_types
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.joins import broadcast_if_small, null_safe_lookup
from twinsift.operators.rules import Rules
from twinsift.operators.validation import validate
from twinsift.sources.frames import union_all
from twinsift.sources.scratch import written

_SOURCES, _OUTCOME, _VERSIONS = map(working_name, ("sources", "outcome", "versions"))
_BASE, _LEFT, _RIGHT = 1, 2, 4


def edit_outcomes(
    base: DataFrame, left: DataFrame, right: DataFrame, rules: Rules
) -> DataFrame:
    """Return the keys whose set of rows differs from ``base`` on either side, each with an ``outcome``.

    The outcome is 'left_edit' or 'right_edit' if only that side changed, 'same_edit' if both made the same change,
    and 'conflict' otherwise. Inserting or deleting a key counts as an edit. Only keys and digests are shuffled.
    """
    return _classify_edits(
        _union_three_way(base, left, right, rules)
    ).withColumnRenamed(_OUTCOME, "outcome")


def merge_edits(
    base: DataFrame, left: DataFrame, right: DataFrame, rules: Rules
) -> DataFrame:
    """Apply both sides' edits to ``base`` and return the distinct rows, each with its ``origin``.

    Without a conflict, the origin is 'unchanged' or the key's outcome from ``edit_outcomes``. A conflict is merged
    column by column ('combined') if the key has no nulls, has one distinct row in each table, and no column has
    conflicting changes. Otherwise it stays unresolved and both sides are kept, as 'left_conflict' and 'right_conflict'.
    """
    three_way = _union_three_way(base, left, right, rules)
    keys = three_way.keys
    columns = quote_identifiers(three_way.columns)
    rows = null_safe_lookup(
        three_way.rows, broadcast_if_small(written(_classify_edits(three_way))), keys
    )
    selected_source = f"CASE {_OUTCOME} WHEN 'conflict' THEN NULL WHEN 'right_edit' THEN {_RIGHT} ELSE {_LEFT} END"
    non_conflicting = rows.where(
        f"{_SOURCES} != {_BASE} AND {_SOURCES} = {selected_source}"
    )
    conflicts = written(rows.where(f"{_OUTCOME} = 'conflict'").distinct())
    resolved = written(_merge_by_column(three_way.with_rows(conflicts)))
    unresolved = null_safe_lookup(
        conflicts.where(f"{_SOURCES} != {_BASE}"), resolved, keys, "left_anti"
    )
    return union_all(
        [
            non_conflicting.selectExpr(
                *columns, f"coalesce({_OUTCOME}, 'unchanged') AS origin"
            ).distinct(),
            resolved.selectExpr(*columns, "'combined' AS origin"),
            unresolved.selectExpr(
                *columns,
                f"if({_SOURCES} = {_LEFT}, 'left_conflict', 'right_conflict') AS origin",
            ),
        ]
    )


def _union_three_way(
    base: DataFrame, left: DataFrame, right: DataFrame, rules: Rules
) -> Comparison:
    """Union the three tables using common types, tagging each row with its table's bit flag in ``_SOURCES``."""
    validate(base.columns, left.columns, rules)
    two_way = Comparison.of(left, right, rules)
    three_way = Comparison.of_columns(
        with_comparable_types(base).withColumn(_SOURCES, F.lit(_BASE)),
        two_way.rows.withColumn(
            _SOURCES, F.when(F.col(IS_LEFT), _LEFT).otherwise(_RIGHT)
        ),
        [*two_way.keys, _SOURCES],
        two_way.values,
    )
    return two_way.with_rows(three_way.rows)


def _merge_by_column(conflicts: Comparison) -> DataFrame:
    """Return one merged row for each key whose base, left and right rows can be merged column by column."""
    keys = quote_identifiers(conflicts.keys)
    values = quote_identifiers(conflicts.values)
    versions = (
        f"max(if({_SOURCES} = {bit}, {struct_of(conflicts.values)}, NULL))"
        for bit in (_BASE, _LEFT, _RIGHT)
    )
    has_one_row_per_source = (
        f"count(*) = 3 AND bit_or({_SOURCES}) = {_BASE | _LEFT | _RIGHT}"
    )
    base, left, right = (f"{_VERSIONS}[{index}]." for index in range(3))
    merge_conditions = (
        f"({base}{v} <=> {left}{v} OR {base}{v} <=> {right}{v} OR {left}{v} <=> {right}{v})"
        for v in values
    )
    return (
        conflicts.rows.where(all_not_null(conflicts.keys))
        .groupBy(keys)
        .agg(
            *exprs(
                f"if({has_one_row_per_source}, array({', '.join(versions)}), NULL) AS {_VERSIONS}"
            )
        )
        .where(" AND ".join([f"{_VERSIONS} IS NOT NULL", *merge_conditions]))
        .selectExpr(
            *keys,
            *(
                f"if({base}{v} <=> {left}{v}, {right}{v}, {left}{v}) AS {v}"
                for v in values
            ),
        )
    )


def _classify_edits(three_way: Comparison) -> DataFrame:
    hashed = Comparison(
        three_way.rows, (*three_way.keys, _SOURCES), three_way.values
    ).digested()

    def sources_match(source_a: int, source_b: int) -> str:
        return f"bool_and(bit_count({_SOURCES} & {source_a | source_b}) != 1)"

    outcome_sql = f"""CASE
        WHEN {sources_match(_BASE, _LEFT)} THEN if({sources_match(_BASE, _RIGHT)}, NULL, 'right_edit')
        WHEN {sources_match(_BASE, _RIGHT)} THEN 'left_edit'
        WHEN {sources_match(_LEFT, _RIGHT)} THEN 'same_edit'
        ELSE 'conflict' END AS {_OUTCOME}"""
    return (
        hashed.rows.groupBy(quote_identifiers(three_way.keys + hashed.values))
        .agg(F.bit_or(_SOURCES).alias(_SOURCES))
        .groupBy(quote_identifiers(three_way.keys))
        .agg(F.expr(outcome_sql))
        .where(f"{_OUTCOME} IS NOT NULL")
    )
