"""Column-level analysis of the differences between two datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.digests import digest_hash_exprs
from twinsift.functions.names import (
    quote_identifiers,
    array_of,
    exprs,
    literal,
    quote_identifier,
    working_name,
)
from twinsift.functions.pairs import (
    HAS_BOTH_ROWS,
    changed_positions,
    differs,
    left_value,
    right_value,
)
from twinsift.functions.scalars import varies
from twinsift.functions.types import as_text, is_floating
from twinsift.operators.cancellation import (
    COUNT_ROWS_PER_SIDE,
    LEFT_ROW_COUNT,
    ON_LEFT,
    ON_RIGHT,
    RIGHT_ROW_COUNT,
)
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.crowding import split_skewed_keys
from twinsift.operators.ordered import top_n_per_group
from twinsift.operators.pairing import changed_pairs, get_unmatched_rows, pair_rows
from twinsift.operators.rules import Labels
from twinsift.sources.frames import metadata_frame
from twinsift.sources.scratch import checkpointed

_COUNT_COLUMNS = ("pairs", "changed_pairs", "to_null", "from_null", "sole_change")
_CELL = working_name("cell")


def get_changed_cells(comparison: Comparison) -> DataFrame:
    """Return one row per changed pair and differing column, with the keys, ``column_name`` and both values.

    Floating-point values are returned in ``left_number`` and ``right_number``, all others in ``left_text`` and
    ``right_text``.
    """

    def changed_cell_sql(name: str) -> str:
        data_type = comparison.type_of(name)
        values = (left_value(name), right_value(name))
        numbers = [
            f"double({value if is_floating(data_type) else 'NULL'})" for value in values
        ]
        texts = [
            "string(NULL)" if is_floating(data_type) else as_text(value, data_type)
            for value in values
        ]
        return f"""if({differs(name)}, struct(
            {literal(name)} AS column_name,
            {numbers[0]} AS left_number, {numbers[1]} AS right_number,
            {texts[0]} AS left_text, {texts[1]} AS right_text), NULL)"""

    cells = f"array_compact({array_of(map(changed_cell_sql, comparison.values))})"
    return changed_pairs(comparison).selectExpr(
        *quote_identifiers(comparison.keys), f"inline({cells})"
    )


def count_column_changes(comparison: Comparison) -> DataFrame:
    """Count, per value column, the pairs where it changed, became null, became non-null or was the only change.

    ``share`` is ``changed_pairs`` as a fraction of all changed pairs. Counts for skewed keys are computed
    arithmetically, without materializing their pairs.
    """
    non_skewed, skewed = split_skewed_keys(get_unmatched_rows(comparison))
    name_rows = [(name,) for name in comparison.values]
    counts_df = metadata_frame(
        comparison.rows.sparkSession, name_rows, "column_name string"
    )
    partial_dfs = [_count_pair_changes(non_skewed)] + (
        [_count_hot_key_pairs(skewed), _count_matching_pairs(skewed)] if skewed else []
    )
    for partial_df in partial_dfs:
        counts_df = counts_df.unionByName(partial_df, allowMissingColumns=True)
    return (
        counts_df.groupBy("column_name")
        .agg(
            *(
                F.expr(f"coalesce(sum({metric}), 0) AS {metric}")
                for metric in _COUNT_COLUMNS
            )
        )
        .withColumn("share", F.expr("try_divide(changed_pairs, pairs)"))
        .drop("pairs")
    )


def _count_pair_changes(non_skewed: Comparison) -> DataFrame:
    def counts_sql(name: str) -> str:
        return f"""struct(
            {literal(name)} AS column_name, 1L AS pairs, bigint({differs(name)}) AS changed_pairs,
            bigint({differs(name)} AND {right_value(name)} IS NULL) AS to_null,
            bigint({differs(name)} AND {left_value(name)} IS NULL) AS from_null,
            bigint({differs(name)} AND changes = 1) AS sole_change)"""

    pairs_df = pair_rows(non_skewed).where(HAS_BOTH_ROWS).drop(*non_skewed.keys)
    change_counts_df = pairs_df.withColumn(
        "changes", F.expr(f"size({changed_positions(non_skewed.values)})")
    )
    return change_counts_df.selectExpr(
        f"inline({array_of(map(counts_sql, non_skewed.values))})"
    )


def _count_hot_key_pairs(skewed: Comparison) -> DataFrame:
    """Count every pair of a skewed key as changed in every column.

    Null transitions are the null count on one side times the non-null count on the other.
    """

    def pair_count_sql(
        left_condition: str = "true", right_condition: str = "true"
    ) -> str:
        return f"count_if({IS_LEFT} AND {left_condition}) * count_if(NOT {IS_LEFT} AND {right_condition})"

    def counts_sql(name: str) -> str:
        is_null = f"{quote_identifier(name)} IS NULL"
        is_not_null = f"{quote_identifier(name)} IS NOT NULL"
        return f"""struct(
            {literal(name)} AS column_name, {pair_count_sql()} AS pairs, {pair_count_sql()} AS changed_pairs,
            {pair_count_sql(is_not_null, is_null)} AS to_null, {pair_count_sql(is_null, is_not_null)} AS from_null)"""

    counts_expr = F.expr(f"{array_of(map(counts_sql, skewed.values))} AS {_CELL}")
    return (
        skewed.rows.groupBy(quote_identifiers(skewed.keys))
        .agg(counts_expr)
        .selectExpr(f"inline({_CELL})")
    )


def _count_matching_pairs(skewed: Comparison) -> DataFrame:
    """Count the pairs that match on each column and those that match on all other columns.

    The first count is negated to offset the overcount in ``_count_hot_key_pairs``. Both are the product of the
    left and right row counts for a digest.
    """
    schema = skewed.rows.schema
    value_columns = skewed.values

    def digest_struct_sql(name: str, is_own_column: bool) -> str:
        hash_a, hash_b = digest_hash_exprs(
            schema,
            [other for other in value_columns if (other == name) == is_own_column],
        )
        return f"struct({literal(name)} AS column_name, {is_own_column} AS is_own, {hash_a} AS a, {hash_b} AS b)"

    digests = array_of(
        digest_struct_sql(name, is_own_column)
        for name in value_columns
        for is_own_column in (True, False)
    )
    match_count = f"{LEFT_ROW_COUNT} * {RIGHT_ROW_COUNT}"
    return (
        skewed.rows.selectExpr(
            *quote_identifiers(skewed.keys), IS_LEFT, f"explode({digests}) AS {_CELL}"
        )
        .groupBy(*quote_identifiers(skewed.keys), _CELL)
        .agg(*exprs(*COUNT_ROWS_PER_SIDE))
        .selectExpr(
            f"{_CELL}.column_name",
            f"if({_CELL}.is_own, -{match_count}, 0) AS changed_pairs",
            f"if({_CELL}.is_own, 0, {match_count}) AS sole_change",
        )
    )


def count_value_transitions(
    comparison: Comparison, categorical_columns: Sequence[str]
) -> DataFrame:
    """Count the changed pairs for each left-to-right value transition in the categorical columns.

    ``share`` is ``pair_count`` as a fraction of all changes from the same ``left_value``. Each key's rows are
    pre-aggregated to counts per value, so only its distinct values are paired.
    """
    unmatched = get_unmatched_rows(comparison.digested(keep=categorical_columns))
    keys = quote_identifiers(unmatched.keys)
    name_col, value_col, weight_col = map(working_name, ("column", "value", "weight"))
    cells = array_of(
        f"struct({literal(name)} AS {name_col}, {as_text(quote_identifier(name), unmatched.type_of(name))} AS {value_col})"
        for name in categorical_columns
    )
    value_counts_df = (
        unmatched.rows.selectExpr(*keys, IS_LEFT, f"inline({cells})")
        .groupBy(*keys, name_col, value_col, IS_LEFT)
        .agg(F.count("*").alias(weight_col))
    )
    return (
        pair_rows(
            Comparison(
                value_counts_df,
                (*unmatched.keys, name_col),
                (value_col, weight_col),
                unmatched.crowded,
            )
        )
        .where(f"{HAS_BOTH_ROWS} AND {differs(value_col)}")
        .selectExpr(
            f"{name_col} AS column_name",
            f"{left_value(value_col)} AS left_value",
            f"{right_value(value_col)} AS right_value",
            f"{left_value(weight_col)} * {right_value(weight_col)} AS pairs",
        )
        .groupBy("column_name", "left_value", "right_value")
        .agg(F.sum("pairs").alias("pair_count"))
        .selectExpr(
            "*",
            "pair_count / sum(pair_count) OVER (PARTITION BY column_name, left_value) AS share",
        )
    )


def get_example_keys(comparison: Comparison, count: int = 5) -> DataFrame:
    """Return the ``count`` lowest non-null keys per ``stratum``: inserts, deletes, and changes in each column.

    A key has a pair that differs in a column if and only if that column varies across its unmatched rows, so no
    pairs are materialized. ``stratum_keys`` is the total number of keys in the stratum.
    """
    unmatched = get_unmatched_rows(comparison.without_null_keys())
    keys = quote_identifiers(unmatched.keys)
    changed_columns = array_of(
        f"if({varies(quote_identifier(name))}, {literal(name)}, NULL)"
        for name in unmatched.values
    )
    strata = f"if({ON_LEFT} AND {ON_RIGHT}, array_compact({_CELL}), array({Labels().marker(ON_LEFT, ON_RIGHT)}))"
    stratum_keys_df = checkpointed(
        unmatched.rows.groupBy(keys)
        .agg(*exprs(*COUNT_ROWS_PER_SIDE, f"{changed_columns} AS {_CELL}"))
        .selectExpr(f"explode({strata}) AS stratum", *keys)
    )
    # Safe to broadcast: at most one row per column, plus one each for inserts and deletes.
    stratum_sizes_df = F.broadcast(
        stratum_keys_df.groupBy("stratum").agg(F.count("*").alias("stratum_keys"))
    )
    examples_df = top_n_per_group(
        stratum_keys_df, ["stratum"], unmatched.keys, count, "example_no"
    )
    return examples_df.join(stratum_sizes_df, "stratum").select(
        "stratum", "example_no", *keys, "stratum_keys"
    )
