"""Pair left and right rows by key. See ``functions.pairs`` for the output schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from twinsift.functions.names import quote_identifiers, exprs, struct_of, working_name
from twinsift.functions.pairs import HAS_BOTH_ROWS, LEFT_ROW, RIGHT_ROW
from twinsift.operators.cancellation import drop_matching_rows
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.crowding import (
    LEFT_SIZE,
    RIGHT_SIZE,
    repartition_if_unskewed,
    get_skew_threshold,
    split_skewed_keys,
    repartition_for_fanout,
)
from twinsift.operators.narrowing import narrow_to_differing_keys

_LEFT_ROWS = working_name("left_rows")
_RIGHT_ROWS = working_name("right_rows")
_LEFT_SALT = working_name("left_strip")
_RIGHT_SALT = working_name("right_strip")
_IS_SINGLE = working_name("is_single")
_KEY_ON_BOTH_SIDES = f"({LEFT_SIZE} > 0 AND {RIGHT_SIZE} > 0)"


def get_unmatched_rows(comparison: Comparison) -> Comparison:
    """Drop rows present on both sides, partitioning by key for later per-key operations unless keys are skewed."""
    return drop_matching_rows(repartition_if_unskewed(comparison))


def differing_pairs(comparison: Comparison) -> DataFrame:
    """Return one pair per diff row by dropping matching rows and pairing the rest by key."""
    if not comparison.values:
        return as_one_sided_pairs(drop_matching_rows(comparison))
    return pair_rows(get_unmatched_rows(comparison))


def changed_pairs(comparison: Comparison) -> DataFrame:
    """Return the differing pairs that have both a left and a right row."""
    return differing_pairs(comparison).where(HAS_BOTH_ROWS)


def pair_rows(comparison: Comparison) -> DataFrame:
    """Return the full outer join of the two sides by key, with a bounded number of rows in every group.

    A key with m left and n right rows produces m * n pairs, as the diff format requires. Adaptive query execution
    cannot split a skewed full outer join, so skewed keys are salted here.
    """
    unskewed, skewed = split_skewed_keys(comparison)
    pairs_df = _pair_within_groups(as_one_sided_pairs(unskewed), comparison.keys)
    if skewed is None:
        return pairs_df
    return pairs_df.union(
        as_one_sided_pairs(skewed.where(f"NOT {_KEY_ON_BOTH_SIDES}"))
    ).union(pair_with_salting(skewed))


def as_one_sided_pairs(comparison: Comparison, *extra_exprs: str) -> DataFrame:
    """Convert each row to a pair whose other side is null, appending any SQL expressions in ``extra_exprs``."""
    row_struct = struct_of(comparison.values)
    return comparison.rows.selectExpr(
        *quote_identifiers(comparison.keys),
        f"if({IS_LEFT}, {row_struct}, NULL) AS {LEFT_ROW}",
        f"if({IS_LEFT}, NULL, {row_struct}) AS {RIGHT_ROW}",
        *extra_exprs,
    )


def _pair_within_groups(
    one_sided_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    group_columns = quote_identifiers(group_columns)
    grouped_df = one_sided_df.groupBy(group_columns).agg(
        *exprs(
            f"collect_list({LEFT_ROW}) AS {_LEFT_ROWS}",
            f"collect_list({RIGHT_ROW}) AS {_RIGHT_ROWS}",
        )
    )
    left_exploded_df = grouped_df.selectExpr(
        *group_columns, f"explode_outer({_LEFT_ROWS}) AS {LEFT_ROW}", _RIGHT_ROWS
    )
    return left_exploded_df.selectExpr(
        *group_columns, LEFT_ROW, f"explode_outer({_RIGHT_ROWS}) AS {RIGHT_ROW}"
    )


def pair_with_salting(skewed: Comparison) -> DataFrame:
    """Return the two-sided pairs for the skewed rows from ``split_skewed_keys``.

    Each side of a key is hashed into salt buckets, and every combination of left and right buckets forms its own group.
    """
    rows_per_bucket = max(get_skew_threshold(skewed) // 2, 1)

    def build_salts_sql(size_column: str, is_same_side: str) -> str:
        num_buckets = f"ceil({size_column} / {rows_per_bucket})"
        salt = f"pmod(xxhash64({struct_of(skewed.values)}), {num_buckets})"
        return f"if({is_same_side}, array({salt}), sequence(0L, {num_buckets} - 1))"

    salted_df = as_one_sided_pairs(
        skewed.where(_KEY_ON_BOTH_SIDES),
        f"explode({build_salts_sql(LEFT_SIZE, IS_LEFT)}) AS {_LEFT_SALT}",
        f"explode({build_salts_sql(RIGHT_SIZE, f'NOT {IS_LEFT}')}) AS {_RIGHT_SALT}",
    )
    salted_keys = (*skewed.keys, _LEFT_SALT, _RIGHT_SALT)
    pairs_df = _pair_within_groups(
        repartition_for_fanout(salted_df, salted_keys), salted_keys
    )
    return pairs_df.where(HAS_BOTH_ROWS).drop(_LEFT_SALT, _RIGHT_SALT)


def unambiguous_pairs(comparison: Comparison) -> DataFrame:
    """Return one pair, changed or not, for each key with no nulls and exactly one distinct row on each side.

    A side has one distinct row if its minimum and maximum rows are equal. Both support partial aggregation,
    however many rows a key has.
    """
    is_single = " AND ".join(
        f"min({column}) = max({column})" for column in (LEFT_ROW, RIGHT_ROW)
    )
    return (
        as_one_sided_pairs(comparison.without_null_keys())
        .groupBy(quote_identifiers(comparison.keys))
        .agg(
            *exprs(
                f"min({LEFT_ROW}) AS {LEFT_ROW}",
                f"min({RIGHT_ROW}) AS {RIGHT_ROW}",
                f"{is_single} AS {_IS_SINGLE}",
            )
        )
        .where(_IS_SINGLE)
        .drop(_IS_SINGLE)
    )


def unambiguous_changes(comparison: Comparison) -> DataFrame:
    """Return the unambiguous pairs whose rows differ. For unchanged rows, only keys and digests are shuffled."""
    return unambiguous_pairs(narrow_to_differing_keys(comparison.without_null_keys()))
