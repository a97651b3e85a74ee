"""Record linkage for rows whose id exists on only one side.

Comparisons must have a single key column, the id. Results return the ids as ``left_id`` and ``right_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.digests import DIGEST_COLUMNS
from twinsift.functions.names import (
    quote_identifiers,
    exprs,
    struct_of,
    quote_identifier,
)
from twinsift.functions.pairs import HAS_BOTH_ROWS, left_value, right_value
from twinsift.functions.types import is_text
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.narrowing import filter_to_one_sided_keys
from twinsift.operators.pairing import pair_rows
from twinsift.operators.similarity import edit_distance_join
from twinsift.sources.frames import union_all
from twinsift.sources.scratch import checkpointed


def _filter_unmatched_ids(comparison: Comparison) -> Comparison:
    unmatched = filter_to_one_sided_keys(comparison.without_null_keys())
    return unmatched.with_rows(unmatched.rows.distinct())


def _id_pair_exprs(key: str) -> list[str]:
    return [f"{left_value(key)} AS left_id", f"{right_value(key)} AS right_id"]


def find_renumbered_ids(comparison: Comparison) -> DataFrame:
    """Match deleted and inserted ids that have an identical row apart from the id.

    A match is ``unambiguous`` if neither id has another match.
    """
    [key] = comparison.keys
    keyed_by_digest = _filter_unmatched_ids(comparison.digested()).keyed_by(
        *DIGEST_COLUMNS
    )
    matches_df = checkpointed(
        pair_rows(keyed_by_digest)
        .where(HAS_BOTH_ROWS)
        .selectExpr(*_id_pair_exprs(key))
        .distinct()
    )
    with_counts_df = matches_df
    for side in ("left", "right"):
        match_counts_df = matches_df.groupBy(f"{side}_id").agg(
            F.count("*").alias(f"{side}_partners")
        )
        with_counts_df = null_safe_lookup(
            with_counts_df,
            match_counts_df.where(f"{side}_partners > 1"),
            [f"{side}_id"],
        )
    return with_counts_df.selectExpr(
        "left_id",
        "right_id",
        "coalesce(left_partners, right_partners) IS NULL AS unambiguous",
    )


def match_in_passes(
    comparison: Comparison, passes: Sequence[Sequence[str]]
) -> DataFrame:
    """Match ids one-to-one: equal ids in pass 1, then the remaining ids on each column list in ``passes``.

    Later passes consider only ids with a single distinct row, and match a left and a right id if no other remaining
    candidate shares their values. Nulls and empty strings never match. Unmatched ids are returned with a null
    counterpart.
    """
    [key] = quote_identifiers(comparison.keys)
    digested = comparison.without_null_keys().digested(
        keep=[name for columns in passes for name in columns]
    )
    row_struct = struct_of(digested.values)
    ids_df = checkpointed(
        digested.rows.groupBy(key)
        .agg(
            *exprs(
                f"if(bool_or({IS_LEFT}), {key}, NULL) AS left_id",
                f"if(bool_and({IS_LEFT}), NULL, {key}) AS right_id",
                f"if(bool_or({IS_LEFT}) = bool_and({IS_LEFT}) AND min({row_struct}) = max({row_struct}), min({row_struct}), NULL) AS row",
            )
        )
        .selectExpr(f"{key} AS id", "left_id", "right_id", "row")
    )
    matched_dfs = [
        ids_df.where("left_id = right_id").selectExpr(
            "left_id", "right_id", "1 AS pass_no"
        )
    ]
    unmatched_df = ids_df.where("left_id IS NULL OR right_id IS NULL")
    for pass_no, columns in enumerate(passes, start=2):
        match_fields = [f"row.{quote_identifier(name)}" for name in columns]
        non_empty_conditions = (
            (
                f"{field} != ''"
                if is_text(comparison.type_of(name))
                else f"{field} IS NOT NULL"
            )
            for name, field in zip(columns, match_fields)
        )
        matches_df = checkpointed(
            unmatched_df.where(" AND ".join(non_empty_conditions))
            .groupBy(match_fields)
            .agg(
                *exprs(
                    "array(max(left_id), max(right_id)) AS ids",
                    "count(left_id) * count(right_id) AS choices",
                )
            )
            .where("choices = 1")
            .select("ids")
        )
        matched_dfs.append(
            matches_df.selectExpr(
                "ids[0] AS left_id", "ids[1] AS right_id", f"{pass_no} AS pass_no"
            )
        )
        unmatched_df = unmatched_df.join(
            matches_df.selectExpr("explode(ids) AS id"), "id", "left_anti"
        )
    return union_all(
        [
            *matched_dfs,
            unmatched_df.selectExpr("left_id", "right_id", "int(NULL) AS pass_no"),
        ]
    )


def fuzzy_match_remaining_ids(
    comparison: Comparison,
    text_column: str,
    blocking_columns: Sequence[str],
    max_edits: int = 2,
) -> DataFrame:
    """Return all pairs of deleted and inserted ids with equal blocking columns and text within ``max_edits`` edits.

    ``distance`` is the minimum edit distance between their rows. Strings are matched first and then joined back to
    their ids, so the distance is computed only once for a string shared by many ids.
    """
    [key] = comparison.keys
    unmatched_df = checkpointed(
        _filter_unmatched_ids(comparison.only(text_column, *blocking_columns)).rows
    )
    text_matches_df = edit_distance_join(
        Comparison(unmatched_df.drop(key), tuple(blocking_columns), (text_column,)),
        max_edits,
    )
    left_df = null_safe_lookup(
        unmatched_df.where(IS_LEFT).withColumnRenamed(text_column, "left_text"),
        text_matches_df,
        [*blocking_columns, "left_text"],
        "inner",
    )
    right_df = (
        unmatched_df.where(f"NOT {IS_LEFT}")
        .withColumnRenamed(text_column, "right_text")
        .withColumn("distance", F.lit(None))
    )
    return (
        pair_rows(
            Comparison.of_columns(
                left_df, right_df, [*blocking_columns, "right_text"], [key, "distance"]
            )
        )
        .where(HAS_BOTH_ROWS)
        .selectExpr(*_id_pair_exprs(key), left_value("distance"))
        .groupBy("left_id", "right_id")
        .agg(F.min("distance").alias("distance"))
    )
