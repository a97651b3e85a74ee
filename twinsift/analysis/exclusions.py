"""Find the columns whose exclusion resolves the most differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import array_of, exprs, literal
from twinsift.functions.pairs import changed_positions
from twinsift.operators.comparison import Comparison
from twinsift.operators.pairing import unambiguous_changes
from twinsift.sources.frames import metadata_frame
from twinsift.sources.scratch import checkpointed

_SCHEMA = "round_no int, column_name string, closed_pairs bigint, open_pairs bigint"


def select_greedy_exclusions(comparison: Comparison) -> DataFrame:
    """Greedily exclude columns until no unambiguous pair differs, returning one row per step.

    Each step excludes the column that resolves the most pairs. Ties go to the column that differs in the most
    unresolved pairs, then to the name that sorts first. Pairs are pre-aggregated once to counts per pattern of
    changed columns, so each step is a single aggregation over those counts.
    """
    changes_df = unambiguous_changes(comparison).selectExpr(
        f"{changed_positions(comparison.values)} AS pattern"
    )
    pattern_counts_df = checkpointed(
        changes_df.groupBy("pattern").agg(F.count("*").alias("pairs"))
    )
    [unresolved_count], excluded_positions, steps = (
        pattern_counts_df.agg(F.sum("pairs")).first(),
        [],
        [],
    )
    while unresolved_count:
        best_column = (
            pattern_counts_df.withColumn(
                "pattern",
                F.array_except("pattern", F.lit(excluded_positions).cast("array<int>")),
            )
            .withColumn("position", F.explode("pattern"))
            .groupBy("position")
            .agg(
                *exprs(
                    "sum(if(size(pattern) = 1, pairs, 0)) AS closing",
                    "sum(pairs) AS differing",
                )
            )
            .withColumn(
                "name", F.expr(f"{array_of(map(literal, comparison.values))}[position]")
            )
            .orderBy(F.desc("closing"), F.desc("differing"), "name")
            .first()
        )
        excluded_positions.append(best_column.position)
        unresolved_count -= best_column.closing
        steps.append(
            (
                len(excluded_positions),
                best_column.name,
                best_column.closing,
                unresolved_count,
            )
        )
    return metadata_frame(pattern_counts_df.sparkSession, steps, _SCHEMA)
