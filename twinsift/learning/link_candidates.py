"""Blocking for record linkage: find a small set of candidates for each left row that always includes the best match.

A left row probes the index with its own values and, optionally, fuzzy matches of its strings. Every right row that
shares a rare probe value is a candidate. The rest share only common values, and rows with the same combination of
raw values all agree with the left row on at least those columns. Each such group therefore needs only one
representative: the row that would win the tie-break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.operators.joins import null_safe_lookup
from twinsift.sources.scratch import written

# A value is rare if it occurs in at most this many right rows. Affects performance, not which candidate is best.
RARE_ROWS = 8

_COMBINATIONS = """inline(aggregate(
    common,
    array(struct(0 AS columns, 0L AS block, 0L AS spelling)),
    (made, next) -> concat(made, transform(
        filter(made, one -> getbit(one.columns, next.column) = 0),
        one -> struct(
            one.columns | shiftleft(1, next.column) AS columns,
            one.block ^ next.value AS block,
            one.spelling ^ next.spelling AS spelling)))))"""


class CandidateIndex:
    """A blocking index of the right rows, keyed by rare values and by combinations of common values.

    Rows are passed as cells ``(id, lot, column, value, spelling)``: ``value`` is a hash of the normalized value and
    ``spelling`` is a hash of the raw value. Ties go to the row with the highest ``lot``.
    """

    def __init__(self, right_cells_df: DataFrame) -> None:
        value_counts_df = right_cells_df.groupBy("value").agg(
            F.count("*").alias("holders")
        )
        self._common = written(value_counts_df.where(f"holders > {RARE_ROWS}"))
        rare_df, combinations_df = self._blocks(right_cells_df)
        representatives_df = combinations_df.groupBy("block", "spelling").agg(
            F.expr("max(struct(lot, id)).id AS id")
        )
        self._members = written(
            rare_df.unionByName(representatives_df.drop("spelling")).withColumnRenamed(
                "id", "right_id"
            )
        )

    def candidates(self, probe_cells_df: DataFrame) -> DataFrame:
        """Return distinct ``(left_id, right_id)`` candidate pairs. A left row may probe multiple values per column."""
        rare_df, combinations_df = self._blocks(probe_cells_df)
        left_blocks_df = rare_df.unionByName(
            combinations_df.select("id", "block")
        ).withColumnRenamed("id", "left_id")
        return (
            null_safe_lookup(left_blocks_df, self._members, ["block"], "inner")
            .drop("block")
            .distinct()
        )

    def with_commonness(self, cells_df: DataFrame) -> DataFrame:
        """Add an ``is_common`` flag for frequent values, which a right row can share without being a candidate."""
        return null_safe_lookup(cells_df, self._common, ["value"]).withColumn(
            "is_common", F.isnotnull("holders")
        )

    def _blocks(self, cells_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        cells_df = self.with_commonness(cells_df)
        common_cells = F.expr("collect_list(struct(column, value, spelling)) AS common")
        combinations_df = (
            cells_df.where("is_common")
            .groupBy("id", "lot")
            .agg(common_cells)
            .selectExpr("id", "lot", _COMBINATIONS)
        )
        return cells_df.where("NOT is_common").selectExpr(
            "id", "value AS block"
        ), combinations_df.where("columns != 0")
