"""Hierarchical range search for rows in dense grid cells that match a candidate within tolerance.

The candidates in a cell are subdivided into smaller bounding boxes, level by level. A row's search ends as soon as it
matches a candidate on a box's boundary, and a box is pruned if even its nearest point is out of tolerance. Only the few
boxes at the corners of the row's tolerance range remain, so the work per row scales with the number of levels rather
than the number of candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from twinsift.functions.names import (
    quote_identifiers,
    array_of,
    exprs,
    struct_of,
    quote_identifier,
    working_name,
)
from twinsift.functions.tolerances import Tolerance
from twinsift.operators.crowding import repartition_for_fanout
from twinsift.operators.joins import broadcast_if_small, null_safe_lookup
from twinsift.sources.frames import union_all
from twinsift.sources.scratch import written

_PARTS_PER_BOX = 64
_BOX, _PART, _SPAN, _RIM, _LOW, _HIGH, _IS_FINAL = map(
    working_name, ("box", "part", "span", "rim", "low", "high", "is_final")
)


@dataclass(frozen=True)
class Axis:
    """A column with a tolerance, used as one dimension of the search. All methods return SQL."""

    name: str
    data_type: DataType
    tolerance: Tolerance

    @property
    def position(self) -> str:
        """The value's coordinate on the tolerance's scale; null if the value can only match exactly."""
        return self.tolerance.position(quote_identifier(self.name), self.data_type)

    def agree(self, left: str, right: str) -> str:
        """Build a predicate that tests whether two values are equal or within tolerance. Never evaluates to null."""
        return f"({left} <=> {right} OR coalesce({self.tolerance.accepts(left, right, self.data_type)}, false))"


def join_within_tolerance(
    rows: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    axes: Sequence[Axis],
    how: str,
) -> DataFrame:
    """Semi- or anti-join rows to candidates: exactly on the ``join_keys`` helper columns, by tolerance on all axes."""
    conditions = [
        *(f"seeker.{column} = witness.{column}" for column in join_keys),
        *(
            axis.agree(
                f"seeker.{quote_identifier(axis.name)}",
                f"witness.{quote_identifier(axis.name)}",
            )
            for axis in axes
        ),
    ]
    return rows.alias("seeker").join(
        candidates.alias("witness"), F.expr(" AND ".join(conditions)), how
    )


def find_rows_with_match(
    rows: DataFrame,
    candidates: DataFrame,
    cell_keys: Sequence[str],
    axes: Sequence[Axis],
    few: int,
) -> DataFrame:
    """Return the ``cell_keys`` and axis columns of rows that match a candidate in their cell. May contain duplicates.

    ``few`` is the leaf size: a box is only searched exhaustively once it holds at most that many candidates.
    """
    row_keys = [*cell_keys, *(axis.name for axis in axes)]
    box_keys = [*cell_keys, _BOX]
    rows, candidates = (
        df.selectExpr(*quote_identifiers(row_keys), f"0L AS {_BOX}")
        for df in (rows, candidates)
    )
    rows, matches = written(repartition_for_fanout(rows, row_keys)), []
    while not rows.isEmpty():
        candidates = written(
            _subdivide_boxes(
                null_safe_lookup(
                    candidates, rows.select(box_keys).distinct(), box_keys, "left_semi"
                ),
                box_keys,
                axes,
            )
        )
        child_boxes = written(_summarize_parts(candidates, box_keys, axes, few))
        boundary_candidates = broadcast_if_small(
            child_boxes.select(*box_keys, F.inline(_RIM))
        )
        matches.append(
            written(
                join_within_tolerance(
                    rows, boundary_candidates, box_keys, axes, "left_semi"
                )
            )
        )

        unmatched = repartition_for_fanout(
            null_safe_lookup(rows, matches[-1].drop(_BOX), row_keys, "left_anti"),
            row_keys,
        )
        row_box_pairs = null_safe_lookup(
            unmatched, broadcast_if_small(child_boxes.drop(_RIM)), box_keys, "inner"
        ).where(_may_match_sql(axes))
        row_box_pairs = written(
            row_box_pairs.selectExpr(
                *quote_identifiers(row_keys), f"{_PART} AS {_BOX}", _IS_FINAL
            )
        )
        candidates = candidates.drop(_BOX).withColumnRenamed(_PART, _BOX)
        leaf_rows, rows = (
            row_box_pairs.where(f"{_IS_FINAL} = {is_leaf}").drop(_IS_FINAL)
            for is_leaf in (True, False)
        )
        matches.append(
            join_within_tolerance(
                leaf_rows, broadcast_if_small(candidates), box_keys, axes, "left_semi"
            )
        )
    return union_all([rows, *matches]).drop(_BOX)


def _subdivide_boxes(
    candidates: DataFrame, box_keys: Sequence[str], axes: Sequence[Axis]
) -> DataFrame:
    """Split each box into equal-width bins per axis, separating different signs and values with a null position."""
    bins_per_axis = max(round(_PARTS_PER_BOX ** (1 / len(axes))), 2)
    bounds_exprs, hash_inputs = [], [_BOX]
    for index, axis in enumerate(axes):
        value = quote_identifier(axis.name)
        position = axis.position
        bounds = f"{_SPAN}_{index}"
        bounds_exprs.append(
            f"struct(min({position}) AS low, max({position}) AS high) AS {bounds}"
        )
        normalized_position = f"try_divide(double(try_subtract({position}, {bounds}.low)), try_subtract({bounds}.high, {bounds}.low))"
        hash_inputs += [
            f"coalesce(floor({normalized_position} * {bins_per_axis - 1e-9}D), -1)",
            f"if({position} IS NULL, {value}, NULL)",
            f"signum({value})" if isinstance(axis.data_type, NumericType) else "0",
        ]
    with_bounds = null_safe_lookup(
        candidates, candidates.groupBy(box_keys).agg(*exprs(*bounds_exprs)), box_keys
    )
    return with_bounds.selectExpr(
        *quote_identifiers(candidates.columns),
        f"xxhash64({', '.join(hash_inputs)}) AS {_PART}",
    )


def _summarize_parts(
    candidates: DataFrame, box_keys: Sequence[str], axes: Sequence[Axis], few: int
) -> DataFrame:
    """Compute each child box's bounds, boundary candidates and leaf flag (too few rows or too narrow to split)."""
    values = quote_identifiers(axis.name for axis in axes)
    candidate_struct = struct_of(axis.name for axis in axes)
    boundary_sql = array_of(
        f"{agg_name}_by({candidate_struct}, {value})"
        for value in values
        for agg_name in ("min", "max")
    )
    is_point = " AND ".join(
        f"min({axis.position}) <=> max({axis.position})" for axis in axes
    )
    return candidates.groupBy(*box_keys, _PART).agg(
        *exprs(
            f"struct({', '.join(f'min({value}) AS {value}' for value in values)}) AS {_LOW}",
            f"struct({', '.join(f'max({value}) AS {value}' for value in values)}) AS {_HIGH}",
            f"array_distinct(array_compact({boundary_sql})) AS {_RIM}",
            f"count(*) <= {few} OR {is_point} AS {_IS_FINAL}",
        )
    )


def _may_match_sql(axes: Sequence[Axis]) -> str:
    """Build a predicate for whether a row is within tolerance of the nearest point between ``_LOW`` and ``_HIGH``."""

    def clamp_to_bounds(value: str) -> str:
        return f"greatest({_LOW}.{value}, least({value}, {_HIGH}.{value}))"

    values = quote_identifiers(axis.name for axis in axes)
    return " AND ".join(
        f"if({_LOW}.{value} IS NULL, {value} IS NULL, {axis.agree(value, clamp_to_bounds(value))})"
        for axis, value in zip(axes, values)
    )
