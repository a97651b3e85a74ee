"""Row-level diff with tolerances for numeric and temporal columns.

Matching within a tolerance is not transitive, so it cannot be done with a group-by. Instead, each row without an exact
match is compared to candidates that share its exact-match columns and its cell on a grid over the tolerance columns.
Candidates near a cell boundary are replicated to the neighbouring cell, so no match is missed. This avoids a cross
join within skewed keys; dense cells are handled by ``witness_search``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from twinsift.functions.digests import DIGEST_COLUMNS, digest_select_exprs
from twinsift.functions.names import quote_identifiers, working_name
from twinsift.functions.pairs import differs, left_value, right_value
from twinsift.functions.tolerances import Tolerance
from twinsift.operators.cancellation import (
    ON_LEFT,
    ON_ONE_SIDE,
    ON_RIGHT,
    count_row_occurrences,
)
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.crowding import get_skew_threshold, split_skewed_keys
from twinsift.operators.joins import null_safe_lookup
from twinsift.operators.narrowing import narrow_to_differing_keys
from twinsift.operators.pairing import pair_rows
from twinsift.operators.row_diff import pairs_to_diff_rows
from twinsift.operators.rules import Labels
from twinsift.operators.witness_search import (
    Axis,
    join_within_tolerance,
    find_rows_with_match,
)
from twinsift.sources.scratch import checkpointed

# Grid cell width, as a multiple of ``Tolerance.reach``. Wider cells replicate fewer rows but hold more rows each.
_CELL_WIDTH = 16


def diff_within_tolerance(
    comparison: Comparison,
    tolerances: Mapping[str, Tolerance],
    labels: Labels = Labels(),
) -> DataFrame:
    """Return the diff, omitting rows that match a row on the other side within tolerance in all columns.

    ``tolerances`` is keyed by column name. ``changed_columns`` omits columns that are within tolerance.
    """
    if unknown_columns := sorted(set(tolerances) - set(comparison.values)):
        raise ValueError(
            f"Tolerances apply to compared columns outside the key, not to {unknown_columns}"
        )
    axes = {
        name: Axis(name, comparison.type_of(name), tolerance)
        for name, tolerance in tolerances.items()
    }

    def is_changed(name: str) -> str:
        return (
            f"NOT {axes[name].agree(left_value(name), right_value(name))}"
            if name in axes
            else differs(name)
        )

    pairs = pair_rows(
        _rows_outside_tolerance(
            narrow_to_differing_keys(comparison), list(axes.values())
        )
    )
    return pairs_to_diff_rows(
        pairs, comparison.keys, comparison.values, labels, is_changed
    )


def _grid_cell_sql(axis: Axis, shift: int = 0) -> str:
    """Build SQL for the grid cell of a position offset by ``shift * reach``. Cells centre on zero, a common value."""
    reach = axis.tolerance.reach
    return f"coalesce(floor(double({axis.position} + {shift} * {reach}) / ({_CELL_WIDTH}D * {reach}) + 0.5D), 0)"


def _rows_outside_tolerance(comparison: Comparison, axes: Sequence[Axis]) -> Comparison:
    """Return the distinct rows that have no match within tolerance on the other side."""
    tolerance_columns = tuple(axis.name for axis in axes)
    grid_axes = {working_name(f"cell_{index}"): axis for index, axis in enumerate(axes)}
    cell_keys = (*DIGEST_COLUMNS, *grid_axes)
    exact_columns = [
        name for name in comparison.columns if name not in tolerance_columns
    ]
    rows = checkpointed(count_row_occurrences(comparison)).selectExpr(
        "*", *digest_select_exprs(comparison.rows.schema, exact_columns)
    )

    unmatched = rows.where(ON_ONE_SIDE).selectExpr(
        *quote_identifiers(comparison.columns),
        f"{ON_LEFT} AS {IS_LEFT}",
        *DIGEST_COLUMNS,
        *(f"{_grid_cell_sql(axis)} AS {column}" for column, axis in grid_axes.items()),
    )
    # Tag each candidate with the side whose rows it can match.
    candidates = rows.selectExpr(
        *quote_identifiers(tolerance_columns),
        f"explode(if({ON_ONE_SIDE}, array({ON_RIGHT}), array(true, false))) AS {IS_LEFT}",
        *DIGEST_COLUMNS,
        *(
            f"explode(sequence({_grid_cell_sql(axis, -1)}, {_grid_cell_sql(axis, 1)})) AS {column}"
            for column, axis in grid_axes.items()
        ),
    )
    sparse, dense = split_skewed_keys(
        Comparison(candidates, cell_keys, tolerance_columns, comparison.crowded)
    )
    if dense:
        dense_cell_rows = null_safe_lookup(
            unmatched, dense.rows.select(*cell_keys).distinct(), cell_keys, "left_semi"
        )
        matched = find_rows_with_match(
            dense_cell_rows,
            dense.rows,
            [*cell_keys, IS_LEFT],
            axes,
            few=get_skew_threshold(comparison) // 8,
        )
        unmatched = null_safe_lookup(unmatched, matched, matched.columns, "left_anti")
    return comparison.with_rows(
        join_within_tolerance(
            unmatched, sparse.rows, [*cell_keys, IS_LEFT], axes, "left_anti"
        ).drop(*cell_keys)
    )
