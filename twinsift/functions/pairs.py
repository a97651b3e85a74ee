"""SQL expressions over paired rows.

A DataFrame of pairs has the key columns and one struct of values per side, ``LEFT_ROW`` and ``RIGHT_ROW``. The
struct is null when that side has no row, which distinguishes a missing row from a row whose values are all null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from twinsift.functions.names import (
    NAME_SEPARATOR,
    array_of,
    literal,
    quote_identifier,
    working_name,
)

LEFT_ROW = working_name("left")
RIGHT_ROW = working_name("right")
HAS_BOTH_ROWS = f"({LEFT_ROW} IS NOT NULL AND {RIGHT_ROW} IS NOT NULL)"


def left_value(name: str) -> str:
    """Return SQL for a column's value in the left row."""
    return f"{LEFT_ROW}.{quote_identifier(name)}"


def right_value(name: str) -> str:
    """Return SQL for a column's value in the right row."""
    return f"{RIGHT_ROW}.{quote_identifier(name)}"


def differs(name: str) -> str:
    """Return a null-safe SQL predicate that checks whether the two rows differ in a column."""
    return f"(NOT {left_value(name)} <=> {right_value(name)})"


def changed_columns_sql(
    columns: Iterable[str], is_changed: Callable[[str], str] = differs
) -> str:
    """Return SQL for a delimited string of column names, with unchanged columns left empty, e.g. ``::amount::``."""
    parts = [f"if({is_changed(name)}, {literal(name)}, '')" for name in columns]
    return f"concat_ws({', '.join([literal(NAME_SEPARATOR), *parts])})"


def changed_positions(columns: Iterable[str]) -> str:
    """Return SQL for the zero-based indices of the changed columns, in ascending order."""
    index_exprs = (
        f"if({differs(name)}, {index}, NULL)" for index, name in enumerate(columns)
    )
    return f"CAST(array_compact({array_of(index_exprs)}) AS array<int>)"
