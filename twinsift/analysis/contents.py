"""Diff the contents of free-text, array, map and JSON columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from twinsift.functions.json_values import changed_leaves
from twinsift.functions.names import (
    quote_identifiers,
    array_of,
    exprs,
    literal,
    quote_identifier,
    working_name,
)
from twinsift.functions.pairs import left_value, right_value
from twinsift.functions.text import common_prefix_length, text_change_kind
from twinsift.functions.types import as_text, is_text
from twinsift.operators.cancellation import drop_matching_rows
from twinsift.operators.comparison import IS_LEFT, Comparison
from twinsift.operators.pairing import changed_pairs, unambiguous_changes
from twinsift.operators.rules import Labels

_BORDER = working_name("border")
_PLACE = working_name("place")
_BOUNDARIES_TYPE = f"array<struct<{_BORDER}: struct<first: string, second: string, joined: string>, {_PLACE}: int>>"


def classify_text_changes(comparison: Comparison, column: str) -> DataFrame:
    """Return the ``change_kind``, both lengths and the common prefix length for each pair whose text differs."""
    left = left_value(column)
    right = right_value(column)
    return changed_pairs(comparison.only(column)).selectExpr(
        *quote_identifiers(comparison.keys),
        f"{text_change_kind(left, right)} AS change_kind",
        f"length({left}) AS left_length",
        f"length({right}) AS right_length",
        f"{common_prefix_length(left, right)} AS common_prefix",
    )


def find_shifted_text(comparison: Comparison) -> DataFrame:
    """Find text that shifted between adjacent columns, for example because of a misplaced delimiter.

    Rows present on both sides are dropped. The rest are matched on their key, including null and duplicate keys,
    and on the concatenation of the two columns, treating null as empty. Each distinct shift is returned with its
    keys, ``from_column``, ``to_column`` and ``moved_text``.
    """

    def boundary_sql(first: str, second: str) -> str:
        concatenated = (
            f"concat_ws('', {quote_identifier(first)}, {quote_identifier(second)})"
        )
        offset = f"coalesce(length({quote_identifier(first)}), 0)"
        return f"struct(struct({literal(first)}, {literal(second)}, {concatenated}), {offset})"

    keys = quote_identifiers(comparison.keys)
    adjacent_columns = [
        pair
        for pair in pairwise(comparison.values)
        if all(map(is_text, map(comparison.type_of, pair)))
    ]
    boundaries = f"inline(CAST({array_of(starmap(boundary_sql, adjacent_columns))} AS {_BOUNDARIES_TYPE}))"
    boundaries_df = drop_matching_rows(comparison).rows.selectExpr(
        *keys, IS_LEFT, boundaries
    )
    left_offset = left_value(_PLACE)
    right_offset = right_value(_PLACE)
    return changed_pairs(
        Comparison(boundaries_df, (*comparison.keys, _BORDER), (_PLACE,), crowded=True)
    ).selectExpr(
        *keys,
        f"if({left_offset} > {right_offset}, {_BORDER}.first, {_BORDER}.second) AS from_column",
        f"if({left_offset} > {right_offset}, {_BORDER}.second, {_BORDER}.first) AS to_column",
        f"substr({_BORDER}.joined, least({left_offset}, {right_offset}) + 1, abs({left_offset} - {right_offset})) AS moved_text",
    )


def diff_json_column(comparison: Comparison, column: str) -> DataFrame:
    """Return the added, removed and changed leaves of a JSON column, for keys with one document per side."""
    keys = quote_identifiers(comparison.keys)
    leaves = changed_leaves(*exprs(left_value(column), right_value(column)))
    diff_type = Labels().marker("left_kind IS NOT NULL", "right_kind IS NOT NULL")
    return (
        unambiguous_changes(comparison.only(column))
        .select(*keys, F.inline(leaves))
        .selectExpr(
            *keys, "json_path", f"{diff_type} AS diff_type", "left_kind", "right_kind"
        )
    )


def diff_collection_elements(
    comparison: Comparison,
    array_columns: Sequence[str] = (),
    map_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the added, removed and changed array elements and map entries, for keys with one row per side.

    Arrays are compared as sets, ignoring null elements. A null array or map is treated as empty. ``element`` is
    the array element or map key; ``left_value`` and ``right_value`` are the map values.
    """
    diff_exprs = [
        _array_diff_sql(name, comparison.type_of(name)) for name in array_columns
    ]
    diff_exprs += [
        _map_diff_sql(name, comparison.type_of(name)) for name in map_columns
    ]
    pairs_df = unambiguous_changes(comparison.only(*array_columns, *map_columns))
    return pairs_df.selectExpr(
        *quote_identifiers(comparison.keys), f"inline(concat({', '.join(diff_exprs)}))"
    )


def _change_struct_sql(
    name: str,
    element: str,
    diff_type: str,
    left: str = "string(NULL)",
    right: str = "string(NULL)",
) -> str:
    return f"""struct({literal(name)} AS column_name, {element} AS element, {diff_type} AS diff_type,
        {left} AS left_value, {right} AS right_value)"""


def _array_diff_sql(name: str, array_type: ArrayType) -> str:
    left, right = (
        f"array_compact(coalesce({side_value(name)}, array()))"
        for side_value in (left_value, right_value)
    )
    element = as_text("item", array_type.elementType)
    removed = f"transform(array_except({left}, {right}), item -> {_change_struct_sql(name, element, literal(Labels.deleted))})"
    added = f"transform(array_except({right}, {left}), item -> {_change_struct_sql(name, element, literal(Labels.inserted))})"
    return f"concat({removed}, {added})"


def _map_diff_sql(name: str, entries_type: ArrayType) -> str:
    """Build SQL to diff a map column, comparing whole entries to distinguish null values from missing keys."""
    key_type, value_type = (field.dataType for field in entries_type.elementType)
    left, right = (
        f"map_from_entries(transform(coalesce({side_value(name)}, array()), entry -> struct(entry.key, entry)))"
        for side_value in (left_value, right_value)
    )
    change_struct = _change_struct_sql(
        name,
        as_text("name", key_type),
        Labels().marker("old IS NOT NULL", "new IS NOT NULL"),
        as_text("old.value", value_type),
        as_text("new.value", value_type),
    )
    zipped = f"map_zip_with({left}, {right}, (name, old, new) -> if(old <=> new, NULL, {change_struct}))"
    return f"array_compact(map_values({zipped}))"
