"""Brute-force reference implementations, and random edge-case rows for comparing them with the library."""

from __future__ import annotations

import random
from collections.abc import Sequence

from tests.support import INF, NAN, plain

SCHEMA = "k int, a string, b double, c int"
VALUE_COLUMNS = ("a", "b", "c")


def make_edge_case_rows(seed: int, size: int = 60) -> tuple[list[tuple], list[tuple]]:
    """Generate two overlapping lists of rows with nulls, NaN, signed zeros and duplicates.

    One hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)

    def make_row() -> tuple:
        key = 7 if rng.random() < 1 / 3 else rng.choice([None, *range(-3, size // 2)])
        text = rng.choice([None, "", "x", "X", "é"])
        return (
            key,
            text,
            rng.choice([None, NAN, 0.0, -0.0, 1.5, INF]),
            rng.choice([None, 1, 2]),
        )

    shared = [make_row() for _ in range(size // 2)]
    left, right = (shared + [make_row() for _ in range(size // 2)] for _ in range(2))
    return left + left[-5:] + [(None, None, None, None)], right + right[:3]


def get_unmatched_rows(
    left: Sequence[tuple], right: Sequence[tuple]
) -> tuple[set, set]:
    """Return the distinct left-only and right-only rows."""
    left = set(map(plain, left))
    right = set(map(plain, right))
    return left - right, right - left


def pairs(left: set, right: set, width: int = 1) -> list[tuple]:
    """Return the full outer join on the first ``width`` columns, with ``None`` for the missing side."""
    matched = [
        (old, new) for old in left for new in right if old[:width] == new[:width]
    ]
    matched_keys = {old[:width] for old, _ in matched}
    deleted = [(old, None) for old in left if old[:width] not in matched_keys]
    return (
        matched
        + deleted
        + [(None, new) for new in right if new[:width] not in matched_keys]
    )


def changed_pairs(left: Sequence[tuple], right: Sequence[tuple]) -> list[tuple]:
    """Return the (old, new) pairs of changed rows, excluding inserts and deletes."""
    return [
        (old, new)
        for old, new in pairs(*get_unmatched_rows(left, right))
        if old and new
    ]


def build_diff_row(
    old: tuple | None,
    new: tuple | None,
    value_columns: Sequence[str],
    is_equal=lambda name, x, y: x == y,
) -> tuple:
    """Format an (old, new) pair as a diff row. The columns before ``value_columns`` form the key."""
    width = len(old or new) - len(value_columns)
    key = (old or new)[:width]
    nulls = (None,) * len(value_columns)
    value_pairs = list(
        zip(old[width:] if old else nulls, new[width:] if new else nulls)
    )
    changed_columns = "::".join(
        "" if is_equal(name, *pair) else name
        for name, pair in zip(value_columns, value_pairs)
    )
    change_fields = ("C", changed_columns) if old and new else ("D" if old else "I", "")
    return (*change_fields, *key, *(value for pair in value_pairs for value in pair))


def diff(
    left: Sequence[tuple],
    right: Sequence[tuple],
    value_columns: Sequence[str] = VALUE_COLUMNS,
) -> list[tuple]:
    """Return the diff rows for all inserts, deletes and changes."""
    width = len([*left, *right][0]) - len(value_columns)
    return [
        build_diff_row(old, new, value_columns)
        for old, new in pairs(*get_unmatched_rows(left, right), width)
    ]


def spark_order(row: Sequence) -> list[tuple]:
    """Return a sort key that matches Spark's ordering: nulls first, NaN last."""
    return [
        (0, 0) if value is None else (2, 0) if value == "NaN" else (1, value)
        for value in row
    ]


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for col, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[col] + (source_char != target_char),
                    prev_costs[col + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
