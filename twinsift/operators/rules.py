"""Comparison settings: keys, column exclusions and output labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from twinsift.functions.names import literal
from twinsift.functions.patterns import matches_whole


@dataclass(frozen=True)
class Labels:
    """Column names and diff type markers of a row diff. The defaults match the established output format."""

    diff_column: str = "diff_type"
    changed_column: str = "changed_columns"
    left_prefix: str = "left"
    right_prefix: str = "right"
    inserted: str = "I"
    deleted: str = "D"
    changed: str = "C"

    def side_columns(self, name: str) -> tuple[str, str]:
        """Return the output column names for a compared column's left and right values."""
        return f"{self.left_prefix}_{name}", f"{self.right_prefix}_{name}"

    def output_columns(self, keys: Sequence[str], values: Sequence[str]) -> list[str]:
        """Return all output column names of a diff, in order."""
        prefixed_columns = [
            column for name in values for column in self.side_columns(name)
        ]
        return [self.diff_column, self.changed_column, *keys, *prefixed_columns]

    def marker(self, has_left: str, has_right: str) -> str:
        """Build the SQL for the diff type marker from predicates that test whether each side is present."""
        one_sided_sql = (
            f"if({has_left}, {literal(self.deleted)}, {literal(self.inserted)})"
        )
        return f"if(({has_left}) AND ({has_right}), {literal(self.changed)}, {one_sided_sql})"


@dataclass(frozen=True)
class Rules:
    """Settings for comparing the two sides of a dataset.

    Attributes:
        keys: Columns that identify a row. Null and duplicate keys are allowed. If empty, the whole row is the key.
        exclude: Exact names of columns to exclude; they may be missing from either side.
        exclude_patterns: Java regular expressions; a column is excluded if one fully matches its name.
        labels: Column names and markers of the diff output.
    """

    keys: Sequence[str] = ()
    exclude: Sequence[str] = ()
    exclude_patterns: Sequence[str] = ()
    labels: Labels = Labels()

    def __post_init__(self) -> None:
        for names in (self.keys, self.exclude, self.exclude_patterns):
            if isinstance(names, str):
                raise TypeError(
                    f"Expected a list of names, not the single text {names!r}"
                )

    def ignores(self, name: str) -> bool:
        """Return whether a column is excluded by name or by pattern."""
        return name in self.exclude or any(
            matches_whole(pattern, name) for pattern in self.exclude_patterns
        )

    def kept(self, columns: Iterable[str]) -> list[str]:
        """Return the columns that are not excluded."""
        return [name for name in columns if not self.ignores(name)]

    def keys_and_values(self, columns: Iterable[str]) -> tuple[list[str], list[str]]:
        """Split the non-excluded columns into keys (in configured order) and values (in table order)."""
        included_columns = self.kept(columns)
        keys = list(self.keys or included_columns)
        return keys, [name for name in included_columns if name not in keys]
