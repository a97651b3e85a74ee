"""Schema validation that checks column names to determine whether two tables are comparable, without reading rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from twinsift.functions.names import NAME_SEPARATOR
from twinsift.operators.rules import Rules

# Established schema error messages, in the order the checks run.
DUPLICATE_COLUMNS = "The datasets have duplicate columns."
COLUMN_COUNT = "The number of columns doesn't match."
NO_COLUMNS = "The schema must not be empty"
DIFFERENT_COLUMNS = "The datasets do not have the same schema."
UNKNOWN_KEYS = "Some pk columns do not exist"
KEY_IS_DIFF_COLUMN = "The pk columns must not contain the diffType column name"
KEY_IS_CHANGED_COLUMN = (
    "The pk columns must not contain the changed columns column name"
)
CASE_CLASH = "Some column names differ only by case."
OUTPUT_CLASH = "The diff would have several columns of one name."


@dataclass(frozen=True)
class SchemaProblem:
    """A schema validation failure: one of the predefined summaries, plus the affected columns."""

    summary: str
    detail: str = ""

    @property
    def message(self) -> str:
        """The summary, followed by the affected columns."""
        return f"{self.summary}\n{self.detail}" if self.detail else self.summary


class SchemaMismatch(ValueError):
    """Raised when the column names of two tables are incompatible with each other or with the keys."""

    def __init__(self, problem: SchemaProblem) -> None:
        super().__init__(problem.message)
        self.problem = problem


def validate(
    left_columns: Sequence[str], right_columns: Sequence[str], rules: Rules
) -> None:
    """Raise ``SchemaMismatch`` if ``schema_problem`` finds a problem."""
    if problem := schema_problem(left_columns, right_columns, rules):
        raise SchemaMismatch(problem)


def schema_problem(
    left_columns: Sequence[str], right_columns: Sequence[str], rules: Rules
) -> SchemaProblem | None:
    """Return the first problem with the non-excluded columns, or ``None``. Column order and case matter."""
    return next(
        _find_schema_problems(
            rules.kept(left_columns), rules.kept(right_columns), rules
        ),
        None,
    )


def _find_schema_problems(
    left: list[str], right: list[str], rules: Rules
) -> Iterator[SchemaProblem]:
    column_details = "\n".join(
        f"{side} column names ({len(names)}): {NAME_SEPARATOR.join(names)}"
        for side, names in (("Left", left), ("Right", right))
    )
    schema_checks = {
        DUPLICATE_COLUMNS: _find_duplicates(left) or _find_duplicates(right),
        COLUMN_COUNT: len(left) != len(right),
        NO_COLUMNS: not left,
        DIFFERENT_COLUMNS: left != right,
    }
    for summary, failed in schema_checks.items():
        if failed:
            yield SchemaProblem(summary, column_details if left or right else "")

    labels = rules.labels
    keys, values = rules.keys_and_values(left)
    invalid_columns = {
        UNKNOWN_KEYS: list(Counter(keys) - Counter(left)),
        KEY_IS_DIFF_COLUMN: [name for name in keys if name == labels.diff_column],
        KEY_IS_CHANGED_COLUMN: [name for name in keys if name == labels.changed_column],
        CASE_CLASH: _find_duplicates([name.lower() for name in left]),
        OUTPUT_CLASH: _find_duplicates(
            [name.lower() for name in labels.output_columns(keys, values)]
        ),
    }
    for summary, names in invalid_columns.items():
        if names:
            yield SchemaProblem(
                summary,
                f"Concerns {', '.join(names)}; columns: {NAME_SEPARATOR.join(left)}",
            )


def _find_duplicates(names: Sequence[str]) -> list[str]:
    return [name for name, count in Counter(names).items() if count > 1]
