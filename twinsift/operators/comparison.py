"""Align two tables into a ``Comparison``, the input to nearly every operator in the library."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from twinsift.functions.digests import DIGEST_COLUMNS, digest_select_exprs
from twinsift.functions.names import (
    all_not_null,
    quote_identifiers,
    quote_identifier,
    working_name,
)
from twinsift.functions.types import (
    IncomparableTypes,
    cast_for_comparison,
    with_comparable_types,
)
from twinsift.operators.rules import Rules
from twinsift.operators.validation import validate

IS_LEFT = working_name("is_left")
SIDE_NAME = f"if({IS_LEFT}, 'left', 'right')"


@dataclass(frozen=True)
class Comparison:
    """The union of both sides, cast to common types, along with its key and value column names.

    Keeping both sides in one DataFrame turns most joins between them into a single aggregation, which shuffles
    once, treats nulls as equal and combines duplicate rows before the shuffle.

    Attributes:
        rows: DataFrame with the key columns, the value columns and the ``IS_LEFT`` flag.
        keys: Columns that identify a row.
        values: Non-key columns to compare.
        crowded: Whether any key may be skewed, with too many rows for one task. With ``None``, operators detect
            skew as needed. Set to ``False`` to skip detection when keys are known to be nearly unique.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    values: tuple[str, ...]
    crowded: bool | None = None

    @classmethod
    def of(
        cls, left: DataFrame, right: DataFrame, rules: Rules = Rules()
    ) -> Comparison:
        """Validate and align two tables. Raises ``SchemaMismatch`` or ``IncomparableTypes``."""
        validate(left.columns, right.columns, rules)
        return cls.of_columns(left, right, *rules.keys_and_values(left.columns))

    @classmethod
    def of_shared_columns(
        cls, left: DataFrame, right: DataFrame, rules: Rules = Rules()
    ) -> Comparison:
        """Like ``of``, but tolerate schema drift by keeping only the shared columns, in the left table's order."""
        right_columns = set(right.columns)
        shared_columns = quote_identifiers(
            name for name in left.columns if name in right_columns
        )
        return cls.of(
            left.selectExpr(*shared_columns), right.selectExpr(*shared_columns), rules
        )

    @classmethod
    def of_columns(
        cls,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        values: Sequence[str],
    ) -> Comparison:
        """Align two tables on the given columns, ignoring all others."""
        columns = (*keys, *values)
        combined_df = _align_schema(left, right, columns, is_left=True).union(
            _align_schema(right, left, columns, is_left=False)
        )
        return cls(combined_df, tuple(keys), tuple(values))

    @property
    def columns(self) -> tuple[str, ...]:
        """The key columns followed by the value columns."""
        return self.keys + self.values

    def type_of(self, name: str) -> DataType:
        """Return the data type used to compare a column."""
        return self.rows.schema[name].dataType

    def with_rows(self, df: DataFrame) -> Comparison:
        """Return a copy of this comparison backed by ``df``, which holds some or all of its rows."""
        return replace(self, rows=df)

    def where(self, condition: Column | str) -> Comparison:
        """Filter both sides by a condition."""
        return self.with_rows(self.rows.where(condition))

    def without_null_keys(self) -> Comparison:
        """Drop rows with a null in any key column."""
        return self.where(all_not_null(self.keys))

    def only(self, *values: str) -> Comparison:
        """Restrict the comparison to the keys and the given value columns."""
        selected_df = self.rows.selectExpr(
            *quote_identifiers(self.keys + values), IS_LEFT
        )
        return replace(self, rows=selected_df, values=values)

    def keyed_by(self, *keys: str) -> Comparison:
        """Use the given columns as the key and all remaining columns as values."""
        return Comparison(
            self.rows, keys, tuple(name for name in self.columns if name not in keys)
        )

    def with_values(self, value_exprs: Mapping[str, Column]) -> Comparison:
        """Replace or add value columns on both sides."""
        new_columns = tuple(name for name in value_exprs if name not in self.columns)
        return replace(
            self,
            rows=self.rows.withColumns(dict(value_exprs)),
            values=self.values + new_columns,
        )

    def digested(self, keep: Sequence[str] = ()) -> Comparison:
        """Replace the value columns not in ``keep`` with a hash digest that still distinguishes rows."""
        retained_columns = tuple(name for name in self.values if name in keep)
        hashed_columns = [name for name in self.values if name not in keep]
        if not hashed_columns:
            return self
        digest_exprs = digest_select_exprs(self.rows.schema, hashed_columns)
        hashed_df = self.rows.selectExpr(
            *quote_identifiers(self.keys + retained_columns), *digest_exprs, IS_LEFT
        )
        return replace(self, rows=hashed_df, values=retained_columns + DIGEST_COLUMNS)


def _align_schema(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str], is_left: bool
) -> DataFrame:
    casts = {}
    for name in columns:
        source_type = df.schema[name].dataType
        other_type = other_df.schema[name].dataType
        try:
            if source_type != other_type:
                casts[name] = cast_for_comparison(
                    F.col(quote_identifier(name)), source_type, other_type
                )
        except IncomparableTypes as error:
            raise IncomparableTypes(f"Column {name}: {error}") from None
    selected_df = df.selectExpr(
        *quote_identifiers(dict.fromkeys(columns)), f"{is_left} AS {IS_LEFT}"
    )
    return with_comparable_types(
        selected_df.withColumns(casts) if casts else selected_df
    )
