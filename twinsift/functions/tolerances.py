"""Absolute, relative and time tolerances for column comparisons."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from typing import Protocol

from pyspark.sql.types import DataType, IntegralType

from twinsift.functions.scalars import is_finite, to_epoch_micros


class Tolerance(Protocol):
    """A rule for treating two unequal column values as a match. All methods take and return SQL expressions."""

    def accepts(self, left: str, right: str, data_type: DataType) -> str:
        """Return a predicate that checks whether the two values are within tolerance."""

    def position(self, value: str, data_type: DataType) -> str:
        """Map the value to a scale on which the tolerance is constant, or to null if it can only match exactly."""

    @property
    def reach(self) -> str:
        """The maximum distance between the positions of matching values, with a margin for floating-point error."""


@dataclass(frozen=True)
class AbsoluteTolerance:
    """Numbers match if they differ by at most ``limit``."""

    limit: Decimal | float

    def __post_init__(self) -> None:
        if not self.limit > 0:
            raise ValueError("An absolute tolerance must be positive")

    def accepts(self, left: str, right: str, data_type: DataType) -> str:
        if isinstance(data_type, IntegralType):
            left = f"CAST({left} AS decimal(20, 0))"
        return f"abs({left} - {right}) <= {self.limit}BD"

    def position(self, value: str, data_type: DataType) -> str:
        return f"if({is_finite(value)}, {value}, NULL)"

    @property
    def reach(self) -> str:
        return f"{2 * self.limit}BD"


@dataclass(frozen=True)
class RelativeTolerance:
    """Finite numbers match if they differ by at most ``limit`` times the larger magnitude."""

    limit: float

    def __post_init__(self) -> None:
        if not 0 < self.limit < 1:
            raise ValueError("A relative tolerance must lie between 0 and 1")

    def accepts(self, left: str, right: str, data_type: DataType) -> str:
        left = f"double({left})"
        right = f"double({right})"
        within_tolerance = f"abs({left} - {right}) <= {self.limit}D * greatest(abs({left}), abs({right}))"
        return f"{is_finite(left)} AND {is_finite(right)} AND {within_tolerance}"

    def position(self, value: str, data_type: DataType) -> str:
        return f"if({is_finite(value)}, ln(abs(double({value}))), NULL)"

    @property
    def reach(self) -> str:
        return f"{max(-2 * math.log1p(-self.limit), 1e-12)}D"


@dataclass(frozen=True)
class TimeTolerance:
    """Dates or timestamps match if they differ by strictly less than ``under``."""

    under: timedelta

    def __post_init__(self) -> None:
        if not self.under > timedelta(0):
            raise ValueError("A time tolerance must be positive")

    def accepts(self, left: str, right: str, data_type: DataType) -> str:
        diff_micros = (
            f"{to_epoch_micros(left, data_type)} - {to_epoch_micros(right, data_type)}"
        )
        return f"abs({diff_micros}) < {self.reach}"

    def position(self, value: str, data_type: DataType) -> str:
        return to_epoch_micros(value, data_type)

    @property
    def reach(self) -> str:
        return f"{self.under // timedelta(microseconds=1)}L"
