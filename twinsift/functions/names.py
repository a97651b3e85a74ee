"""Safe use of arbitrary column names in Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SEPARATOR = "::"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling any dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def literal(text: str) -> str:
    """Build a SQL string literal. Braces are also escaped to stop Spark from substituting ``${variables}``."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def all_not_null(names: Iterable[str]) -> str:
    """Build a SQL predicate that is true when all the named columns are non-null."""
    return (
        f"({' AND '.join(f'{name} IS NOT NULL' for name in quote_identifiers(names))})"
    )


def struct_of(names: Iterable[str]) -> str:
    """Build SQL for a struct of the named columns."""
    return f"struct({', '.join(quote_identifiers(names))})"


def array_of(elements: Iterable[str]) -> str:
    """Build SQL for an array of SQL expressions."""
    return f"array({', '.join(elements)})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to ``Column`` objects, for methods that have no ``selectExpr`` equivalent."""
    return [F.expr(expression) for expression in expressions]


def working_name(purpose: str) -> str:
    """Return an internal column name, prefixed to avoid collisions with the caller's columns."""
    return f"_sift_{purpose}"
