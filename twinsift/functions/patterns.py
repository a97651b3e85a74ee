"""Regex matching for column names, using the same Java syntax as Spark's built-in functions.

Python's dialect lacks ``\\Q...\\E`` and ``\\p{Alpha}`` and parses ``[a-z&&[^e]]`` differently, so matching runs in the
active session's JVM.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession


class InvalidPatternError(ValueError):
    """A text is not a regular expression."""


@lru_cache(maxsize=1 << 16)
def matches_whole(pattern: str, name: str) -> bool:
    """Return whether the pattern matches the entire name (case-sensitive)."""
    try:
        return getattr(SparkSession.active()._jvm, "java.util.regex.Pattern").matches(
            pattern, name
        )
    except IllegalArgumentException as error:
        raise InvalidPatternError(
            f"{pattern!r} is not a regular expression: {str(error).splitlines()[0]}"
        ) from None


def validate_patterns(patterns: Iterable[str]) -> None:
    """Raise ``InvalidPatternError`` if any pattern is not a valid regular expression."""
    for pattern in patterns:
        matches_whole(pattern, "")
