"""Text normalization and change classification. Lengths and positions are measured in code points."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from twinsift.functions.names import literal

_WHITESPACE = r"[ \t\r\n]+"
_NON_ASCII = r"[^\x00-\x7F]"


def fold_case_and_whitespace(text: Column) -> Column:
    """Lowercase the text, then collapse and trim its whitespace. Return null if the result is empty."""
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(text), _WHITESPACE, " ")), F.lit("")
    )


def normalize_text(text: Column) -> Column:
    """Apply ``fold_case_and_whitespace``, then Unicode NFC normalization.

    Spark has no built-in NFC function, so that step runs in a pandas UDF, and only for non-ASCII text.
    """

    @F.pandas_udf(StringType())
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    is_ascii = F.octet_length(text) == F.length(text)
    return F.coalesce(
        normalize_nfc(F.when(~is_ascii, fold_case_and_whitespace(text))),
        fold_case_and_whitespace(text),
    )


def text_change_kind(left: str, right: str) -> str:
    """Return SQL that classifies a text change as blank, spacing, case, truncated, encoding (to ``?``) or other."""
    whitespace = literal(_WHITESPACE)
    non_ascii = literal(_NON_ASCII)
    return f"""CASE
        WHEN coalesce({left}, '') = '' OR coalesce({right}, '') = '' THEN 'blank'
        WHEN regexp_replace({left}, {whitespace}, '') = regexp_replace({right}, {whitespace}, '') THEN 'spacing'
        WHEN lower({left}) = lower({right}) THEN 'case'
        WHEN startswith({left}, {right}) THEN 'truncated'
        WHEN regexp_replace({left}, {non_ascii}, '?') = {right} THEN 'encoding'
        ELSE 'other' END"""


def common_prefix_length(left: str, right: str) -> str:
    """Return SQL for the length of the longest common prefix of two strings, or null if either is null.

    Uses binary search, so strings of any length need at most 31 comparisons.
    """
    min_length = f"least(length({left}), length({right}))"
    next_length = "(shared + shiftleft(1, bit))"
    prefix_matches = f"{next_length} <= {min_length} AND substr({left}, 1, {next_length}) = substr({right}, 1, {next_length})"
    bits = f"sequence(length(bin({min_length})) - 1, 0, -1)"
    binary_search = f"aggregate({bits}, 0, (shared, bit) -> if({prefix_matches}, {next_length}, shared))"
    return f"if({left} IS NULL OR {right} IS NULL, NULL, {binary_search})"
