"""Format and parse Hive-style partition folder names such as ``zone=0042``.

Spark's partition discovery would infer that value as the integer 42, and skips or rejects files when the partition
layout is inconsistent. This module keeps partition values as strings and supports mixed layouts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinsift.functions.names import quote_identifier

# The placeholder Spark and Hive use for null or empty partition values, and the characters they escape as %XX.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def partition_folder(column: str, value: str | int | date | None) -> str:
    """Return the folder name that Spark uses for a partition value."""

    def escape(text: str) -> str:
        return _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", text)

    return f"{escape(column)}={_HIVE_DEFAULT_PARTITION if value in (None, '') else escape(str(value))}"


def with_partition_values(
    df: DataFrame, root: str, folders: Iterable[str]
) -> DataFrame:
    """Add a string column for each partition key found in the ``folders`` under ``root``.

    ``df`` must come directly from a file scan, and ``root`` and ``folders`` must be URL-encoded. The partition value
    is null for files whose path lacks the key. A non-null value stored in the file itself takes precedence.
    """
    segments = (
        segment.partition("=") for folder in folders for segment in folder.split("/")
    )
    path = df.metadataColumn("_metadata")["file_path"]
    relative_path = F.substr(path, F.instr(path, f"{root}/") + len(root))
    columns = {}
    for key in dict.fromkeys(
        key for key, separator, _ in segments if key and separator
    ):
        name, value = unquote(unquote(key)), _extract_partition_value(
            f"/{key}=", relative_path
        )
        existing = next(
            (column for column in df.columns if column.lower() == name.lower()), None
        )
        columns[existing or name] = (
            F.coalesce(F.col(quote_identifier(existing)).cast("string"), value)
            if existing
            else value
        )
    return df.withColumns(columns) if columns else df


def _extract_partition_value(prefix: str, path: Column) -> Column:
    """Extract the partition value after ``prefix``, decoding twice to undo URL encoding and partition escaping."""

    def decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    raw_value = F.substring_index(F.substring_index(path, prefix, -1), "/", 1)
    value = F.when(raw_value.contains("%"), decode(decode(raw_value))).otherwise(
        raw_value
    )
    return F.when(
        path.contains(prefix) & ~raw_value.isin("", _HIVE_DEFAULT_PARTITION), value
    )
