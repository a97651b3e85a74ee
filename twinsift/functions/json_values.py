"""Comparison of JSON documents by value.

A document is a valid JSON object with no duplicate keys; any other string is treated as opaque. Spark's built-in
parsers accept trailing text after the closing brace and convert some numbers to doubles, so documents are parsed
in pandas UDFs, in Arrow batches. Callers should first filter out unchanged strings, which are the majority.
"""

import decimal
import json
import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialize this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EXACT_DECIMAL_CONTEXT = decimal.Context(
    prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN
)
_JSON_TYPE_NAMES = {
    str: "string",
    tuple: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def canonical_json(text: Column) -> Column:
    """Return a canonical string, shared by two inputs if and only if they are equal documents or identical strings."""

    @F.pandas_udf("string")
    def canonicalize_udf(texts: pd.Series) -> pd.Series:
        return texts.map(_canonicalize, na_action="ignore")

    return canonicalize_udf(text)


def changed_leaves(left: Column, right: Column) -> Column:
    """Return the JSON Pointers at which two documents differ, with each side's leaf type, or null if it has none.

    A leaf is a scalar, an empty object or an empty array. The result is empty unless both inputs are documents.
    """

    @F.pandas_udf(
        "array<struct<json_path: string, left_kind: string, right_kind: string>>"
    )
    def diff_leaves_udf(left_texts: pd.Series, right_texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(_diff_leaves, left_texts, right_texts)), dtype=object)

    return diff_leaves_udf(left, right)


def _parse_number(digits: str) -> tuple:
    """Return a number's exact value as a string, tagged with a NaN sentinel that no valid document can contain."""
    value = decimal.Decimal(digits)
    return math.nan, str(value.normalize(_EXACT_DECIMAL_CONTEXT)) if value else "0"


def _members(pairs: list) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("Repeated member name")
    return members


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(
            text or "",
            object_pairs_hook=_members,
            parse_int=_parse_number,
            parse_float=_parse_number,
            parse_constant=_reject_constant,
        )
    except (ValueError, ArithmeticError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _canonicalize(text: str) -> str:
    document = _parse_json_object(text)
    return (
        f"opaque {text}" if document is None else json.dumps(document, sort_keys=True)
    )


def _flatten_leaves(document: dict) -> dict[str, tuple]:
    """Map the JSON Pointer of each leaf to its type and serialized value."""
    leaves, stack = {}, [("", document)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, (dict, list)) and node:
            for key, child in (
                node.items() if isinstance(node, dict) else enumerate(node)
            ):
                stack.append(
                    (f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}", child)
                )
        elif path:
            leaves[path] = (_JSON_TYPE_NAMES[type(node)], json.dumps(node))
    return leaves


def _diff_leaves(left_text: str | None, right_text: str | None) -> list[dict]:
    documents = _parse_json_object(left_text), _parse_json_object(right_text)
    if None in documents:
        return []
    left_leaves, right_leaves = map(_flatten_leaves, documents)
    missing_leaf = (None, None)
    return [
        {
            "json_path": path.encode("utf-8", "backslashreplace").decode("utf-8"),
            "left_kind": left_leaves.get(path, missing_leaf)[0],
            "right_kind": right_leaves.get(path, missing_leaf)[0],
        }
        for path in sorted(left_leaves | right_leaves)
        if left_leaves.get(path) != right_leaves.get(path)
    ]
