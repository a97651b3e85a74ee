"""128-bit row digests, which let count-only jobs shuffle 16 bytes instead of the full row.

Rows that compare as equal (null to null, NaN to NaN, -0.0 to 0.0) always have the same digest. Two different rows
collide with a probability of about 2^-128. The hash is not cryptographic: it resists only accidental collisions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, DataType, StructType

from twinsift.functions.names import quote_identifier, working_name

DIGEST_COLUMNS = (working_name("digest_a"), working_name("digest_b"))


def digest_hash_exprs(
    schema: StructType, columns: Iterable[str], salt: int = 0
) -> tuple[str, str]:
    """Build SQL for the two bigint halves of a digest over ``columns``. Different salts give independent digests."""
    hash_args = "".join(
        f", {hash_input}"
        for name in columns
        for hash_input in _null_safe_hash_inputs(
            quote_identifier(name), schema[name].dataType
        )
    )
    return f"xxhash64({2 * salt}{hash_args})", f"xxhash64({2 * salt + 1}{hash_args})"


def digest_select_exprs(schema: StructType, columns: Iterable[str]) -> list[str]:
    """Build SQL that selects the digest over ``columns``, aliased to the names in ``DIGEST_COLUMNS``."""
    return [
        f"{hash_sql} AS {alias}"
        for hash_sql, alias in zip(digest_hash_exprs(schema, columns), DIGEST_COLUMNS)
    ]


def _null_safe_hash_inputs(value_sql: str, data_type: DataType) -> list[str]:
    """Build hash inputs that encode null positions and array lengths, which ``xxhash64`` otherwise ignores."""
    hash_inputs = [f"{value_sql} IS NULL"]
    if isinstance(data_type, StructType):
        for field in data_type:
            hash_inputs += _null_safe_hash_inputs(
                f"{value_sql}.{quote_identifier(field.name)}", field.dataType
            )
    elif isinstance(data_type, ArrayType):
        element_sql = ", ".join(
            _null_safe_hash_inputs("element", data_type.elementType)
        )
        hash_inputs += [
            f"array_size({value_sql})",
            f"transform({value_sql}, element -> struct({element_sql}))",
        ]
    else:
        hash_inputs.append(value_sql)
    return hash_inputs
