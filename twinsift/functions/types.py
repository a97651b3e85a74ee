"""Type coercion for comparing columns whose data types differ between the two sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from twinsift.functions.names import quote_identifier

# Decimal precision needed to hold every value of an integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_DIGITS = 38
# Ordered from narrowest to widest.
_TEMPORAL_TYPES = (DateType(), TimestampNTZType(), TimestampType())


class IncomparableTypes(TypeError):
    """Raised when a column has incompatible types on the two sides."""


def common_type(left: DataType, right: DataType) -> DataType:
    """Return the narrowest type that both sides can be cast to.

    Numeric types are widened, dates are promoted to timestamps, and a scalar compared with a string is cast to
    string. Spark's implicit coercion would parse the string instead, and fail on the first non-numeric value. The
    only precision loss is a decimal being rounded to the nearest double when compared with a floating-point number.
    """
    dtypes = (left, right)
    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if all(isinstance(dtype, NumericType) for dtype in dtypes) and (
        numeric_type := _common_numeric_type(left, right)
    ):
        return numeric_type
    if all(dtype in _TEMPORAL_TYPES for dtype in dtypes):
        return max(dtypes, key=_TEMPORAL_TYPES.index)
    if all(isinstance(dtype, AtomicType) for dtype in dtypes) and any(
        map(is_text, dtypes)
    ):
        return StringType()
    if all(isinstance(dtype, ArrayType) for dtype in dtypes):
        return ArrayType(common_type(left.elementType, right.elementType))
    if all(isinstance(dtype, MapType) for dtype in dtypes):
        key_type = common_type(left.keyType, right.keyType)
        return MapType(key_type, common_type(left.valueType, right.valueType))
    if (
        all(isinstance(dtype, StructType) for dtype in dtypes)
        and left.names == right.names
    ):
        field_pairs = zip(left, right)
        return StructType(
            [
                StructField(a.name, common_type(a.dataType, b.dataType))
                for a, b in field_pairs
            ]
        )
    raise IncomparableTypes(
        f"{left.simpleString()} cannot be compared with {right.simpleString()}"
    )


def _common_numeric_type(left: NumericType, right: NumericType) -> NumericType | None:
    dtypes = (left, right)
    if any(map(is_floating, dtypes)):
        return None if LongType() in dtypes else DoubleType()
    if all(dtype in _INTEGER_DIGITS for dtype in dtypes):
        return max(dtypes, key=_INTEGER_DIGITS.get)
    decimal_types = [
        DecimalType(_INTEGER_DIGITS[dtype]) if dtype in _INTEGER_DIGITS else dtype
        for dtype in dtypes
    ]
    scale = max(dtype.scale for dtype in decimal_types)
    precision = max(dtype.precision - dtype.scale for dtype in decimal_types) + scale
    return DecimalType(precision, scale) if precision <= _MAX_DECIMAL_DIGITS else None


def cast_for_comparison(
    value: Column, source_type: DataType, other_type: DataType
) -> Column:
    """Cast a value of ``source_type`` so that it can be compared with values of ``other_type``.

    The target is their ``common_type``, unless no numeric type can represent both, as with bigint and double.
    Those are formatted as canonical strings, which are equal if and only if the numbers are.
    """
    if not all(
        isinstance(dtype, NumericType) for dtype in (source_type, other_type)
    ) or _common_numeric_type(source_type, other_type):
        return value.cast(common_type(source_type, other_type))
    if is_floating(source_type):
        value = value.cast("double")
        is_exact_long = (
            (value == F.rint(value)) & (value >= -(2.0**63)) & (value < 2.0**63)
        )
        return F.when(is_exact_long, value.try_cast("long").cast("string")).otherwise(
            value.cast("string")
        )
    text = value.try_cast("string")
    return (
        F.regexp_replace(text, r"\.?0*$", "")
        if isinstance(source_type, DecimalType) and source_type.scale
        else text
    )


def is_text(data_type: DataType) -> bool:
    """Return whether the type is a string, in any collation."""
    return isinstance(data_type, StringType)


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point, and so can hold NaN and infinity."""
    return isinstance(data_type, (FloatType, DoubleType))


def is_temporal(data_type: DataType) -> bool:
    """Return whether the type is a date or a timestamp."""
    return data_type in _TEMPORAL_TYPES


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark can group, sort and exactly compare values of the type without conversion."""
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    if is_text(data_type):
        return data_type == StringType()
    return not isinstance(data_type, (MapType, VariantType))


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert a value to a form that Spark can group, sort and exactly compare.

    Maps become arrays of entries sorted by key, variants become JSON strings, and strings get the default collation.
    """
    if is_comparable(data_type):
        return value
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(to_comparable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, VariantType):
        return F.to_json(value)
    return value.cast(StringType())


def with_comparable_types(df: DataFrame) -> DataFrame:
    """Apply ``to_comparable`` to every column that is not already comparable."""
    converted_columns = {
        field.name: to_comparable(F.col(quote_identifier(field.name)), field.dataType)
        for field in df.schema
        if not is_comparable(field.dataType)
    }
    return df.withColumns(converted_columns) if converted_columns else df


def require_same_types(incoming_df: DataFrame, stored_df: DataFrame) -> None:
    """Raise ``IncomparableTypes`` if any column of ``stored_df`` has a different type in ``incoming_df``."""
    for field in stored_df.schema:
        expected = field.dataType.simpleString()
        actual = incoming_df.schema[field.name].dataType.simpleString()
        if expected != actual:
            raise IncomparableTypes(
                f"Column {field.name} arrives as {actual}, but is stored as {expected}"
            )


def as_text(value: str, data_type: DataType) -> str:
    """Return SQL that serializes a comparable value to a string, such that distinct values stay distinct."""
    if isinstance(data_type, (ArrayType, StructType)):
        return f"to_json({value})"
    return (
        f"hex({value})"
        if isinstance(data_type, BinaryType)
        else f"CAST({value} AS string)"
    )
