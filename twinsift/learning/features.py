"""Features for tree models, based only on column types. Each is a SQL expression that yields a finite double."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DataType, NumericType

from twinsift.functions.pairs import differs, left_value, right_value
from twinsift.functions.scalars import to_epoch_micros
from twinsift.functions.text import text_change_kind
from twinsift.functions.types import is_temporal, is_text


def _encode_numeric(value: str) -> str:
    """Clamp to a finite range, mapping null to the minimum and NaN to the maximum so one split can isolate either."""
    return f"least(greatest(double({value}), -1e30), 1e30)"


def _encode_categorical(value: str) -> str:
    """Hash-encode a categorical value. Trees can isolate individual values, and no vocabulary has to be built."""
    return f"double(pmod(xxhash64({value}), 1000003))"


def value_feature(value: str, data_type: DataType) -> str:
    """Encode a value of any type as a single feature."""
    if isinstance(data_type, (NumericType, BooleanType)):
        return _encode_numeric(value)
    return (
        _encode_numeric(to_epoch_micros(value, data_type))
        if is_temporal(data_type)
        else _encode_categorical(value)
    )


def change_features(name: str, data_type: DataType) -> list[str]:
    """Build features for one column of a pair: change status, left value, and the magnitude or kind of change."""
    left, right = left_value(name), right_value(name)
    features = [
        f"double(if({differs(name)}, if({right} IS NULL, 3, if({left} IS NULL, 2, 1)), 0))",
        value_feature(left, data_type),
    ]
    if isinstance(data_type, NumericType):
        abs_diff = f"abs(double({right}) - double({left}))"
        features += map(
            _encode_numeric, [abs_diff, f"try_divide({abs_diff}, abs(double({left})))"]
        )
    elif is_temporal(data_type):
        features.append(
            _encode_numeric(
                f"abs({to_epoch_micros(right, data_type)} - {to_epoch_micros(left, data_type)})"
            )
        )
    elif is_text(data_type):
        change_kind = f"if({differs(name)}, {text_change_kind(left, right)}, NULL)"
        features += [
            _encode_categorical(change_kind),
            _encode_numeric(f"length({right}) - length({left})"),
        ]
    return features
