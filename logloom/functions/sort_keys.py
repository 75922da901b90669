"""Reversible, order-preserving binary encodings for orderable scalar types.

Min/max statistics of differently typed columns can then be stored in one column and merged with a
plain ``min`` or ``max``, without knowing their types. Widening a type does not change its keys.
"""

from __future__ import annotations

from collections.abc import Callable
from string import digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

_SIGN_BIT, _OTHER_BITS = -(2**63), 2**63 - 1
_DECIMAL_DIGITS = 38
_SECONDS_TYPE = "decimal(20,6)"


class _Encoding(NamedTuple):
    """An encoder/decoder pair. The result of ``decode`` must be cast to the original type."""

    encode: Callable[[Column], Column]
    decode: Callable[[Column], Column]

    def via(
        self, to_base: Callable[[Column], Column], from_base: Callable[[Column], Column]
    ) -> _Encoding:
        """Derive an encoding for another type from an order-preserving conversion to this one."""
        encode, decode = self
        return _Encoding(
            lambda value: encode(to_base(value)), lambda key: from_base(decode(key))
        )


def _encode_integer(value: Column) -> Column:
    return F.unhex(F.lpad(F.hex(value.cast("bigint").bitwiseXOR(_SIGN_BIT)), 16, "0"))


def _decode_integer(key: Column) -> Column:
    return F.conv(F.hex(key), 16, -10).cast("bigint").bitwiseXOR(_SIGN_BIT)


def _call_double_method(method_name: str, argument: Column) -> Column:
    return F.java_method(F.lit("java.lang.Double"), F.lit(method_name), argument)


def _flip_bits_if_negative(bits: Column) -> Column:
    return bits.bitwiseXOR(F.shiftright(bits, 63).bitwiseAND(_OTHER_BITS))


def _double_to_sortable_long(value: Column) -> Column:
    bits = _call_double_method("doubleToLongBits", value.cast("double")).cast("bigint")
    return _flip_bits_if_negative(bits)


def _sortable_long_to_double(rank: Column) -> Column:
    return _call_double_method("longBitsToDouble", _flip_bits_if_negative(rank)).cast(
        "double"
    )


def _complement_if_negative(decimal_string: Column) -> Column:
    complement = F.translate(decimal_string, digits, digits[::-1])
    return F.when(decimal_string.startswith("-"), complement).otherwise(decimal_string)


def _decimal_to_sortable_string(value: Column) -> Column:
    """Encode a decimal as a sortable string: a sign and 38 digits on each side of the point."""
    # Read the sign from the string, because abs() and comparisons can round the widest decimals.
    formatted = F.format_number(value, _DECIMAL_DIGITS)
    sign = F.when(formatted.startswith("-"), "-").otherwise("0")
    padded = F.lpad(F.translate(formatted, "-,", ""), 2 * _DECIMAL_DIGITS + 1, "0")
    return _complement_if_negative(F.concat(sign, padded))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


_BYTES = _Encoding(lambda value: value.cast("binary"), lambda key: key)
_INTEGER = _Encoding(_encode_integer, _decode_integer)
_DECIMAL = _BYTES.via(
    _decimal_to_sortable_string, lambda key: _complement_if_negative(key.cast("string"))
)
_DURATION = _DECIMAL.via(
    lambda interval: interval.cast("interval second").cast(_SECONDS_TYPE),
    lambda seconds: seconds.cast(_SECONDS_TYPE).cast("interval second"),
)
_ENCODINGS = {
    (IntegralType, BooleanType, YearMonthIntervalType): _INTEGER,
    (FloatType, DoubleType): _INTEGER.via(
        _double_to_sortable_long, _sortable_long_to_double
    ),
    DecimalType: _DECIMAL,
    DateType: _INTEGER.via(
        F.unix_date, lambda days: F.date_from_unix_date(days.cast("int"))
    ),
    TimestampType: _INTEGER.via(F.unix_micros, F.timestamp_micros),
    TimestampNTZType: _DURATION.via(
        lambda ts: ts - _epoch_ntz(), lambda interval: _epoch_ntz() + interval
    ),
    DayTimeIntervalType: _DURATION,
    (StringType, BinaryType): _BYTES,
}


def has_sort_key(data_type: DataType) -> bool:
    """Check whether a type is an orderable scalar. Arrays, maps and structs have no sort key."""
    return isinstance(data_type, tuple(_ENCODINGS))


def _get_encoding(data_type: DataType) -> _Encoding:
    for supported_types, encoding in _ENCODINGS.items():
        if isinstance(data_type, supported_types):
            return encoding
    raise ValueError(f"Values of the type {data_type.simpleString()} have no sort key")


def encode_sort_key(value: Column, data_type: DataType) -> Column:
    """Encode a value as bytes, preserving nulls. Strings sort by code point and NaN sorts last."""
    return F.when(value.isNotNull(), _get_encoding(data_type).encode(value))


def decode_sort_key(key: Column, data_type: DataType) -> Column:
    """Recover the exact value that was passed to ``encode_sort_key``."""
    return F.when(key.isNotNull(), _get_encoding(data_type).decode(key).cast(data_type))
