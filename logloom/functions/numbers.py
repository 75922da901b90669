"""Strict parsing and formatting of integers and IPv4 addresses, and exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import is_full_match

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_OCTET_SHIFTS = (24, 16, 8, 0)


def parse_integer(text: Column, signs: str = "") -> Column:
    """Parse 1 to 18 ASCII digits with an optional sign from ``signs``, or return null if invalid.

    An 18-digit number always fits in 64 bits, as does the difference of two such numbers.
    """
    sign_pattern = f"[{signs}]?" if signs else ""
    return F.when(
        is_full_match(text, sign_pattern + "[0-9]{1,18}"), text.try_cast("bigint")
    )


def parse_address(text: Column) -> Column:
    """Parse a dotted IPv4 address into an unsigned 32-bit integer, or return null if invalid."""
    octets = (
        F.substring_index(F.substring_index(text, ".", index), ".", -1)
        for index in (1, 2, 3, 4)
    )
    address_int = sum(
        F.shiftleft(octet.try_cast("bigint"), shift)
        for octet, shift in zip(octets, _OCTET_SHIFTS)
    )
    return F.when(
        is_full_match(text, rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        address_int,
    )


def format_address(address_int: Column) -> Column:
    """Format an unsigned 32-bit integer as a dotted IPv4 address without leading zeros."""
    dot, modulus = F.lit("."), F.lit(256)
    a, b, c, d = (
        F.pmod(F.shiftright(address_int, shift), modulus) for shift in _OCTET_SHIFTS
    )
    return F.concat(a, dot, b, dot, c, dot, d)


def integer_divide(dividend: Column | int, divisor: Column | int) -> Column:
    """Return the integer quotient. Unlike ``/``, this stays exact beyond 2**53."""
    return F.call_function("div", F.lit(dividend), F.lit(divisor))


def ceil_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide ``dividend`` by ``divisor``, rounding up."""
    return integer_divide(dividend + divisor - 1, divisor)


def widen_to_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to decimal so sums and products don't overflow or lose precision."""
    return value.cast("decimal(19,0)")
