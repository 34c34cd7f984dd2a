"""Parsers for weather values exported as text with units (``41 °F``, ``7 mph``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First unsigned decimal number: a digit, or a point before one, then all digits
# that follow with at most one point. A sign and an exponent are not part of it.
UNSIGNED_DECIMAL = r"((?=\.?\d)\d*\.?\d*)"

# First number with an optional leading minus sign and an optional fraction.
SIGNED_DECIMAL = r"(-?\d+(\.\d+)?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(text: Column | str) -> Column:
    """Join every ASCII digit of ``text`` and read it as an integer.

    Signs and decimal points are ignored (``-4 °F`` -> 4, ``29.92 in`` -> 2992);
    text without digits gives NULL.
    """
    digits = F.regexp_replace(_col(text), r"[^0-9]", "")
    return digits.try_cast("bigint")


def first_unsigned_decimal(text: Column | str) -> Column:
    """First unsigned decimal number in ``text`` as a double (``-1.5e3`` -> 1.5)."""
    return F.regexp_extract(_col(text), UNSIGNED_DECIMAL, 1).try_cast("double")


def signed_decimal(text: Column | str) -> Column:
    """First signed decimal number in ``text`` as a double (``-4 °F`` -> -4.0)."""
    return F.regexp_extract(_col(text), SIGNED_DECIMAL, 1).try_cast("double")


def is_missing_text(text: Column | str, markers: list[str]) -> Column:
    """True when ``text`` is NULL, blank, or (trimmed) one of ``markers``."""
    c = _col(text)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return c.isNull() | (trimmed == F.lit("")) | trimmed.isin(markers)
