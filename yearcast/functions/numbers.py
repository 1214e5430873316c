"""Numeric column expressions that must agree bit for bit across engines.

All helpers return Catalyst expressions, so they stay inside whole-stage code
generation; none of them runs Python per row.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction and an
# optional e/E exponent. NaN, Infinity, hexadecimal and type suffixes are not numbers.
DECIMAL_NUMBER = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# Veltkamp's splitting constant 2**27 + 1: splits a double into two halves of at
# most 26 significant bits each, so that products with small integers are exact.
_SPLITTER = 134217729.0
_TWO_POW_52 = 4503599627370496.0


def double_text(col: Column) -> Column:
    """Java-style text of a double: `2.0`, `24.0`, `1.0E7`, `1.0E-4`.

    Spark's cast prints doubles the way the JVM's `Double.toString` does, which is the
    text the model store embeds in saved-model names and the reports use as bucket labels.
    """
    return col.cast("double").cast("string")


def round_half_away(col: Column, scale: int) -> Column:
    """Round to `scale` decimals, halves away from zero, on the exact binary value.

    `F.round` rounds the shortest decimal text of a double, so 1.00005 (stored as
    1.0000499999...) would round up. Here the decision is exact: with c = 2 * 10**scale,
    the result is floor((floor(|x| * c) + 1) / 2) / 10**scale, where floor(|x| * c) is
    taken on the exact product. Dekker's error-free product gives |x| * c = p + err with
    p the rounded product; only an integral p can hide a fraction, and err's sign settles it.
    """
    if not 0 <= scale <= 7:
        raise ValueError("scale must lie in 0..7 so that 2 * 10**scale has at most 26 bits")
    c = 2.0 * 10**scale
    x = col.cast("double")
    a = F.abs(x)
    p = a * F.lit(c)
    t = a * F.lit(_SPLITTER)
    hi = t - (t - a)
    lo = a - hi
    err = (hi * F.lit(c) - p) + lo * F.lit(c)
    p_floor = F.floor(p).cast("double")
    exact_floor = F.when((p == p_floor) & (err < 0), p_floor - 1.0).otherwise(p_floor)
    units = F.floor((exact_floor + 1.0) / 2.0).cast("double")
    rounded = F.signum(x) * units / F.lit(float(10**scale))
    # Beyond 2**52 every double is integral at this scale, and NaN or infinity stay as they are.
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x) | (a * F.lit(float(10**scale)) >= F.lit(_TWO_POW_52)), x)
        .otherwise(rounded + F.lit(0.0))
    )


@functools.cache
def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, from the Unicode database."""
    digits = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.decimal(d)) for d in digits)


def parse_plain_int(col: Column) -> Column:
    """A typed integer: optional sign and decimal digits of any script, nothing else.

    Returns the value as int when it lies in the 32-bit range, else null. Spaces, decimal
    points, thousands separators and empty text give null.
    """
    text = col.cast("string")
    digits, values = _decimal_digit_tables()
    ascii_text = F.translate(text, digits, values)
    unpadded = F.regexp_replace(ascii_text, r"^([+-]?)0+(?=[0-9])", "$1")
    as_long = unpadded.try_cast("bigint")
    return (
        F.when(
            text.rlike(r"^[+-]?\p{Nd}+\z")
            & ascii_text.rlike(r"^[+-]?[0-9]+\z")
            & (F.length(unpadded) <= 11)
            & as_long.between(-(2**31), 2**31 - 1),
            as_long.cast("int"),
        )
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros_per_hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros_per_hour)) * F.lit(micros_per_hour))
