"""Column expressions that read an exported `label,f1,...,fn` text line.

Cleaning follows the exporter's quirks: one trailing carriage return and any trailing
commas are dropped, fields are split on commas and spaces and tabs around each field
are ignored. Everything is a regular expression or a cast, so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearcast.functions.numbers import DECIMAL_NUMBER

_FIELD = rf"[ \t]*+{DECIMAL_NUMBER}[ \t]*+"
_NUMERIC_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_NUMBER_ONLY = rf"^{DECIMAL_NUMBER}\z"

# The sign of a field that is zero.
_NEGATIVE_ZERO = r"-(?=0++(?:\.0*+)?(?:[eE][+-]?[0-9]++)?[ \t]*(?:,|\z))"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return, then any trailing commas (string functions, no regex)."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.rtrim(no_cr, F.lit(","))


def field_count(cleaned: Column) -> Column:
    """Number of comma-separated fields of a cleaned line (an empty line has one)."""
    return F.size(F.split(cleaned, ",", -1))


def is_blank(cleaned: Column) -> Column:
    """True when a cleaned line holds nothing but spaces or tabs."""
    return F.btrim(cleaned, F.lit(" \t")) == F.lit("")


def is_numeric_line(cleaned: Column) -> Column:
    """True when every field of a cleaned line, spaces and tabs around it aside, is a plain decimal number."""
    return cleaned.rlike(_NUMERIC_LINE)


def parse_doubles(cleaned: Column) -> Column:
    """All fields of a cleaned line as `array<double>`; a field that is not a number is null.

    The cast ignores the spaces and tabs around each field. Lines that passed
    `is_numeric_line` parse completely. A negative zero loses its sign: it is the same number
    as 0.0, but a learner that looks for categories would tell them apart.
    """
    return F.split(F.regexp_replace(cleaned, _NEGATIVE_ZERO, ""), ",", -1).try_cast("array<double>")


def label_field(line: Column) -> Column:
    """The label of a raw line, read from the text before the first comma only.

    Bad feature fields do not matter; a run-together line yields its first label.
    Null when that text is not a plain decimal number.
    """
    head = F.substring_index(line, ",", 1)
    head = F.regexp_replace(F.regexp_replace(head, r"\r\z", ""), r"^[ \t]+|[ \t]+\z", "")
    return F.when(head.rlike(_NUMBER_ONLY), head.try_cast("double"))
