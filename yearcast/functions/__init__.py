"""Column expressions shared by the operators: number text, rounding and line parsing."""

from yearcast.functions.numbers import (
    DECIMAL_NUMBER,
    double_text,
    parse_plain_int,
    round_half_away,
    utc_day,
    utc_hour_start,
)
from yearcast.functions.lines import (
    clean_line,
    field_count,
    is_blank,
    is_numeric_line,
    label_field,
    parse_doubles,
)

__all__ = [
    "DECIMAL_NUMBER",
    "double_text",
    "parse_plain_int",
    "round_half_away",
    "utc_day",
    "utc_hour_start",
    "clean_line",
    "field_count",
    "is_blank",
    "is_numeric_line",
    "label_field",
    "parse_doubles",
]
