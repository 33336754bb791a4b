"""Column expressions shared by the jobs: cleansing, exact rounding, calendars, literals."""

from dbcourier.functions.calendar import day_prefix, day_prefix_col, iso_week_label
from dbcourier.functions.cleanse import (clean_text, normalize_nulls, null_tokens,
                                         null_zero_dates, strip_whitespace)
from dbcourier.functions.numeric import (bytes_to_mib, parse_integer, picos_to_seconds,
                                         round_ratio)
from dbcourier.functions.oracle import literal, strip_control

__all__ = [
    "bytes_to_mib", "clean_text", "day_prefix", "day_prefix_col", "iso_week_label",
    "literal", "normalize_nulls", "null_tokens", "null_zero_dates", "parse_integer",
    "picos_to_seconds", "round_ratio", "strip_control", "strip_whitespace",
]
