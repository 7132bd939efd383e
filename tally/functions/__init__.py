"""Column expressions built from Spark's built-in functions only, so they stay inside code generation."""

from tally.functions.text import (
    CONTROL_AND_SPACE,
    drop_trailing_cr,
    genre_entries,
    is_blank,
    is_decimal_number,
    is_integer_text,
    last_field,
    split_entries,
    strip_control,
)
from tally.functions.dates import parse_mdy, utc_day, utc_month, week_start, weekday_name
from tally.functions.exact import exact_product, exact_sum, fail_unless

__all__ = [
    "CONTROL_AND_SPACE",
    "drop_trailing_cr",
    "exact_product",
    "exact_sum",
    "fail_unless",
    "genre_entries",
    "is_blank",
    "is_decimal_number",
    "is_integer_text",
    "last_field",
    "parse_mdy",
    "split_entries",
    "strip_control",
    "utc_day",
    "utc_month",
    "week_start",
    "weekday_name",
]
