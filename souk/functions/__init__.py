"""Column builders: every function takes and returns a Column and stays inside Spark's
built-in expressions, so whole-stage code generation covers them."""

from souk.functions.text import blank_if_null, lower_strip, py_strip, py_title
from souk.functions.dates import calendar_key, parse_iso_date, parse_order_date
from souk.functions.numbers import finite_number, half_up_pct, rate_pct
from souk.functions.codes import (
    email_is_valid,
    normalize_gender,
    normalize_status,
    parse_active_flag,
    price_band,
)

__all__ = [
    "blank_if_null", "lower_strip", "py_strip", "py_title",
    "calendar_key", "parse_iso_date", "parse_order_date",
    "finite_number", "half_up_pct", "rate_pct",
    "email_is_valid", "parse_active_flag", "price_band",
]
