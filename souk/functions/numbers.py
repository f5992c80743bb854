"""Numeric parsing and exact rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souk.functions.text import WHITE_SPACE_CLASS

# Dot-decimal number with optional sign and exponent, surrounding white space allowed;
# group 1 is the number itself.
NUMBER_PATTERN = (rf"^{WHITE_SPACE_CLASS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
                  rf"{WHITE_SPACE_CLASS}*\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_number(c: Column | str) -> Column:
    """A text read as a finite double; surrounding white space allowed, otherwise null.

    NaN, infinity, comma decimals and overflowing exponents are null.
    """
    v = F.nullif(F.regexp_extract(_col(c), NUMBER_PATTERN, 1), F.lit("")).try_cast("double")
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integers (b > 0), as a long."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("long")


def half_up_pct(numerator: Column, denominator: Column, precision: int = 5) -> Column:
    """100 x numerator / denominator for non-negative integer counts, rounded half up
    to 2 places in exact integer arithmetic; null when the denominator is 0."""
    n = numerator.cast("long")
    d = denominator.cast("long")
    hundredths = floor_div(F.lit(20000) * n + d, F.lit(2) * d)
    return F.when(d != 0, (hundredths.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)"))


def rate_pct(returns: Column, rows: Column) -> Column:
    """Return rate in percent, 2 places, half up; 0 rows gives 0."""
    return F.coalesce(half_up_pct(returns, rows), F.lit(0).cast("decimal(5,2)"))


def round_half_up(c: Column, scale: int, precision: int) -> Column:
    """Round a decimal expression half up (away from zero) to a decimal(precision, scale);
    null where the result has more digits than that."""
    return F.round(c, scale).try_cast(f"decimal({precision},{scale})")


def money_sum(c: Column | str) -> Column:
    """Exact sum of decimal(10,2) amounts as decimal(20,2)."""
    return F.sum(_col(c).cast("decimal(10,2)")).cast("decimal(20,2)")


def mean_double(c: Column | str) -> Column:
    """Mean of a decimal(10,2) amount: exact decimal sum divided by the count, as a double."""
    c = _col(c)
    return (F.sum(c.cast("decimal(10,2)")).cast("decimal(20,2)") / F.count(c)).cast("double")
