"""Vocabulary lookups, flags and bands."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from souk.functions.text import EMAIL_PATTERN, blank_if_null, lower_strip, py_strip
from souk.rules import (
    GENDER_CODES,
    PRICE_BAND_UNKNOWN,
    PRICE_BANDS,
    STATUS_CODES,
    UNKNOWN_GENDER,
    UNKNOWN_STATUS,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(key: Column, mapping: dict[str, str], default: str) -> Column:
    """Map a key through a literal dictionary, with a default for unknown keys."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(m, key), F.lit(default))


def normalize_status(c: Column | str) -> Column:
    """Standard order status of a raw text; case and surrounding space never matter."""
    return lookup(lower_strip(blank_if_null(_col(c))), STATUS_CODES, UNKNOWN_STATUS)


def normalize_gender(c: Column | str) -> Column:
    """M, F or Inconnu from the customer feed's gender encodings."""
    return lookup(lower_strip(blank_if_null(_col(c))), GENDER_CODES, UNKNOWN_GENDER)


def email_is_valid(c: Column | str) -> Column:
    """True when the stripped address is well formed; blank or null is false."""
    return F.coalesce(py_strip(_col(c)).rlike(EMAIL_PATTERN), F.lit(False))


def parse_active_flag(c: Column | str) -> Column:
    """true/True -> true, false/False -> false, anything else null."""
    c = _col(c)
    return (F.when(c.isin("true", "True"), F.lit(True))
            .when(c.isin("false", "False"), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def price_band(price: Column | str) -> Column:
    """Price band label of a catalogue price; 0 is unknown, negative gives null."""
    p = _col(price)
    expr = F.when(p == 0, F.lit(PRICE_BAND_UNKNOWN))
    for low, high, label in PRICE_BANDS:
        cond = (p > low) if low == 0 else (p >= low)
        if high is not None:
            cond = cond & (p < high)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
