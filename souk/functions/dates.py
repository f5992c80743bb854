"""Date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from souk.rules import ISO_DATE_FORMAT, ORDER_DATE_FORMATS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_with_formats(c: Column | str, formats: list[tuple[str, str]]) -> Column:
    """Date from the first (guard, pattern) pair whose pattern parses the whole text.

    The guard fixes the digit counts that a Spark pattern alone would accept more
    loosely; an impossible date (31/02/2024) is null. The text is not trimmed.
    """
    c = _col(c)
    return F.coalesce(*[F.when(c.rlike(guard), F.try_to_date(c, fmt)) for guard, fmt in formats])


def parse_order_date(c: Column | str) -> Column:
    """Order and delivery dates: the feed's five accepted formats, first match wins."""
    return parse_with_formats(c, ORDER_DATE_FORMATS)


def parse_iso_date(c: Column | str) -> Column:
    """Strict yyyy-MM-dd date, null otherwise."""
    return parse_with_formats(c, [ISO_DATE_FORMAT])


def calendar_key(d: Column | str) -> Column:
    """Integer day key yyyyMMdd of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: Column | str) -> Column:
    """Date of a yyyyMMdd key."""
    return F.try_to_date(_col(k).cast("string"), "yyyyMMdd")
