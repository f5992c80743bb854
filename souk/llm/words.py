"""Words and word shingles as Spark expressions.

A word is a run of characters other than the ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value evaluated once a row, however often `use` names it.

    A column of an earlier select doesn't ensure that: the optimizer copies its expression
    into filters that it moves down, also into the middle of a loop over an array.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """array<string> of the words of a text; a null text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.array_remove(F.split(trimmed, r"[\x20\x09-\x0D]+"), "")  # splitting an empty text gives one empty word


def word_count(text: Column) -> Column:
    """Number of words as long; 0 for null."""
    return F.size(words(text)).cast("long")


def shingles(text: Column) -> Column:
    """array<long>: a hash of every run of five words of the lower-cased text, in text
    order, repeats included. A text of one to four words has one shingle, the whole
    sequence; an empty or null text has none."""
    def runs(w: Column) -> Column:
        last = F.size(w) - SHINGLE_WORDS
        every = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))
        return F.when(last >= 0, every).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<long>"))
    return computed_once(words(F.lower(text)), runs)
