"""Text cleaning expressions with the semantics of Python's str.strip and str.title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character in the sense of str.isspace: the Unicode White_Space
# property (tab, no-break space...) plus the ASCII separators 0x1c-0x1f.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Leading or trailing white space, as str.strip removes it.
STRIP_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"

# Runs of cased letters and runs of anything else; title-casing upper-cases the first
# character of each run and lower-cases the rest, as str.title does.
TITLE_RUNS_PATTERN = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"

# Pattern that a valid e-mail address matches once stripped.
EMAIL_PATTERN = r"(?iu)^[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[a-z]{2,}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: Column | str) -> Column:
    """Null text counts as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def py_strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def lower_strip(c: Column | str) -> Column:
    """Lookup key of a raw text: stripped, then lower-cased."""
    return F.lower(py_strip(c))


def py_title(c: Column | str) -> Column:
    """Title-case: first letter of each run of letters upper, the rest lower.

    Unlike initcap, letters after an apostrophe, ampersand or digit start a new word
    ("o'neil" -> "O'Neil", "H&M MA" -> "H&M Ma", "3m" -> "3M").
    """
    runs = F.regexp_extract_all(_col(c), F.lit(TITLE_RUNS_PATTERN), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(r.substr(F.lit(1), F.lit(1))),
                                                 F.lower(r.substr(F.lit(2), F.length(r)))))
    return F.array_join(cased, "")
