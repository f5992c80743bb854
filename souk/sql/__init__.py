"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file `<job>.sql` holds one query over the landed tables, registered as views
under their own names. A line `-- @base` is replaced by the shared common table
expressions of `_base.sql` (cleaned orders, fact rows, calendar, dimensions).
"""

from __future__ import annotations

from importlib import resources

BASE_MARKER = "-- @base"

# Text macros used by the SQL files: white space in the sense of str.isspace, and the
# cleaning expressions written once.
WHITE_SPACE = r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NUMBER = r"@ws*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?@ws*"
ORDER_DATE_FORMATS = [
    (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    (r"[A-Za-z]{3} [0-9]{1,2} [0-9]{4}", "%b %d %Y"),
    (r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y"),
    (r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"),
]


def _macro(text: str, name: str, render) -> str:
    """Replace every @name(arg) (balanced parentheses) by render(arg)."""
    token = f"@{name}("
    while token in text:
        start = text.index(token)
        depth, i = 1, start + len(token)
        while depth:
            depth += {"(": 1, ")": -1}.get(text[i], 0)
            i += 1
        arg = text[start + len(token):i - 1]
        text = text[:start] + render(arg) + text[i:]
    return text


def expand(text: str) -> str:
    text = _macro(text, "orderdate", lambda a: "coalesce(" + ", ".join(
        f"CASE WHEN regexp_full_match({a}, '{g}') THEN CAST(try_strptime({a}, '{f}') AS DATE) END"
        for g, f in ORDER_DATE_FORMATS) + ")")
    text = _macro(text, "isodate", lambda a: f"CASE WHEN regexp_full_match({a}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                                             f"THEN CAST(try_strptime({a}, '%Y-%m-%d') AS DATE) END")
    text = _macro(text, "number", lambda a: f"(CASE WHEN regexp_full_match({a}, '{NUMBER}') AND "
                                            f"isfinite(TRY_CAST(@strip({a}) AS DOUBLE)) THEN TRY_CAST(@strip({a}) AS DOUBLE) END)")
    text = _macro(text, "title", lambda a: "array_to_string(list_transform(regexp_extract_all("
                                           f"{a}, '([\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+)'), "
                                           "lambda t: upper(substr(t, 1, 1)) || lower(substr(t, 2))), '')")
    text = _macro(text, "strip", lambda a: f"regexp_replace({a}, '^@ws+|@ws+$', '', 'g')")
    return text.replace("@ws", WHITE_SPACE)


def _files():
    return resources.files(__package__)


def reference_queries() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    base_file = _files().joinpath("_base.sql")
    base = base_file.read_text(encoding="utf-8").strip() if base_file.is_file() else ""
    out = {}
    for entry in sorted(_files().iterdir(), key=lambda e: e.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            body = entry.read_text(encoding="utf-8").strip().rstrip(";")
            out[name[:-4]] = expand(body.replace(BASE_MARKER, base))
    return out
