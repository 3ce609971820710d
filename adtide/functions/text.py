"""Blank test with Java's notion of white space.

White space is the Unicode space, line and paragraph separators except the
no-break spaces (U+00A0, U+2007, U+202F), plus tab, line feed, vertical tab,
form feed, carriage return and the file/group/record/unit separators. So the
ideographic space U+3000 is white space while U+00A0 is content.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]"
)
BLANK_PATTERN = r"\A" + WHITESPACE_CLASS + r"*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the string is null, empty or only white space."""
    c = _col(c)
    return c.isNull() | (c == "") | c.rlike(BLANK_PATTERN)


def not_blank(c: Column | str) -> Column:
    """True when the string holds at least one non-white-space character (never null)."""
    c = _col(c)
    return F.coalesce((c != "") & ~c.rlike(BLANK_PATTERN), F.lit(False))
