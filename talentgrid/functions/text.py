"""Text helpers shared by the parsers: digit folding, white space and regex quoting.

Java regular expressions treat ``\\d`` and ``\\s`` as ASCII classes, while free
text on job boards carries full-width digits and ideographic spaces.  These
helpers give Spark expressions Unicode-aware behaviour without a UDF.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def unicode_digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit (category Nd) and its ASCII value.

    Built from the Unicode database by rule rather than listed by hand.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def fold_digits(col: Column) -> Column:
    """Replace every Unicode decimal digit by its ASCII digit."""
    src, dst = unicode_digit_table()
    return F.translate(col, src, dst)


# Characters for which Python's str.isspace() is true: the white space a
# human-typed field may carry, including ideographic and no-break spaces.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_ws(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def quote_regex(literal: str) -> str:
    """Escape a literal for a Java regex: every ASCII non-alphanumeric gets a backslash."""
    out = []
    for ch in literal:
        if ord(ch) < 128 and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def has_han(text: str) -> bool:
    """True when the text holds a CJK unified ideograph (U+4E00..U+9FFF)."""
    return any("一" <= ch <= "鿿" for ch in text)


HAN_REGEX = "[\\x{4E00}-\\x{9FFF}]"


def empty_as_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def first_non_empty(*cols: Column) -> Column:
    """First argument that is neither null nor the empty string."""
    return F.coalesce(*[empty_as_null(c) for c in cols])
