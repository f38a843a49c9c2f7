"""Column expressions for reading whitespace-separated log lines.

Whitespace here means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return. Trailing whitespace is removed before a
line is split at runs of whitespace; leading whitespace is kept, so it yields
an empty first field. Numbers that do not parse become 0 and the row stays.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters of log lines: space, tab, LF, VT, FF, CR.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
# The same characters as a regular-expression class.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"


@functools.cache
def unicode_decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, as two strings.

    The table is built from the Unicode database by rule rather than written
    out: position i of the first string is a digit whose value is position i
    of the second.
    """
    digits, values = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            digits.append(ch)
            values.append(str(unicodedata.decimal(ch)))
    return "".join(digits), "".join(values)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_whitespace(line: str | Column) -> Column:
    return F.rtrim(_col(line), F.lit(WHITESPACE_CHARS))


def whitespace_fields(line: str | Column) -> Column:
    """Fields of a line: trailing whitespace removed, then split at whitespace runs."""
    return F.split(strip_trailing_whitespace(line), WHITESPACE_CLASS + "+")


def field(fields: Column, i: int) -> Column:
    """0-based field of a split line, null when the line is too short (ANSI-safe)."""
    return F.get(fields, i)


_INT_PATTERN = r"^[+-]?[0-9]+\z"


def parse_int32(text: str | Column) -> Column:
    """Signed 32-bit decimal integer, or null.

    Accepts an optional sign followed by Unicode decimal digits of any script;
    values outside the 32-bit range, decimals, blanks and other text are null.
    """
    nd, ascii_values = unicode_decimal_digits()
    raw = _col(text)
    normal = F.translate(raw, nd, ascii_values)
    # Plain ASCII numbers, by far the most common, skip the digit translation.
    return F.when(raw.rlike(_INT_PATTERN), raw.try_cast("int")).when(
        normal.rlike(_INT_PATTERN), normal.try_cast("int")
    )


def parse_int32_or_zero(text: str | Column) -> Column:
    """32-bit visits count widened to 64 bits; 0 when the text does not parse."""
    return F.coalesce(parse_int32(text), F.lit(0)).cast("long")


def parse_int64_or_zero(text: str | Column) -> Column:
    """Signed 64-bit decimal integer (ASCII digits), 0 when it does not parse."""
    c = _col(text)
    return F.coalesce(F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("long")), F.lit(0).cast("long"))


def parse_double_or_zero(text: str | Column) -> Column:
    """Decimal or scientific number as a double, 0.0 when it does not parse."""
    return F.coalesce(_col(text).try_cast("double"), F.lit(0.0))
