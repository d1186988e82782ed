"""Integer lines: parsing with Python ``int`` rules, parity and divisibility.

A line is an integer when, after removing surrounding Unicode white space,
it is an optional ``+`` or ``-`` followed by decimal digits of any script,
with single underscores allowed between digits, and the value fits in 64
bits. Spark's cast handles only ASCII digits and no underscores, so digits
of other scripts are first mapped to ASCII with ``translate``; the mapping
is built from the Unicode database by rule (every character of category
Nd and its digit value).
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from linework.functions.text import strip_unicode


def _digit_tables() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp >= 0x80 and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_NON_ASCII_DIGITS, _ASCII_EQUIVALENTS = _digit_tables()

# Sign, then digit groups joined by single underscores; (?U) makes \d any Nd digit.
_INTEGER_PATTERN = r"(?U)^[+-]?\d+(_\d+)*$"


def integer_text(line: Column) -> Column:
    """The stripped line, NULL for a NULL line."""
    return strip_unicode(line)


def parse_integer(line: Column) -> Column:
    """The 64-bit integer a line spells, or NULL when it is not one."""
    text = integer_text(line)
    ascii_digits = F.translate(
        F.replace(text, F.lit("_"), F.lit("")), _NON_ASCII_DIGITS, _ASCII_EQUIVALENTS
    )
    return F.when(text.rlike(_INTEGER_PATTERN), ascii_digits.try_cast("bigint"))


def integer_reject_reason(line: Column) -> Column:
    """Why a line is not an integer: 'null', 'empty', 'not an integer' or
    'out of 64-bit range'; NULL when it parses."""
    text = integer_text(line)
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(~text.rlike(_INTEGER_PATTERN), F.lit("not an integer"))
        .when(parse_integer(line).isNull(), F.lit("out of 64-bit range"))
    )


def parity_tag(x: Column) -> Column:
    """'even' or 'odd' with Python's modulo sign rule (so -3 is odd)."""
    return F.when(F.pmod(x, F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd"))


def is_multiple_of(x: Column, n: int) -> Column:
    """True when x is divisible by n (sign-safe)."""
    return F.pmod(x, F.lit(n)) == 0


# Decimal text as measurement files write it: optional sign, digits with an
# optional point, optional exponent ("0.25", "-3", ".5", "5e-05").
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal_text(text: Column) -> Column:
    """A double from plain decimal text; NULL for empty, 'NA', NaN or other text."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
