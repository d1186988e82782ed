"""Column helpers for raw text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as str.isspace() sees it: the Unicode White_Space property
# (Java's (?U)\s) plus the four ASCII information separators U+001C..U+001F.
SPACE_CLASS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{SPACE_CLASS}+|{SPACE_CLASS}+\z"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only drops spaces)."""
    return F.regexp_replace(col, F.lit(_STRIP_PATTERN), F.lit(""))


def strip_trailing_cr(col: Column) -> Column:
    """Remove one carriage return at the end of a line (CRLF files).

    A plain suffix test and substring, so it costs no regular expression.
    """
    return F.when(col.endswith("\r"), F.substring(col, F.lit(1), F.length(col) - 1)).otherwise(col)


def strip_leading_bom(col: Column) -> Column:
    """Remove one byte-order mark (U+FEFF) at the start of a line."""
    return F.regexp_replace(col, F.lit(r"^\x{FEFF}"), F.lit(""))


def contains_all(col: Column, terms: list[str]) -> Column:
    """True when every literal term occurs in the text (case-sensitive, no normalisation)."""
    if not terms:
        raise ValueError("at least one term is required")
    cond = None
    for term in terms:
        c = col.contains(F.lit(term))
        cond = c if cond is None else (cond & c)
    return cond


def keyword_hits(col: Column, terms: list[str]) -> Column:
    """The listed terms that occur in the text, each at most once per line."""
    return F.filter(F.array(*[F.lit(t) for t in terms]), lambda t: F.contains(col, t))


def code_points(col: Column) -> Column:
    """The text's Unicode code points as one-character strings (NULL stays NULL)."""
    return F.regexp_extract_all(col, F.lit("(?s)."), 0)


def format_record(*cols: Column | str) -> Column:
    """Render a row as one JSON text line for a text sink."""
    return F.to_json(F.struct(*cols))
