"""Import statements in source lines and their package prefixes.

A line counts when it starts with the keyword exactly (no trimming, so an
indented import is missed and ``important.x;`` matches ``import``). The
name is the text between the keyword and the first ``;`` after it, with
surrounding Unicode white space removed; no ``;``, or a ``;`` right after
the keyword, gives no name. A name yields every prefix that ends before a
``.`` at a position above 0, plus the whole name, so ``a.b.C`` gives
``a``, ``a.b``, ``a.b.C`` and ``.a.b`` gives only itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linework.functions.text import SPACE_CLASS, strip_unicode


def import_name(line: Column, keyword: str = "import") -> Column:
    """The imported name of an import line, or NULL when the line has none."""
    rest = F.substring(line, len(keyword) + 1, 1 << 30)
    semi = F.instr(rest, ";")
    raw = F.substring(rest, F.lit(1), semi - F.lit(1))
    return F.when(line.startswith(keyword) & (semi > 1), strip_unicode(raw))


def package_prefixes(name: Column) -> Column:
    """Every package prefix of a name, as an array (NULL for a NULL name)."""
    dots = F.length(name) - F.length(F.replace(name, F.lit("."), F.lit("")))
    prefixes = F.transform(
        F.sequence(F.lit(1), dots + F.lit(1)),
        lambda i: F.call_function("substring_index", name, F.lit("."), i),
    )
    return F.when(name.isNull(), F.lit(None)).when(
        name.startswith("."), F.array(name)
    ).otherwise(prefixes)


def without_static(name: Column) -> Column:
    """An imported name without a leading ``static`` and the white space after it."""
    return F.regexp_replace(name, F.lit(rf"(?U)^static{SPACE_CLASS}+"), F.lit(""))


def enclosing_names(name: Column) -> Column:
    """The name and whatever stands before one of its dots, as an array without empty texts."""
    dots = F.length(name) - F.length(F.replace(name, F.lit("."), F.lit("")))
    cut = F.transform(F.sequence(F.lit(1), dots + F.lit(1)), lambda i: F.call_function("substring_index", name, F.lit("."), i))
    return F.filter(cut, lambda part: part != "")
