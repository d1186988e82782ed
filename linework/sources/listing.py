"""Expand file-name glob patterns into the matching files.

The folder is listed once by Spark (a distributed listing for large
trees; file contents are never read) and every pattern is applied to the
listed names as a regular expression, so a pattern that matches nothing
simply adds no rows. ``*`` matches within one path segment, ``?`` one
character, ``[...]`` a character class and ``{a,b}`` alternatives.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources.text import relative_path


def glob_to_regex(pattern: str) -> str:
    """A Java regular expression matching exactly the paths a glob matches."""
    out, i = ["^"], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "{":
            j = pattern.find("}", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                out.append("(?:" + "|".join(re.escape(a) for a in pattern[i + 1:j].split(",")) + ")")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    out.append("$")
    return "".join(out)


def file_listing(spark: SparkSession, root: str, patterns: list[str]) -> DataFrame:
    """(pattern, path) for every file under ``root`` matching each pattern.

    ``path`` is relative to ``root``; a file matched by two patterns is
    listed twice. Zero-byte files are not listed.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(relative_path(F.col("path"), [root]).alias("path"))
    )
    hits = F.array_compact(
        F.array(*[F.when(F.col("path").rlike(glob_to_regex(p)), F.lit(p)) for p in patterns])
    )
    return files.select(F.explode(hits).alias("pattern"), "path")
