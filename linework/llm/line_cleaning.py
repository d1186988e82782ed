"""Line-first cleaning: bad lines go first, then documents that lost too much.

Everything is built from Spark's own expressions. A document is one row all
along, so nothing is shuffled, and every step is linear in its text but for
one sort, which only texts with repeated windows need.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.text import TOKEN

SYMBOLS = "[#*$%&|<>]"
#: Marks that separate menu entries, and three short entries in a row with such marks before them.
SEPARATORS = "|»›·•>"
MENU = f"(?:[{SEPARATORS}][^{SEPARATORS}]{{1,40}}){{3}}"
#: Marks that end a sentence, with closing quotes and brackets after them.
ENDING = r"[.!?…:;。！？।؟][\s\"'”’»)\]]*$"
#: What short lines of page furniture say, in any case.
BOILERPLATE = [
    "all rights reserved", "cookie", "javascript", "lorem ipsum", "privacy policy", "terms of use", "terms of service",
    "sign in", "log in", "subscribe", "read more", "click here", "share on", "powered by", "page not found",
    "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def repeated_words(words: Column, width: int) -> Column:
    """Number of words in windows of ``width`` words that occur at least twice in the array."""

    def places(windows: Column) -> Column:
        """Starts of the windows that another one equals, ascending."""
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(pairs: Column) -> Column:
            equal = lambda p, k: (F.get(pairs, k - 1)["h"] == p["h"]) | (F.get(pairs, k + 1)["h"] == p["h"])
            return F.transform(F.filter(pairs, equal), lambda p: p["i"])

        return F.sort_array(_with(ordered, again))

    def covered(starts: Column) -> Column:
        state = lambda total, last: F.struct(total.cast("long").alias("total"), last.cast("int").alias("last"))
        step = lambda s, i: state(s["total"] + F.least(F.lit(width), i - s["last"]), i)
        return F.aggregate(starts, state(F.lit(0), F.lit(-width)), step, lambda s: s["total"])

    def count(windows: Column) -> Column:
        none_twice = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(none_twice, F.lit(0).cast("long")).otherwise(covered(places(windows)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    window = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(width)))
    )
    return F.when(F.size(words) <= width, F.lit(0).cast("long")).otherwise(_with(_with(hashes, window), count))


def line_fault(line: Column) -> Column:
    """Why a line is no running text, or null: ``symbols``, ``menu``, ``capitals``, ``boilerplate`` or ``no ending``.

    The last holds for lines of more than ten words that no mark ends.
    """
    separated = reduce(or_, (line.contains(mark) for mark in SEPARATORS))

    def fault(chars: Column) -> Column:
        return (
            F.when(10 * F.regexp_count(line, F.lit(SYMBOLS)) > chars, "symbols")
            .when(separated & line.rlike(MENU), "menu")
            .when((chars > 20) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}"), "capitals")
            .when((chars < 80) & line.rlike("(?i)" + "|".join(BOILERPLATE)), "boilerplate")
            .when((F.length(line) - chars > 10) & ~F.substring(line, -10, 10).rlike(ENDING), "no ending")
        )

    return _with(F.length(F.replace(line, F.lit(" "), F.lit(""))), fault)


def clean_lines(docs: DataFrame, fewest_words: int = 20, window: int = 8, most_repeated: int = 30, most_lost: int = 50) -> DataFrame:
    """Remove lines that are no running text, then reject documents that lose too much.

    A line goes if ``line_fault`` names a reason, if it has no word, or if an
    earlier line of the text equals it. Returns per row of ``docs``: doc_id,
    text (the lines left), n_words, word_chars (characters in words), n_symbols,
    n_dup_lines, n_repeat_words (words in windows of ``window`` words found
    twice or more), lost_chars (characters of removed lines), base_failed (fewer than ``fewest_words``
    words, or more than ``most_repeated`` percent of them repeated) and kept
    (not that, and at most ``most_lost`` percent of the characters lost).

    A null text is empty, so it has no words and fails. Repeated rows get the
    same result each, an empty table gives an empty one, and other columns
    are ignored. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    full = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(TOKEN))

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words, window).alias("n_repeat_words"),
        )

    def judged(lines: Column) -> Column:
        unique = F.array_distinct(lines)
        left = F.array_join(F.filter(unique, lambda line: line_fault(line).isNull()), "\n")
        return F.struct(
            (F.size(lines) - F.size(unique)).cast("long").alias("n_dup_lines"), left.alias("left"),
            F.length(F.array_join(lines, "\n")).cast("long").alias("full_chars"),
        )

    # generators compute each structure once, whatever refers to its fields
    measured = (
        docs.select("doc_id", text.alias("text"))
        .select("*", F.inline(F.transform(F.array(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))), counted)))
        .select("*", F.inline(F.transform(F.array(full), judged)))
        .withColumn("lost_chars", F.col("full_chars") - F.length("left"))
    )
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return measured.select(
        "doc_id", F.col("left").alias("text"), "n_words", "word_chars",
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        "n_dup_lines", "n_repeat_words", "lost_chars", failed.alias("base_failed"),
        (~failed & (100 * F.col("lost_chars") <= most_lost * F.col("full_chars"))).alias("kept"),
    )
