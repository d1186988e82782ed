"""Jobs that run user code over the tables: a scalar callable, a generator,
a callable with a per-task resource, a mergeable user aggregate, a
composite transform and a literal lookup table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.transforms import route_tags
from linework.operators.udfs import CombineFn, Tagged, udaf_mergeable, udf_scalar, udf_with_resource, udtf_generator
from linework.sources.values import values_source


def leading_width(line: str | None, tab_width: int = 8) -> int | None:
    """Width of a line's indentation, tabs expanded to ``tab_width`` columns."""
    if line is None:
        return None
    width = 0
    for ch in line:
        if ch == " ":
            width += 1
        elif ch == "\t":
            width += tab_width - width % tab_width
        else:
            break
    return width


def indentation(lines: DataFrame, tab_width: int = 4) -> DataFrame:
    """(path, line_no, indent) of every indented source line, via a user callable
    used as a map and as a predicate."""
    width = udf_scalar(leading_width, "int", tab_width=tab_width)
    return lines.select("path", "line_no", width(F.col("line")).alias("indent")).where(F.col("indent") > 0)


_TOKENS = re.compile(r"(?P<number>\b[0-9]+\b)|(?P<quoted>\"[^\"]*\")|(?P<comment>//.*)")


def literals_and_comments(line: str | None):
    """User generator: the whole numbers and quoted texts of a source line, tagged
    by kind, and its comment untagged. A line may yield nothing."""
    for match in _TOKENS.finditer(line or ""):
        kind, text = match.lastgroup, match.group()
        yield text[2:].strip() if kind == "comment" else Tagged(kind, text)


def source_literals(lines: DataFrame) -> DataFrame:
    """(tag, value) of every literal and comment in the source lines."""
    return udtf_generator(lines, literals_and_comments, ["line"], "value string")


# Canonical names of the four quarter phases, keyed by their lower-case text.
PHASE_NAMES = [
    ("new moon", "New Moon"),
    ("first quarter", "First Quarter"),
    ("full moon", "Full Moon"),
    ("last quarter", "Last Quarter"),
]


def open_phase_lookup():
    """Open an in-memory SQLite lookup of canonical phase names (the resource)."""
    import sqlite3

    con = sqlite3.connect(":memory:")
    con.execute("CREATE TABLE names (key TEXT PRIMARY KEY, canonical TEXT)")
    con.executemany("INSERT INTO names VALUES (?, ?)", PHASE_NAMES)
    return con


def canonical_phase(con, phase: str | None) -> str | None:
    if phase is None:
        return None
    row = con.execute("SELECT canonical FROM names WHERE key = ?", (phase.strip().lower(),)).fetchone()
    return row[0] if row else None


def canonical_phases(phases: DataFrame) -> DataFrame:
    """Moon phase rows with ``phase_canonical`` looked up in a per-task resource."""
    return udf_with_resource(
        phases, open_phase_lookup, canonical_phase, ["phase"], "phase_canonical", "string",
        close_resource=lambda con: con.close(),
    )


class CountMeanMax(CombineFn):
    """Count, mean and maximum of non-NULL numbers, as a mergeable accumulator."""

    def create_accumulator(self):
        return (0, 0, None)

    def add_input(self, acc, value):
        n, total, top = acc
        if value is None:
            return acc
        return (n + 1, total + value, value if top is None or value > top else top)

    def merge_accumulators(self, accumulators):
        n, total, top = 0, 0, None
        for a_n, a_total, a_top in accumulators:
            n, total = n + a_n, total + a_total
            if a_top is not None and (top is None or a_top > top):
                top = a_top
        return (n, total, top)

    def extract_output(self, acc):
        n, total, top = acc
        return {"n": n, "mean": (total / n) if n else None, "max": top}


def record_id_stats(records: DataFrame) -> DataFrame:
    """(key, stats): count, mean and max of ``rec.id`` per key with a user aggregate."""
    return udaf_mergeable(
        records, "key", F.col("rec.id"), CountMeanMax(), "struct<n:bigint, mean:double, max:bigint>", "stats"
    )


def parse_and_route(lines: DataFrame, line: str = "line") -> DataFrame:
    """Composite transform: parse integer lines, then route them to tags."""
    from linework.functions.numbers import parse_integer

    values = lines.select(parse_integer(F.col(line)).alias("value")).where(F.col("value").isNotNull())
    x = F.col("value")
    return route_tags(values, {
        "even": F.pmod(x, F.lit(2)) == 0,
        "odd": F.pmod(x, F.lit(2)) != 0,
        "main": F.pmod(x, F.lit(10)) == 0,
    }).select("tag", "value")


# Quarter phases in their monthly order.
PHASE_ORDER = [("New Moon", 0), ("First Quarter", 1), ("Full Moon", 2), ("Last Quarter", 3)]


def phase_counts_in_order(spark: SparkSession, phases: DataFrame) -> DataFrame:
    """(phase, quarter, rows): stored rows per exact phase text, joined to a
    literal table of the four phases built from caller-supplied records."""
    order = values_source(spark, PHASE_ORDER, "phase string, quarter int")
    counts = phases.groupBy("phase").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(F.broadcast(order), "phase", "left").select("phase", "quarter", "rows")
