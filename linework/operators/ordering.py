"""Order-dependent scans over sequences (files, arrival logs).

``prior_max`` gives each row the largest value among the rows that come
strictly before it in its sequence. A plain window partitioned by the
sequence would put a whole sequence -- one file, one log -- into a single
task. Instead the order axis is cut into chunks: each chunk is scanned by
its own window, the chunk maxima form a small table whose running maximum
is the carry into the next chunk, and the carry is joined back. That is a
two-level parallel prefix scan; its result is exact for any sequence size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prior_max(
    df: DataFrame,
    sequence: list[str],
    order: str,
    value: str,
    out: str = "prior_max",
    chunk_span: int = 1_000_000,
) -> DataFrame:
    """Add ``out`` = max(value) over rows of the same sequence with a smaller ``order``.

    ``order`` must be an integer column (line number, row index). Rows that
    share an order value (copies) do not see each other. NULL when no
    earlier row exists.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_span)))
    part = sequence + ["_chunk"]
    inside = Window.partitionBy(*part).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    scanned = chunked.withColumn("_inside", F.max(value).over(inside))

    chunk_max = chunked.groupBy(*part).agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(*sequence).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*part, F.max("_chunk_max").over(before).alias("_carry"))

    joined = scanned.join(carry, on=part, how="left")
    return joined.withColumn(out, F.greatest(F.col("_inside"), F.col("_carry"))).drop(
        "_chunk", "_inside", "_carry"
    )


def late_rows(
    df: DataFrame,
    sequence: list[str],
    order: str,
    time: str,
    chunk_span: int = 1_000_000,
) -> DataFrame:
    """Rows whose time is earlier than some row before them in their sequence.

    Adds ``latest_before`` (the latest earlier time) and keeps only late rows.
    """
    with_prior = prior_max(df, sequence, order, time, "latest_before", chunk_span)
    return with_prior.where(F.col("latest_before") > F.col(time))


def gap_sessions(df: DataFrame, keys: list[str], time: str, value: str, gap_minutes: int) -> DataFrame:
    """Split each key's rows into sessions wherever more than ``gap_minutes`` pass without one.

    A distance of exactly the gap does not split. Returns the keys,
    session_start, session_end, rows and total (the sum of ``value``).

    Sessions are first formed within each day, so a key with very many rows is
    spread over tasks. What remains, a few pieces per key and day, is then
    joined across midnight where the gap allows it.
    """
    pieces = df.groupBy(*keys, F.to_date(time).alias("_day"), F.session_window(time, f"{gap_minutes} minutes")).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_total")
    )
    in_order = Window.partitionBy(*keys).orderBy("_first")
    silent = F.col("_first") > F.lag("_last").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    marked = pieces.withColumn("_new", F.when(silent, 1).otherwise(0))
    numbered = marked.withColumn("_session", F.sum("_new").over(in_order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_rows").alias("rows"), F.sum("_total").alias("total"),
    ).drop("_session")


def trailing_stats(points: DataFrame, point_time: str, rows: DataFrame, row_time: str, key: str, value: str,
                   span_minutes: int) -> DataFrame:
    """Add to each point the number and mean of the key's values in the span up to its time.

    The span holds times later than ``point_time`` minus its length and not
    later than ``point_time``. A point without rows stays, with 0 and NULL.
    Adds ``rows`` and ``mean``; rows of ``points`` must differ from one another.

    Points and rows are never paired. Time is cut into chunks as long as the
    span, so that each span ends in one chunk and begins in the one before. In
    both, a running sum gives its share; the work grows with the number of
    rows and points, and a busy key is spread over tasks by its chunks.
    """
    span = span_minutes * 60_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = lambda time: F.timestamp_diff("MICROSECOND", epoch, F.col(time))
    chunk = F.floor(F.col("_at") / F.lit(span)).alias("_chunk")

    ends = points.select(F.col(key).alias("_key"), F.struct(*points.columns).alias("_point"), micros(point_time).alias("_end"))
    borders = ends.select(
        "_key", "_point", F.explode(F.array(F.struct(F.col("_end").alias("_at"), F.lit(False).alias("_begins")),
                                            F.struct((F.col("_end") - span).alias("_at"), F.lit(True).alias("_begins")))).alias("_b")
    ).select("_key", "_point", "_b.*").select("*", chunk)
    timed = rows.select(F.col(key).alias("_key"), F.col(value).cast("double").alias("_value"), micros(row_time).alias("_at")).select("*", chunk)
    asked = timed.join(borders.select("_key", "_chunk").distinct(), ["_key", "_chunk"], "left_semi")

    both = asked.withColumn("_n", F.lit(1)).unionByName(borders.withColumn("_n", F.lit(0)), allowMissingColumns=True)
    whole = Window.partitionBy("_key", "_chunk")
    so_far = whole.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def share(column: str):
        until = F.coalesce(F.sum(column).over(so_far), F.lit(0))
        return F.when(F.col("_begins"), F.coalesce(F.sum(column).over(whole), F.lit(0)) - until).otherwise(until)

    shares = both.select("_point", share("_n").alias("_n"), share("_value").alias("_value")).where(F.col("_point").isNotNull())
    return shares.groupBy("_point").agg(F.sum("_n").alias("rows"), F.sum("_value").alias("_total")).select(
        "_point.*", "rows", F.when(F.col("rows") > 0, F.col("_total") / F.col("rows")).alias("mean")
    )


def adjoining_runs(df: DataFrame, keys: list[str], start: str, length_minutes: int) -> DataFrame:
    """Number each key's runs of windows that start where the one before ends, as column ``run``."""
    in_order = Window.partitionBy(*keys).orderBy(start)
    follows = F.col(start) == F.lag(start).over(in_order) + F.make_dt_interval(mins=F.lit(length_minutes))
    marked = df.withColumn("_new", F.when(follows, 0).otherwise(1))
    return marked.withColumn("run", F.sum("_new").over(in_order)).drop("_new")
