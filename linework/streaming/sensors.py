"""Streaming jobs over sensor log files arriving in a folder.

Log files are gzip files, read line by line with a running count, so line
0 -- the header -- is known by position and every quarantined line keeps
its file and line number.
File sinks commit through the streaming checkpoint, so a stopped and
restarted job neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linework.functions.events import READING_FIELDS, leading_event_time, sensor_readings, sensor_rejects
from linework.functions.text import strip_trailing_cr
from linework.plans.sensors import SENSOR_KEY
from linework.sources.text import count_lines
from linework.operators.ordering import adjoining_runs
from linework.streaming.runner import KeyedTable, run_until_caught_up


def stream_log_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (file_name, line_no, line) from log files matching ``source``
    (a folder or glob). ``line_no`` is 0-based; line 0 is the header."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return count_lines(reader.load(source)).withColumnRenamed("path", "file_name")


def ingest_readings(spark: SparkSession, source: str, table_dir: str, quarantine_dir: str,
                    checkpoint_dir: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Stream log files into a readings table partitioned by ``event_date`` and a
    quarantine of invalid lines (file_name, line_no, line, reason).

    Two queries, each with its own checkpoint, share the source folder.
    """
    lines = stream_log_lines(spark, source, max_files_per_trigger)
    data = lines.where(F.col("line_no") >= 1)
    readings = sensor_readings(data).select(
        F.to_date("event_time").alias("event_date"), *READING_FIELDS
    )
    rejects = sensor_rejects(data).select("file_name", "line_no", "line", "reason")
    q1 = run_until_caught_up(
        readings.writeStream.format("parquet").partitionBy("event_date").outputMode("append"),
        f"{checkpoint_dir}/readings", table_dir,
    )
    q2 = run_until_caught_up(
        rejects.writeStream.format("parquet").outputMode("append"), f"{checkpoint_dir}/quarantine", quarantine_dir
    )
    return [q1, q2]


def publish_lines(spark: SparkSession, source: str, topic_dir: str, set_aside_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Publish every data line whose first field is a time as one message
    (payload, event_time) into a topic folder; other lines are set aside."""
    lines = stream_log_lines(spark, source, max_files_per_trigger).where(F.col("line_no") >= 1)
    timed = lines.select(
        "file_name", "line_no", strip_trailing_cr(F.col("line")).alias("payload"),
        leading_event_time(F.col("line")).alias("event_time"),
    )
    sent = timed.where(F.col("event_time").isNotNull()).select("payload", "event_time")
    aside = timed.where(F.col("event_time").isNull()).select("file_name", "line_no", "payload")
    q1 = run_until_caught_up(sent.writeStream.format("parquet").outputMode("append"),
                             f"{checkpoint_dir}/topic", topic_dir)
    q2 = run_until_caught_up(aside.writeStream.format("parquet").outputMode("append"),
                             f"{checkpoint_dir}/set-aside", set_aside_dir)
    return [q1, q2]


WINDOW_KEYS = ["freeway_id", "direction", "window_start"]


def _speed_windows(spark: SparkSession, source: str, window_minutes: int, max_files_per_trigger: int | None, *stats: Column) -> DataFrame:
    """``stats`` of the streamed readings per freeway direction and tumbling window from midnight."""
    if window_minutes < 1 or 24 * 60 % window_minutes:
        raise ValueError(f"windows of {window_minutes} minutes don't divide a day")
    lines = stream_log_lines(spark, source, max_files_per_trigger).where(F.col("line_no") >= 1)
    windows = sensor_readings(lines).groupBy("freeway_id", "direction", F.window("event_time", f"{window_minutes} minutes").alias("w")).agg(*stats)
    return windows.withColumn("window_start", F.col("w.start")).drop("w")


def freeway_speed_windows(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                          window_minutes: int = 5, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count and speed sum per (freeway, direction, tumbling window), kept in the
    checkpoint's state store and updated when late readings arrive.

    Each micro-batch's changed windows go to the table in ``table_dir``, which
    ``window_results`` reads. Windows start at whole multiples
    of their length from midnight, so the length must divide a day.
    """
    windows = _speed_windows(spark, source, window_minutes, max_files_per_trigger,
                             F.count(F.lit(1)).alias("readings"), F.sum("speed").alias("speed_sum"))
    writer = windows.writeStream.outputMode("update").foreachBatch(KeyedTable(table_dir, WINDOW_KEYS).write)
    return run_until_caught_up(writer, checkpoint_dir)


def window_results(spark: SparkSession, table_dir: str) -> DataFrame:
    """(freeway_id, direction, window_start, readings, mean_speed) as of the newest micro-batch."""
    return KeyedTable(table_dir, WINDOW_KEYS).read(spark).select(
        *WINDOW_KEYS, "readings", (F.col("speed_sum") / F.col("readings")).alias("mean_speed")
    )


def watch_congestion(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, limit: float = 45.0,
                     window_minutes: int = 15, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep, per freeway direction and window, the readings, those slower than ``limit``, and the lowest speed.

    Late readings change their window, also one that was reported before.
    """
    windows = _speed_windows(spark, source, window_minutes, max_files_per_trigger, F.count(F.lit(1)).alias("readings"),
                             F.count_if(F.col("speed") < limit).alias("slow"), F.min("speed").alias("lowest_speed"))
    writer = windows.writeStream.outputMode("update").foreachBatch(KeyedTable(table_dir, WINDOW_KEYS).write)
    return run_until_caught_up(writer, checkpoint_dir)


def congestion_episodes(spark: SparkSession, table_dir: str, window_minutes: int = 15) -> DataFrame:
    """Runs of adjoining windows in which at least half of the readings were slow, as of the newest micro-batch.

    Returns freeway_id, direction, episode_start, episode_end, readings and lowest_speed.
    """
    slow = KeyedTable(table_dir, WINDOW_KEYS).read(spark).where(2 * F.col("slow") >= F.col("readings"))
    return adjoining_runs(slow, ["freeway_id", "direction"], "window_start", window_minutes).groupBy("freeway_id", "direction", "run").agg(
        F.min("window_start").alias("episode_start"), (F.max("window_start") + F.make_dt_interval(mins=F.lit(window_minutes))).alias("episode_end"),
        F.sum("readings").alias("readings"), F.min("lowest_speed").alias("lowest_speed"),
    ).drop("run")


def _conditions(table_dir: str) -> KeyedTable:
    # the latest time wins, then the highest speed, whatever batch it came in
    return KeyedTable(table_dir, SENSOR_KEY, newest=["event_time", "speed"])


def track_conditions(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a table of every sensor's latest speed up to date as log lines stream in.

    Each micro-batch adds one row per sensor that it holds. Rows are merged by
    event time, so order of arrival, repeats and replayed batches change nothing, and
    no streaming state is needed.
    """
    lines = stream_log_lines(spark, source, max_files_per_trigger).where(F.col("line_no") >= 1)
    table = _conditions(table_dir)

    def update(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(*SENSOR_KEY).agg(F.max(F.struct("event_time", "speed")).alias("latest"))
        table.write(latest.select(*SENSOR_KEY, "latest.*"), batch_id)

    return run_until_caught_up(sensor_readings(lines).writeStream.foreachBatch(update), checkpoint_dir)


def current_conditions(spark: SparkSession, table_dir: str) -> DataFrame:
    """(latitude, longitude, freeway_id, direction, lane, event_time, speed): one row per sensor seen so far."""
    return _conditions(table_dir).read(spark).select(*SENSOR_KEY, "event_time", "speed")
