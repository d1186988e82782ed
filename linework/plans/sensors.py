"""Sensor-log jobs over (file_name, line_no, line) rows.

Line 0 of each file is its header. Data lines are parsed with
``linework.functions.events.sensor_readings``, Column expressions only,
so parsing, validation and quarantine cost one map-only pass. The per-sensor
and per-freeway summaries aggregate partially in every task, which keeps
the hot freeway (a tenth of all readings) from landing in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.events import (
    READING_FIELDS,
    SENSOR_HEADER,
    leading_event_time,
    sensor_line_is_valid,
    sensor_readings,
    sensor_rejects,
    typed_reading_columns,
)
from linework.functions.text import strip_leading_bom, strip_trailing_cr
from linework.operators.aggregates import mean_of_others
from linework.operators.ordering import gap_sessions, late_rows
from linework.operators.sketches import approx_distinct, approx_quantiles
from linework.sinks.text import write_tagged_text, write_text_shards
from linework.sources.text import line_sequence

SENSOR_KEY = ["latitude", "longitude", "freeway_id", "direction", "lane"]


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") >= 1).select("file_name", "line_no", "line")


def valid_readings(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, event_time, latitude, longitude, freeway_id, direction,
    lane, speed) for every valid data line; repeats kept."""
    return sensor_readings(_data_lines(lines)).select("file_name", "line_no", *READING_FIELDS)


def invalid_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, reason) for every data line that is not a reading."""
    return sensor_rejects(_data_lines(lines)).select("file_name", "line_no", "line", "reason")


def run_parse_validate(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Valid readings; invalid lines are written to a Parquet quarantine with a reason."""
    invalid_lines(lines).write.mode("overwrite").parquet(quarantine_dir)
    return valid_readings(lines)


def line_dedup(readings: DataFrame) -> DataFrame:
    """One row per distinct reading (all seven fields equal) with its copy count."""
    return readings.groupBy(*READING_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def readings_per_sensor_day(readings: DataFrame) -> DataFrame:
    """Per sensor and event date: readings, mean, lowest and highest speed."""
    return readings.groupBy(*SENSOR_KEY, F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("speed").alias("mean_speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
    )


def sensor_sessions(readings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each sensor's sessions, split where it was silent for more than ``gap_minutes``."""
    found = gap_sessions(readings, SENSOR_KEY, "event_time", "speed", gap_minutes)
    return found.select(
        *SENSOR_KEY, "session_start", "session_end", F.col("rows").alias("readings"), (F.col("total") / F.col("rows")).alias("mean_speed")
    )


def speed_vs_usual(readings: DataFrame) -> DataFrame:
    """Each freeway direction's hourly speed beside its mean at that hour of all other dates."""
    hourly = readings.groupBy("freeway_id", "direction", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("speed").alias("total")
    )
    usual = mean_of_others(["freeway_id", "direction", F.hour("hour_start")], "readings", "total")
    return hourly.select(
        "freeway_id", "direction", "hour_start", "readings", (F.col("total") / F.col("readings")).alias("mean_speed"), usual.alias("usual_speed")
    )


REJECTED = "rejected"


def name_freeway_files(freeway: str) -> tuple[str, str]:
    """Prefix and suffix of the files of one freeway, or of the rejected lines."""
    return (REJECTED, ".txt") if freeway == REJECTED else (f"freeway-{freeway}", ".csv")


def run_log_split(lines: DataFrame, folder: str, names: Callable[[str], tuple[str, str]] = name_freeway_files) -> DataFrame:
    """Write the data lines, unchanged, as one set of text files per freeway and one for rejected lines.

    ``names`` gives each set its prefix and suffix. Returns (freeway_id, line) as read back.
    """
    freeway = typed_reading_columns(F.col("line"))["freeway_id"].cast("string")
    routed = lines.where(F.col("line_no") >= 1).select(
        F.when(sensor_line_is_valid(F.col("line")), freeway).otherwise(REJECTED).alias("freeway"), "line"
    )
    write_tagged_text(routed, folder, "line", tag="freeway", names=names, gathered=True)
    written = lines.sparkSession.read.option("lineSep", "\n").text(folder)
    return written.select(F.col("freeway").cast("string").try_cast("int").alias("freeway_id"), F.col("value").alias("line"))


def timed_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, event_time) for data lines whose first field is a time."""
    return (
        lines.where(F.col("line_no") >= 1)
        .select("file_name", "line_no", "line", leading_event_time(F.col("line")).alias("event_time"))
        .where(F.col("event_time").isNotNull())
    )


def run_log_merge(lines: DataFrame, folder: str, unreadable_dir: str) -> DataFrame:
    """Write the data lines of all logs as one log in order of time.

    The log is a set of text files that give the sequence when read in order of their
    names. Lines of the same time may stand in any order. Lines whose time
    can't be read go to a Parquet table in ``unreadable_dir``. Returns
    (position, event_time, line), read back from the written log.
    """
    unread = leading_event_time(F.col("line")).isNull()
    _data_lines(lines).where(unread).write.mode("overwrite").parquet(unreadable_dir)
    # the hash lets Spark divide a moment with very many lines between tasks
    merged = timed_lines(lines).orderBy("event_time", F.xxhash64("file_name", "line_no"))
    write_text_shards(merged.select(strip_trailing_cr(F.col("line"))), folder, prefix="merged", suffix=".csv")
    return line_sequence(lines.sparkSession, folder).select("position", leading_event_time(F.col("line")).alias("event_time"), "line")


def speed_forecast(readings: DataFrame, start: str = "2026-03-24 00:00:00", days: int = 7, weight: int = 50) -> DataFrame:
    """The speed to expect on each freeway direction in every hour of the ``days`` from ``start``.

    Learns from readings before ``start`` only. The forecast is the mean speed of
    the direction at that hour of working days or weekends. The fewer readings
    this has, the more it leans on the direction's mean at that hour of all
    days, then on that of all freeways, then on the mean of everything: each wider mean counts
    as much as ``weight`` readings. So hours without any readings have a forecast too.

    The readings are aggregated once; the rest works on 48 rows per direction.
    """
    first = F.lit(start).cast("timestamp_ntz")
    free = lambda time: F.weekday(time) >= 5
    direction = ["freeway_id", "direction"]
    known = readings.where(F.col("event_time") < first).groupBy(
        *direction, free(F.col("event_time")).alias("free"), F.hour("event_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("speed").alias("total"))

    def lean(n: Column, total: Column, wider: Column) -> Column:
        return (F.coalesce(total, F.lit(0.0)) + weight * wider) / (F.coalesce(n, F.lit(0)) + weight)

    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    by_hour = known.groupBy("hour").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    everything = by_hour.agg((F.sum("total") / F.sum("n")).alias("mean")).select("mean", hours)
    general = everything.join(by_hour, "hour", "left").select("hour", lean(F.col("n"), F.col("total"), F.col("mean")).alias("general"))

    slots = known.select(*direction).distinct().select("*", hours).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("free"))
    filled = slots.join(known, [*direction, "free", "hour"], "left").join(general, "hour")
    all_days = Window.partitionBy(*direction, "hour")
    usual = lean(F.sum("n").over(all_days), F.sum("total").over(all_days), F.col("general"))
    forecast = filled.withColumn("usual", usual).withColumn("predicted_speed", lean(F.col("n"), F.col("total"), F.col("usual")))

    coming = F.transform(F.sequence(F.lit(0), F.lit(24 * days - 1)), lambda h: first + F.make_dt_interval(hours=h))
    fitting = F.filter(coming, lambda time: (F.hour(time) == F.col("hour")) & (free(time) == F.col("free")))
    return forecast.select(*direction, F.explode(fitting).alias("hour_start"), "predicted_speed")


def replay_schedule(lines: DataFrame, speed: float = 60.0) -> DataFrame:
    """When a replay at ``speed`` should send each line, relative to the first event.

    offset_seconds = whole seconds from the earliest event time over all
    lines (t0, a scalar subquery) to the line's time, divided by speed.
    Elapsed time counts across days.
    """
    if speed <= 0:
        raise ValueError("speed must be positive")
    timed = timed_lines(lines)
    t0 = timed.select(F.min("event_time")).scalar()
    return timed.select(
        "file_name", "line_no", "event_time",
        (F.timestamp_diff("SECOND", t0, F.col("event_time")).cast("double") / F.lit(float(speed)))
        .alias("offset_seconds"),
    )


def replay_due_batches(schedule: DataFrame) -> DataFrame:
    """Lines grouped by the whole second they fall due in: size and first event time."""
    return schedule.groupBy(F.floor("offset_seconds").cast("bigint").alias("due_second")).agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_event_time")
    )


def out_of_order_lines(lines: DataFrame, chunk_span: int = 1_000_000) -> DataFrame:
    """Lines whose time is earlier than that of a line before them in the same file,
    with the lag to the latest earlier time in whole seconds."""
    late = late_rows(timed_lines(lines).drop("line"), ["file_name"], "line_no", "event_time", chunk_span)
    return late.select(
        "file_name", "line_no", "event_time",
        F.timestamp_diff("SECOND", F.col("event_time"), F.col("latest_before")).alias("lag_seconds"),
    )


def approx_distinct_sensors_per_freeway(readings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct sensors (latitude, longitude, direction, lane) per freeway.

    A sensor is hashed to one 64-bit value before it enters the sketch.
    """
    sensor = F.xxhash64("latitude", "longitude", "direction", "lane")
    return approx_distinct(readings, ["freeway_id"], sensor, "sensors_estimate", lg_config_k)


def approx_speed_quantiles_per_freeway(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per freeway direction."""
    return approx_quantiles(
        readings, ["freeway_id", "direction"], "speed", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy
    )


# DuckDB statements used by the tests as independent checks over a
# ``sensor_lines`` view: the same validity rules, written in SQL.
_TIME_RE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
_DEC_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_VALID_READINGS_CTE = rf"""
stripped AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t
  FROM sensor_lines WHERE line_no >= 1
), fields AS (
  SELECT *, string_split(t, ',') AS p FROM stripped
), typed AS (
  SELECT file_name, line_no, len(p) AS n,
    CASE WHEN regexp_full_match(p[1], '{_TIME_RE}') THEN try_strptime(p[1], '%Y-%m-%d %H:%M:%S') END AS event_time,
    CASE WHEN regexp_full_match(p[2], '{_DEC_RE}') THEN TRY_CAST(p[2] AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(p[3], '{_DEC_RE}') THEN TRY_CAST(p[3] AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(p[4], '[+-]?[0-9]+') THEN TRY_CAST(p[4] AS INTEGER) END AS freeway_id,
    p[5] AS direction,
    CASE WHEN regexp_full_match(p[6], '[+-]?[0-9]+') THEN TRY_CAST(p[6] AS INTEGER) END AS lane,
    CASE WHEN regexp_full_match(p[7], '{_DEC_RE}') THEN TRY_CAST(p[7] AS DOUBLE) END AS speed
  FROM fields
), valid_readings AS (
  SELECT file_name, line_no, event_time, latitude, longitude, freeway_id, direction, lane, speed
  FROM typed
  WHERE n = 7 AND event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND freeway_id IS NOT NULL AND direction IN ('N', 'S', 'E', 'W') AND lane IS NOT NULL
    AND speed IS NOT NULL AND speed >= 0
)"""

SENSOR_LOG_PARSE_VALIDATE_SQL = f"WITH {_VALID_READINGS_CTE} SELECT * FROM valid_readings"

SENSOR_LINE_DEDUP_SQL = f"""
WITH {_VALID_READINGS_CTE}
SELECT event_time, latitude, longitude, freeway_id, direction, lane, speed,
       CAST(count(*) AS BIGINT) AS copies
FROM valid_readings GROUP BY ALL
"""

SENSOR_READINGS_PER_SENSOR_DAY_SQL = f"""
WITH {_VALID_READINGS_CTE}
SELECT latitude, longitude, freeway_id, direction, lane, CAST(event_time AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS readings, avg(speed) AS mean_speed,
       min(speed) AS min_speed, max(speed) AS max_speed
FROM valid_readings GROUP BY ALL
"""

_TIMED_CTE = rf"""
timed AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(split_part(regexp_replace(line, '\r$', ''), ',', 1), '{_TIME_RE}')
              THEN try_strptime(split_part(regexp_replace(line, '\r$', ''), ',', 1), '%Y-%m-%d %H:%M:%S')
         END AS event_time
  FROM sensor_lines WHERE line_no >= 1
), kept AS (SELECT * FROM timed WHERE event_time IS NOT NULL)"""

SENSOR_REPLAY_SCHEDULE_SQL = f"""
WITH {_TIMED_CTE}
SELECT file_name, line_no, event_time,
       CAST(date_diff('second', (SELECT min(event_time) FROM kept), event_time) AS DOUBLE) / 60.0
         AS offset_seconds
FROM kept
"""

SENSOR_REPLAY_DUE_BATCHES_SQL = f"""
SELECT CAST(floor(offset_seconds) AS BIGINT) AS due_second, CAST(count(*) AS BIGINT) AS events,
       min(event_time) AS first_event_time
FROM ({SENSOR_REPLAY_SCHEDULE_SQL}) GROUP BY 1
"""

SENSOR_OUT_OF_ORDER_LINES_SQL = f"""
WITH {_TIMED_CTE}, prior AS (
  SELECT file_name, line_no, event_time,
         max(event_time) OVER (PARTITION BY file_name ORDER BY line_no
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM kept
)
SELECT file_name, line_no, event_time,
       CAST(date_diff('second', event_time, latest_before) AS BIGINT) AS lag_seconds
FROM prior WHERE latest_before > event_time
"""


def file_quality_report(lines: DataFrame, chunk_span: int = 1_000_000) -> DataFrame:
    """Per file: data lines, valid, invalid, late and re-sent lines, header check.

    One windowed pass over (file, chunk of line numbers) finds, for every
    row, the latest earlier time and the line one position before; a small
    per-chunk table carries the latest time across chunk borders and a
    small table of border lines gives the predecessor of each chunk's first
    line. All aggregations stay hash aggregations.
    """
    is_data = F.col("line_no") >= 1
    base = lines.select(
        "file_name", "line_no", "line",
        F.when(is_data, leading_event_time(F.col("line"))).alias("event_time"),
        (is_data & sensor_line_is_valid(F.col("line"))).alias("ok"),
        F.when(F.col("line_no") == 0, strip_trailing_cr(strip_leading_bom(F.col("line"))) == F.lit(SENSOR_HEADER))
        .alias("header_ok"),
        F.floor(F.col("line_no") / F.lit(chunk_span)).alias("_chunk"),
    )
    part = ["file_name", "_chunk"]
    w = Window.partitionBy(*part).orderBy("line_no")
    scanned = base.withColumns({
        "_inside_max": F.max("event_time").over(w.rangeBetween(Window.unboundedPreceding, -1)),
        "_prev_line": F.first("line").over(w.rangeBetween(-1, -1)),
    })
    # Per chunk: the running maximum time of the chunks before it, and the
    # stored line just before the chunk's first line number. Both live in one
    # small table keyed like the window, so joining it back needs no new
    # shuffle of the rows (and is a broadcast while it is small).
    summary = base.groupBy(*part).agg(F.max("event_time").alias("_chunk_max"))
    before = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, F.max("_chunk_max").over(before).alias("_carry_max"))
    border = lines.where(F.pmod(F.col("line_no") + 1, F.lit(chunk_span)) == 0).select(
        "file_name", F.floor((F.col("line_no") + 1) / F.lit(chunk_span)).alias("_chunk"),
        F.col("line").alias("_border_line"),
    ).distinct()
    rows = scanned.join(carry.join(border, part, "full"), part, "left")
    prior = F.greatest("_inside_max", "_carry_max")
    previous = F.coalesce(
        F.col("_prev_line"),
        F.when(F.col("line_no") == F.col("_chunk") * F.lit(chunk_span), F.col("_border_line")),
    )
    late = F.col("event_time").isNotNull() & (prior > F.col("event_time"))
    repeated = (F.col("line_no") >= 2) & (previous == F.col("line"))
    return (
        rows.groupBy("file_name")
        .agg(
            F.count(F.when(is_data, F.lit(1))).alias("lines"),
            F.count(F.when(F.col("ok"), F.lit(1))).alias("valid"),
            F.count(F.when(late, F.lit(1))).alias("late"),
            F.count(F.when(repeated, F.lit(1))).alias("repeated"),
            F.coalesce(F.bool_and("header_ok"), F.lit(False)).alias("header_ok"),
        )
        .select(
            "file_name", "lines", "valid", (F.col("lines") - F.col("valid")).alias("invalid"),
            "late", "repeated", "header_ok",
        )
    )

PARSE_EVENT_TIME_SQL = f"WITH {_TIMED_CTE} SELECT file_name, line_no, event_time FROM timed"

SENSOR_SESSIONS_SQL = f"""
WITH {_VALID_READINGS_CTE}, marked AS (
  SELECT *, CASE WHEN event_time <= lag(event_time) OVER sensor + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM valid_readings
  WINDOW sensor AS (PARTITION BY latitude, longitude, freeway_id, direction, lane ORDER BY event_time)
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY latitude, longitude, freeway_id, direction, lane ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT latitude, longitude, freeway_id, direction, lane, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS readings, avg(speed) AS mean_speed
FROM numbered GROUP BY latitude, longitude, freeway_id, direction, lane, session
"""

FREEWAY_SPEED_VS_USUAL_SQL = f"""
WITH {_VALID_READINGS_CTE}, hourly AS (
  SELECT freeway_id, direction, date_trunc('hour', event_time) AS hour_start, count(*) AS readings, avg(speed) AS mean_speed
  FROM valid_readings GROUP BY ALL
)
SELECT freeway_id, direction, hour_start, readings, mean_speed,
       (SELECT sum(o.mean_speed * o.readings) / sum(o.readings) FROM hourly o
        WHERE o.freeway_id = h.freeway_id AND o.direction = h.direction AND hour(o.hour_start) = hour(h.hour_start)
          AND o.hour_start <> h.hour_start) AS usual_speed
FROM hourly h
"""

ALERT_SPEED_CONTEXT_SQL = f"""
WITH {_VALID_READINGS_CTE}, alerts AS (
  SELECT message_id, publish_time, CAST(payload->>'freeway' AS INTEGER) AS freeway_id, payload->>'level' AS level
  FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY delivery_attempt) AS nth FROM topic_messages WHERE topic = 'alerts')
  WHERE nth = 1
)
SELECT message_id, publish_time, a.freeway_id, level, count(speed) AS readings, avg(speed) AS mean_speed
FROM alerts a LEFT JOIN valid_readings r
  ON r.freeway_id = a.freeway_id AND event_time > publish_time - INTERVAL 60 MINUTE AND event_time <= publish_time
GROUP BY ALL
"""

# The merged log's rows; positions within the same event time are open.
MERGED_LINES_SQL = f"""
WITH {_TIMED_CTE}
SELECT kept.event_time, regexp_replace(line, '\\r$', '') AS line
FROM (SELECT DISTINCT file_name, line_no, event_time FROM kept) kept JOIN sensor_lines USING (file_name, line_no)
"""
