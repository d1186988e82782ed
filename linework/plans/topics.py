"""Message-topic jobs over pulled messages:
(message_id, topic, publish_time, delivery_attempt, ordering_key, payload).

A message id identifies a message exactly; every delivery of it carries the
same content, so "one row per message" is a de-duplication by id.
Arrival order is the row order inside each stored file, which Parquet
exposes as ``_metadata.row_index``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.events import READING_FIELDS, sensor_readings, sensor_rejects
from linework.operators.ordering import late_rows, trailing_stats
from linework.operators.sketches import approx_distinct
from linework.sources.stores import MessageStore

ROAD_OBS_TOPIC = "road-obs"
ALERTS_TOPIC = "alerts"


def with_arrival(messages: DataFrame) -> DataFrame:
    """Add ``arrival_file`` and ``arrival_index`` (row position within that file).
    ``messages`` must be a direct Parquet scan."""
    return messages.withColumns(
        {"arrival_file": F.col("_metadata.file_path"), "arrival_index": F.col("_metadata.row_index")}
    )


def late_messages(messages: DataFrame, chunk_span: int = 1_000_000) -> DataFrame:
    """Messages that arrive after a message of the same topic published later.

    Each stored file is its own arrival sequence. lag_seconds is the time,
    with fraction, from the message's publish time to the latest publish
    time among earlier arrivals of its topic in its file.
    """
    arrived = with_arrival(messages).select(
        "arrival_file", "arrival_index", "topic", "message_id", "delivery_attempt", "publish_time"
    )
    late = late_rows(arrived, ["arrival_file", "topic"], "arrival_index", "publish_time", chunk_span)
    return late.select(
        "topic", "message_id", "delivery_attempt", "publish_time",
        (F.timestamp_diff("MICROSECOND", F.col("publish_time"), F.col("latest_before")) / F.lit(1e6))
        .alias("lag_seconds"),
    )


def approx_distinct_messages_per_topic(messages: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct message ids per topic."""
    return approx_distinct(messages, ["topic"], F.col("message_id"), "messages_estimate", lg_config_k)


def unique_messages(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per message id (optionally of one topic).

    Every delivery of a message carries the same content, so de-duplicating
    on all selected columns equals de-duplicating on the id; grouping on
    keys only keeps it a hash aggregation (no sort of the messages).
    """
    if topic is not None:
        messages = messages.where(F.col("topic") == F.lit(topic))
    return messages.distinct()


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message id, as its delivery with the lowest delivery_attempt has it."""
    others = [c for c in messages.columns if c != "message_id"]
    first = messages.groupBy("message_id").agg(F.min_by(F.struct(*others), "delivery_attempt").alias("first"))
    return first.select("message_id", "first.*")


def freeway_alerts(messages: DataFrame) -> DataFrame:
    """(message_id, publish_time, payload, freeway_id, level) of every alert; freeway_id is NULL if the payload doesn't read."""
    sent = first_deliveries(messages.where(F.col("topic") == F.lit(ALERTS_TOPIC)).drop("topic", "ordering_key"))
    read = F.from_json("payload", "freeway int, level string")
    return sent.select("message_id", "publish_time", "payload", read["freeway"].alias("freeway_id"), read["level"].alias("level"))


def run_alert_speed_context(messages: DataFrame, readings: DataFrame, set_aside_dir: str, span_minutes: int = 60) -> DataFrame:
    """Each alert with the number and mean speed of its freeway's readings in the time before it.

    Alerts whose payload doesn't read are written to ``set_aside_dir``.
    """
    alerts = freeway_alerts(messages)
    alerts.where(F.col("freeway_id").isNull()).select("message_id", "publish_time", "payload").write.mode("overwrite").parquet(set_aside_dir)
    known = alerts.where(F.col("freeway_id").isNotNull()).drop("payload")
    found = trailing_stats(known, "publish_time", readings, "event_time", "freeway_id", "speed", span_minutes)
    return found.withColumnsRenamed({"rows": "readings", "mean": "mean_speed"})


def relay_backlog(spark: SparkSession, source: MessageStore, target: MessageStore, resume: bool = False) -> DataFrame:
    """Relay every message that waits in one store to another, once, and return what the target holds.

    A message is sent as its delivery with the lowest delivery_attempt has it. With ``resume``,
    messages that the target has already are left out, so a relay that stopped can be run again.
    """
    waiting = first_deliveries(source.read(spark))
    if resume:
        waiting = waiting.join(target.read(spark).select("message_id"), "message_id", "left_anti")
    target.write(waiting)
    return target.read(spark).select("message_id", "topic", "publish_time", "ordering_key", "payload")


def road_obs_readings(messages: DataFrame) -> DataFrame:
    """(message_id, typed reading) for each road-observation message with a valid payload."""
    road = messages.where(F.col("topic") == F.lit(ROAD_OBS_TOPIC)).select("message_id", "payload")
    return sensor_readings(unique_messages(road), "payload").select("message_id", *READING_FIELDS)


def road_obs_dead_letters(messages: DataFrame) -> DataFrame:
    """(message_id, payload, reason) for road-observation messages that do not parse."""
    road = messages.where(F.col("topic") == F.lit(ROAD_OBS_TOPIC)).select("message_id", "payload")
    return sensor_rejects(unique_messages(road), "payload").select("message_id", "payload", "reason")


def run_road_obs_payload_readings(messages: DataFrame, dead_letter_dir: str) -> DataFrame:
    """Typed readings of the road-observation topic; bad payloads are dead-lettered."""
    road_obs_dead_letters(messages).write.mode("overwrite").parquet(dead_letter_dir)
    return road_obs_readings(messages)


TOPIC_LATE_MESSAGES_SQL = """
WITH arrived AS (
  SELECT topic, message_id, delivery_attempt, publish_time,
         max(publish_time) OVER (PARTITION BY topic ORDER BY rn
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM (SELECT *, row_number() OVER () AS rn FROM topic_messages)
)
SELECT topic, message_id, delivery_attempt, publish_time,
       CAST(date_diff('microsecond', publish_time, latest_before) AS DOUBLE) / 1e6 AS lag_seconds
FROM arrived WHERE latest_before > publish_time
"""


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per topic and publish date: distinct messages, delivery rows, messages
    delivered again (an attempt above 1) and duplicate rows (rows beyond the
    first of each (message_id, delivery_attempt)).

    Rows are first reduced per message, spread by message id, so the hot
    topic is pre-aggregated before the per-topic step.
    """
    per_message = messages.groupBy(
        "topic", F.to_date("publish_time").alias("publish_date"), "message_id"
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("delivery_attempt").alias("_attempts"),
        F.max("delivery_attempt").alias("_max_attempt"),
    )
    return per_message.groupBy("topic", "publish_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_rows").cast("bigint").alias("deliveries"),
        F.count(F.when(F.col("_max_attempt") > 1, F.lit(1))).alias("redelivered_messages"),
        F.sum(F.col("_rows") - F.col("_attempts")).cast("bigint").alias("duplicate_rows"),
    )


TOPIC_REDELIVERY_REPORT_SQL = """
WITH per_message AS (
  SELECT topic, CAST(publish_time AS DATE) AS publish_date, message_id,
         count(*) AS rows_, count(DISTINCT delivery_attempt) AS attempts, max(delivery_attempt) AS max_attempt
  FROM topic_messages GROUP BY ALL
)
SELECT topic, publish_date, CAST(count(*) AS BIGINT) AS messages, CAST(sum(rows_) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE max_attempt > 1) AS BIGINT) AS redelivered_messages,
       CAST(sum(rows_ - attempts) AS BIGINT) AS duplicate_rows
FROM per_message GROUP BY topic, publish_date
"""
