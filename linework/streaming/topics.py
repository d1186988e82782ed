"""Streaming jobs over pulled topic messages arriving as Parquet files.

Message columns: message_id, topic, publish_time, delivery_attempt,
ordering_key, payload. Every job keeps its progress in its own checkpoint,
so it can be stopped and restarted without losing or repeating rows, and
a rerun after everything was consumed adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linework.sources.stores import MessageStore, as_store
from linework.streaming.runner import KeyedTable, run_until_caught_up


def stream_messages(spark: SparkSession, source: str | MessageStore, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of messages from a folder of Parquet files or any other store."""
    return as_store(source).read_stream(spark, max_files_per_trigger)


def subscriber_pull(spark: SparkSession, source: str | MessageStore, subscriber: str | MessageStore, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Deliver every message to one subscriber's folder or store exactly once.

    The subscriber's checkpoint is its acknowledgement: the file sink
    commits the delivered files before the checkpoint records the batch as
    done. A second subscriber uses its own folder and checkpoint.
    """
    messages = stream_messages(spark, source, max_files_per_trigger=max_files_per_trigger)
    return run_until_caught_up(as_store(subscriber).stream_writer(messages), checkpoint_dir)


def archive_partitioned(spark: SparkSession, source: str | MessageStore, archive_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Archive every message, unchanged, partitioned by topic and publish date."""
    messages = stream_messages(spark, source, max_files_per_trigger=max_files_per_trigger)
    dated = messages.withColumn("publish_date", F.to_date("publish_time"))
    return run_until_caught_up(
        dated.writeStream.format("parquet").partitionBy("topic", "publish_date").outputMode("append"),
        checkpoint_dir, archive_dir,
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archive with topic text kept exactly (partition values are not re-typed)."""
    spark_conf_key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    previous = spark.conf.get(spark_conf_key)
    spark.conf.set(spark_conf_key, "false")
    try:
        df = spark.read.parquet(archive_dir)
        df = df.select(
            "topic", F.col("publish_date").cast("date").alias("publish_date"), "message_id",
            "publish_time", "delivery_attempt", "ordering_key", "payload",
        )
        df.schema  # resolve while inference is off
    finally:
        spark.conf.set(spark_conf_key, previous)
    return df


MESSAGE_KEY = ["message_id"]


def dedup_messages(spark: SparkSession, source: str | MessageStore, table_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one row per message id, merging redeliveries as they stream in.

    The merge is a stateful aggregation by message_id (state in the
    checkpoint); each micro-batch's changed messages go to the table in ``table_dir``.
    """
    messages = stream_messages(spark, source, max_files_per_trigger=max_files_per_trigger)
    merged = messages.groupBy("message_id").agg(
        F.max("topic").alias("topic"),
        F.max("publish_time").alias("publish_time"),
        F.max("ordering_key").alias("ordering_key"),
        F.max("payload").alias("payload"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("delivery_attempt").alias("max_attempt"),
    )
    return run_until_caught_up(
        merged.writeStream.outputMode("update").foreachBatch(KeyedTable(table_dir, MESSAGE_KEY).write), checkpoint_dir
    )


def deduplicated_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per message id, as of the newest micro-batch."""
    return KeyedTable(table_dir, MESSAGE_KEY).read(spark).select(
        "message_id", "topic", "publish_time", "ordering_key", "payload", "deliveries", "max_attempt"
    )


HOUR_KEYS = ["topic", "hour_start", "message_id"]


def hourly_counts(spark: SparkSession, source: str | MessageStore, table_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Deliveries per (topic, publish hour, message id), kept as streaming state.

    Late messages update their own hour; ``hourly_results`` turns the latest
    state into distinct messages and deliveries per topic and hour.
    """
    messages = stream_messages(spark, source, max_files_per_trigger=max_files_per_trigger)
    # A one-hour tumbling window keeps the wall-clock (timestamp_ntz) type,
    # independent of the session time zone.
    per_message = messages.groupBy(
        "topic", F.window("publish_time", "1 hour").start.alias("hour_start"), "message_id"
    ).agg(F.count(F.lit(1)).alias("deliveries"))
    return run_until_caught_up(
        per_message.writeStream.outputMode("update").foreachBatch(KeyedTable(table_dir, HOUR_KEYS).write),
        checkpoint_dir,
    )


def hourly_results(spark: SparkSession, table_dir: str) -> DataFrame:
    """(topic, hour_start, messages, deliveries) as of the newest micro-batch."""
    latest = KeyedTable(table_dir, HOUR_KEYS).read(spark)
    return latest.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("deliveries").cast("bigint").alias("deliveries")
    )
