"""Intermediate tables in the shared folder, and joins that check a side's size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.session import new_work_dir

BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs a reread and
    not the steps before. The folder is the one of ``spark.checkpoint.dir``.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task for ``mapInArrow`` that ends by giving Arrow's unused memory back.

    Spark keeps Python processes for later tasks; without this, each one holds
    on to the memory of the largest batches that it has seen.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return run


def broadcast_if_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has few rows.

    A larger table is returned as it is; the join then shuffles both sides.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_id`` and ``row_tag``, two longs that identify a row's text.

    The id is doc_id, with null as the largest long. The tag is 0 unless the
    id is null or stands for several texts; then it is a hash of the text.
    Rows that are equal in both hold the same text.
    """
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    texts = docs.select(row_id.alias("shared_id"), F.xxhash64("text").alias("h"))
    several = texts.groupBy("shared_id").agg(F.min("h").alias("low"), F.max("h").alias("high"))
    several = stored(several.filter(f"low <> high OR shared_id = {2**63 - 1}").select("shared_id"), "shared-ids")
    return (
        docs.withColumn("row_id", row_id)
        .join(broadcast_if_small(several), F.col("row_id") == F.col("shared_id"), "left")
        .withColumn("row_tag", F.expr("IF(shared_id IS NULL, 0L, xxhash64(text))"))
        .drop("shared_id")
    )
