"""From raw documents to packed token ids: filter, deduplicate, decontaminate, mix, pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written before the next stage reads it. All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.contamination import contamination
from linework.llm.mixing import mix_sources
from linework.llm.near_duplicates import near_duplicates
from linework.llm.packing import pack_tokens, read_ranks
from linework.llm.quality import score_quality
from linework.llm.stores import broadcast_if_small, stored, with_row_key

#: What tells rows apart, also without an id or with a shared one.
ROW = ("row_id", "row_tag")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_quality(docs, labels).filter("accepted").select(docs.columns)


def keep_first_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    keyed = with_row_key(docs)
    found = near_duplicates(keyed, key=ROW)
    # texts that share the smallest id, or have none: the smallest tag stays
    tags = found.filter("kept AND root IS NOT NULL").groupBy("root").agg(F.min("row_tag").alias("first_tag"), F.max("row_tag").alias("last_tag"))
    tags = stored(tags.filter("first_tag <> last_tag").select("root", "first_tag"), "first-tags")
    others = found.filter("kept").join(broadcast_if_small(tags), "root").filter("row_tag <> first_tag")
    gone = stored(found.filter("NOT kept").select(*ROW).union(others.select(*ROW)).distinct(), "gone")
    left = keyed.join(broadcast_if_small(gone), [*ROW], "left_anti")
    repeated = found.filter("kept").groupBy(*ROW).count().filter("count > 1").limit(1).count()
    return (left.dropDuplicates([*ROW]) if repeated else left).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, exactly or with one changed."""
    found = contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    bad = stored(found.filter("contaminated OR near").select("row_id", "row_tag").distinct(), "contaminated")
    return with_row_key(docs).join(broadcast_if_small(bad), ["row_id", "row_tag"], "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources come near their target weights."""
    keyed = with_row_key(docs)
    taken = mix_sources(keyed, key=ROW).groupBy(*ROW, F.col("source").alias("mixed_source")).agg(F.sum("copies").alias("copies"), F.count("*").alias("n"))
    taken = stored(taken, "copies")
    if taken.filter("n > 1").limit(1).count():  # equal rows: one stands for all, with the copies of all
        keyed = keyed.dropDuplicates([*ROW, "source"])
    wanted = broadcast_if_small(taken.filter("copies > 0").drop("n"))
    repeated = keyed.join(wanted, [*ROW]).filter("source <=> mixed_source").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows of 2048 token ids. TOKENIZER_DIR names the folder of the vocabulary."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack_tokens(docs, ranks)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_first_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
