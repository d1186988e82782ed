"""Measures over graphs that are tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import new_work_dir


def page_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, precision: float = 0.001) -> DataFrame:
    """(node, rank) by PageRank: each node passes its rank on in equal parts over its links.

    ``nodes`` has one column of distinct values; ``links`` has two, from and to,
    both among the nodes and without repeated rows. Nodes without links pass
    their rank on to all nodes. Ranks sum to 1.

    Passes go on until every rank is within ``precision`` of its own exact value.
    No rank is below (1 - damping) / n, and the ranks of a pass are off by at most
    damping / (1 - damping) times what the pass has moved, so this can be told from the
    sum of all moves. Each pass is written to the shared work folder and the
    next one starts from there, so lineage stays short and a lost executor costs one pass.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark, folder = nodes.sparkSession, new_work_dir(nodes.sparkSession, "page-rank")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    edges = links.toDF("node", "target")
    ways = edges.groupBy("node").agg(F.count(F.lit(1)).alias("ways"))
    edges = written(edges.join(ways, "node"), "links")
    start = nodes.toDF("node").join(ways, "node", "left").select("node", F.col("ways").isNull().alias("ends"))
    start = written(start, "nodes")
    n, ends = start.agg(F.count(F.lit(1)), F.count(F.when(F.col("ends"), 1))).first()
    ranks = start.withColumn("rank", F.lit(1.0 / max(n, 1)))
    kept, moved, passes = ends / max(n, 1), 1.0, 0
    while n and moved * damping > precision * (1 - damping) ** 2 / n:
        shares = edges.join(ranks, "node").groupBy(F.col("target").alias("node")).agg(F.sum(F.col("rank") / F.col("ways")).alias("got"))
        rank = (1 - damping + damping * kept) / n + damping * F.coalesce("got", F.lit(0.0))
        ranks = ranks.withColumnRenamed("rank", "before").join(shares, "node", "left").select("node", "ends", rank.alias("rank"), "before")
        ranks = written(ranks, f"pass-{passes}")
        moved, kept = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before"))), F.sum(F.when(F.col("ends"), F.col("rank")).otherwise(0.0))).first()
        ranks, passes = ranks.drop("before"), passes + 1
    return ranks.select("node", "rank")
