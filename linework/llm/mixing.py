"""Mix document sources to target weights with Sainte-Lague quotas of equal blocks of words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linework.llm.stores import stored
from linework.llm.text import TOKEN

BLOCK_WORDS = 64
SHARD_WORDS = 2_000_000


def apportion(weights: np.ndarray, most: np.ndarray, seats: int) -> np.ndarray:
    """Deal seats one by one to the highest quotient weight / (2 * own seats + 1), none beyond ``most``.

    Ties go to the first. The quotient at which the last seat falls is found by
    bisection, so the cost doesn't depend on the number of seats.
    """
    weights, most = np.asarray(weights, float), np.asarray(most, np.int64)
    seats = min(int(seats), int(most[weights > 0].sum()))
    if seats <= 0:
        return np.zeros(len(weights), np.int64)

    def above(quotient: float) -> np.ndarray:
        return np.minimum(most, np.floor((weights / quotient + 1) / 2).astype(np.int64)) * (weights > 0)

    low, high = weights[weights > 0].min() / (2.0 * most.max() + 2), weights.max() * 2
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle).sum() >= seats else (low, middle)
    dealt = above(high)
    while (left := seats - int(dealt.sum())) > 0:
        quotient = np.where(dealt < most, weights / (2 * dealt + 1), -1.0)
        dealt[np.argsort(-quotient, kind="stable")[: min(left, max(1, int((quotient >= quotient.max() * (1 - 1e-12)).sum())))]] += 1
    return dealt


def capped_targets(sizes: np.ndarray, weights: np.ndarray, total: float, repeats: float) -> np.ndarray:
    """Share ``total`` by weight; a source's excess over ``repeats`` times its size is shared again by the others."""
    target, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        rest = total - target[~open_].sum()
        share = rest * weights / weights[open_].sum()
        over = open_ & (share > repeats * sizes)
        if not over.any():
            target[open_] = share[open_]
            break
        target[over] = repeats * sizes[over]
        open_ &= ~over
    return target


def _chosen(words: Column) -> Column:
    """Words that the evenly spaced chosen blocks hold among the first ``words`` of a shard."""
    block = F.floor(words / BLOCK_WORDS)

    def before(b: Column) -> Column:
        return F.floor((b + F.col("offset")) * F.col("extra") / F.col("blocks")) - F.floor(F.col("offset") * F.col("extra") / F.col("blocks"))

    return before(block) * BLOCK_WORDS + (words % BLOCK_WORDS) * (before(block + 1) - before(block))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 0, key: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Sources in code point order, null last, have the given weights in turn.
    The mix has ``share`` times all words, and takes no source or document
    more than ``repeats`` times. Blocks of 64 words are dealt to sources, then
    to shards of each source, by highest quotient. A shard lays its documents
    end to end in an order that the seed gives; it is taken whole as often as
    its quota allows, and evenly spaced blocks make up the rest.

    Returns per row: doc_id, source, size, source_size, target, taken, and
    copies: how often a mix of whole documents holds this one, which is the
    number of chosen blocks that have its first word. Null texts have size 0;
    a null doc_id is a document too. ``key`` names columns that tell apart rows
    that share a doc_id; they are returned too, and help to spread such rows.
    """
    sized = stored(docs.select("doc_id", *key, "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(TOKEN)).cast("long").alias("size")), "sizes")
    totals = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = np.array([r[1] for r in totals], float)
    parts = np.maximum(1, np.ceil(sizes / SHARD_WORDS)).astype(int)
    cycle = np.array([weights[k % len(weights)] for k in range(len(totals))], float)
    targets = capped_targets(sizes, cycle, share * sizes.sum(), repeats)
    per_source = pd.DataFrame({
        "name": [r[0] for r in totals], "source_size": sizes.astype(np.int64), "target": targets, "parts": parts,
    })
    spark = docs.sparkSession
    schema = f"name {docs.schema['source'].dataType.simpleString()}, source_size long, target double, parts int"
    rows = [(r[0], int(r[1]), float(r[2]), int(r[3])) for r in per_source.itertuples(index=False, name=None)]
    sources = spark.createDataFrame(rows, schema)

    placed = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "shard", F.expr(f"pmod(xxhash64({', '.join(['doc_id', *key])}, {seed}), parts)")
    )
    shards = placed.groupBy("name", "shard").agg(F.sum("size").alias("words"))
    # one row for each shard, so at most one for every two million words and source
    shards = shards.toPandas().sort_values(["name", "shard"], na_position="last").reset_index(drop=True)
    blocks = -(-shards["words"].to_numpy(np.int64) // BLOCK_WORDS)
    place = {name: k for k, name in enumerate(r[0] for r in totals)}
    owner = np.array([place[None if pd.isna(n) else n] for n in shards["name"]], int)
    room = np.bincount(owner, blocks, len(totals)).astype(np.int64) * repeats
    quotas = apportion(cycle, room, round(targets.sum() / BLOCK_WORDS))
    quota = np.zeros(len(shards), np.int64)
    for k in range(len(totals)):
        own = owner == k
        quota[own] = apportion(shards["words"].to_numpy(float)[own], blocks[own] * repeats, quotas[k])
    offsets = np.random.Generator(np.random.PCG64(seed)).integers(0, np.maximum(blocks, 1))
    whole, extra = np.divmod(quota, np.maximum(blocks, 1))
    plan = [
        (totals[o][0], int(s), int(w), int(e), int(b), int(f))
        for o, s, w, e, b, f in zip(owner, shards["shard"], whole, extra, np.maximum(blocks, 1), offsets)
    ]
    plan = spark.createDataFrame(plan, f"{schema.split(',')[0]}, shard long, whole long, extra long, blocks long, offset long")

    order = W.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", *key, F.lit(seed + 1)), "doc_id", *key, "size")
    ends = placed.withColumn("end", F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0))).drop("name")
    planned = ends.alias("e").join(
        F.broadcast(plan).alias("p"), F.expr("e.source <=> p.name AND e.shard = p.shard")
    ).withColumn("begin", F.col("end") - F.col("size"))
    block = F.floor(F.col("begin") / BLOCK_WORDS) * BLOCK_WORDS
    first = ((_chosen(block + BLOCK_WORDS) - _chosen(block)) / BLOCK_WORDS).cast("long")
    return planned.select(
        "doc_id", *key, "source", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + _chosen(F.col("end")) - _chosen(F.col("begin"))).cast("long").alias("taken"),
        (F.col("whole") + first).alias("copies"),
    )
