"""Nearest vectors by inner product, with multi-index hashing of learned binary codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linework.llm.stores import stored

#: Code bits, their substrings, and by how many bits a probed substring may differ.
BITS, PARTS, PROBE = 64, 8, 2
#: Codes farther away than this aren't compared as floats.
RADIUS = 30
SAMPLE, BLOCK = 10_000, 20_000


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs keep the sample's neighbourhoods best (iterative quantisation)."""
    rng = np.random.Generator(np.random.PCG64(1))
    centre = sample.mean(0)
    moved = sample - centre
    axes = np.linalg.eigh(moved.T @ moved)[1][:, ::-1][:, :BITS]
    parts = []
    while sum(p.shape[1] for p in parts) < BITS:  # fewer dimensions than bits: several rotations
        rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(moved @ axes @ rotation > 0, 1.0, -1.0).T @ (moved @ axes))
            rotation = (u @ v).T
        parts.append(axes @ rotation)
    return centre, np.concatenate(parts, 1)[:, :BITS]


def _codes(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return np.packbits((vectors - centre) @ projection > 0, axis=1).view(np.uint64).ravel()


class SubstringIndex:
    """Codes by each of their eight bytes. Any code within 23 bits of a query has a byte within 2 bits of the query's."""

    def __init__(self, codes: np.ndarray):
        self.codes, keys = codes, np.arange(256)
        near = np.bitwise_count(keys[:, None] ^ keys) <= PROBE
        self.lists = []
        for own in codes.view(np.uint8).reshape(-1, PARTS).T:
            order = np.argsort(own, kind="stable")
            buckets = np.split(order, np.searchsorted(own[order], keys[1:]))
            self.lists.append([np.concatenate([buckets[k] for k in np.flatnonzero(row)]) for row in near])

    def search(self, code: np.uint64) -> np.ndarray:
        seen = np.zeros(len(self.codes), bool)
        for lists, key in zip(self.lists, np.array([code]).view(np.uint8)):
            seen[lists[key]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.codes[found] ^ code) <= RADIUS]


def nearest_vectors(vectors: DataFrame, queries: str, count: int = 20) -> DataFrame:
    """The ``count`` nearest rows found for each row of ``vectors`` that fits the condition ``queries``.

    ``vectors`` has vec_id and embedding. Returns query_id, rank from 1,
    vec_id and score, the inner product in double precision; ties go to the
    smaller vec_id, and no row finds its own id. Longer vectors would look
    near to all, so codes are learned with one more dimension that gives all
    vectors the same length. The rotation is learned from at most 10,000 rows;
    every row is indexed, in blocks, and each block is probed by all queries.

    Equal vectors are searched once. Rows without an id and vectors that are
    null, zero, of another length than most, or that hold null or non-finite
    components take no part.
    """
    finite = "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)"
    rows = vectors.filter(finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = stored(rows.filter(F.size("embedding") == size["n"]).distinct().withColumn("same", F.xxhash64("embedding")), "vectors")

    # the smallest ids of equal vectors are all that can be among the nearest
    order = F.row_number().over(W.partitionBy("same").orderBy("vec_id"))
    distinct = rows.withColumn("place", order).filter(f"place <= {count + 1}").groupBy("same", "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = stored(distinct, "distinct-vectors")
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    longest, total = distinct.agg(F.max(length), F.count("*")).first()
    sample = np.stack(distinct.select("same", "embedding").orderBy("same").limit(SAMPLE).toPandas()["embedding"])

    def level(x: np.ndarray) -> np.ndarray:
        return np.concatenate([x, np.sqrt(np.maximum(longest - (x**2).sum(1), 0))[:, None]], 1)

    centre, projection = learn_rotation(level(sample))
    asked = stored(rows.filter(queries).select(F.col("vec_id").alias("query_id"), "same"), "queries")
    wanted = distinct.join(asked.select("same").distinct(), "same", "left_semi").select("same", "embedding").toDF("asked", "vector")
    blocks, chunks = -(-total // BLOCK), 1 + asked.count() // BLOCK

    def search(index: pa.Table, asking: pa.Table) -> pa.Table:
        matrix = lambda t, name: np.array(t.column(name).combine_chunks().flatten()).reshape(t.num_rows, -1)
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if index.num_rows and asking.num_rows:
            own, other = matrix(index, "embedding"), matrix(asking, "vector")
            ids = index.column("ids").to_pylist()
            table = SubstringIndex(_codes(level(own), centre, projection))
            codes = _codes(np.concatenate([other, np.zeros((len(other), 1))], 1), centre, projection)
            for same, vector, code in zip(asking.column("asked").to_numpy(), other, codes):
                found = table.search(code)
                if len(found) <= count and len(own) > len(found):
                    found = np.arange(len(own))  # too few in the radius: compare all
                score = own[found] @ vector
                if len(found) > count + 1:
                    least = np.partition(score, -count - 1)[-count - 1]
                    found, score = found[score >= least], score[score >= least]
                pairs = sorted((-s, i) for s, k in zip(score.tolist(), found) for i in ids[k])[: count + 1]
                out[0].append(np.full(len(pairs), same))
                out[1].append(np.array([i for _, i in pairs], np.int64))
                out[2].append(np.array([-s for s, _ in pairs]))
        return pa.table(dict(zip(("same", "vec_id", "score"), map(np.concatenate, out))))

    deal = lambda key, n, other: [F.expr(f"pmod({key}, {n}L)").alias("own"), F.explode(F.expr(f"sequence(0L, {other - 1}L)")).alias("other")]
    left = distinct.select("embedding", "ids", *deal("same", blocks, chunks)).withColumn("piece", F.col("own") * chunks + F.col("other"))
    right = wanted.select("asked", "vector", *deal("asked", chunks, blocks)).withColumn("piece", F.col("other") * chunks + F.col("own"))
    found = left.drop("own", "other").groupBy("piece").cogroup(right.drop("own", "other").groupBy("piece")).applyInArrow(search, "same long, vec_id long, score double")
    best = found.withColumn("place", F.row_number().over(W.partitionBy("same").orderBy(F.desc("score"), "vec_id"))).filter(f"place <= {count + 1}")
    ranked = asked.join(stored(best, "nearest"), "same").filter("vec_id <> query_id")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return ranked.withColumn("rank", rank).filter(f"rank <= {count}").select("query_id", "rank", "vec_id", "score")
