"""Near-duplicate documents by b-bit MinHash.

Each document becomes the set of its word shingles, and sets that share one
of 40 band keys, each of five whole minima, are candidates. Of 2048 minima
per candidate the low four bits are kept, packed into 1 KB. Bit counts
over two such signatures estimate the similarity, corrected for chance
matches of the kept bits; what comes near the threshold is confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.components import connected_components, contracted
from linework.llm.hashing import lower_ascii, mix, space_words, span_hashes, text_buffer
from linework.llm.stores import broadcast_if_small, stored, tidy

MINIMA, BITS, BANDS, BAND_ROWS = 2048, 4, 40, 5
WORDS = MINIMA // 64
#: Four and a half standard deviations of the estimate for a pair right at 0.8.
MARGIN = 0.042
#: Members of a bucket that are compared in one piece.
BLOCK = 1000

_SHINGLE = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles of each text.

    Words are lower-cased in A-Z and separated by ASCII whitespace. A text
    of fewer words has its whole word sequence as its one shingle; a text
    without words, or null, has none.
    """
    data, offsets = text_buffer(texts)
    data = lower_ascii(data)
    starts, ends, first = space_words(data, offsets)
    words = span_hashes(data, starts, ends)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        own = words[begin:end]
        width = min(size, len(own))
        if not width:
            yield own
            continue
        rolled = np.full(len(own) - width + 1, width, np.uint64)
        for k in range(width):
            rolled = mix(rolled * _SHINGLE + own[k : len(own) - width + 1 + k])
        yield np.unique(rolled)


def _minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each multiplicative permutation of 32-bit hashes."""
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    product = np.empty((64, len(factors)), np.uint32)
    for k in range(0, len(x), 64):
        part = np.multiply(x[k : k + 64], factors, out=product[: len(x) - k])
        np.minimum(low, part.min(0), out=low)
    return low


def _factors() -> np.ndarray:
    rng = np.random.Generator(np.random.PCG64(7))
    return rng.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _set_hash(shingles: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int(mix(shingles.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def band_keys(docs: DataFrame, size: int, key: tuple[str, ...] = ()) -> DataFrame:
    """Per document: its ``key`` columns, shingle count, a hash ``class`` of the whole set, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _factors()[: BANDS * BAND_ROWS]
        lift = np.arange(1, BAND_ROWS + 1, dtype=np.uint64) * _SHINGLE
        for batch in _slices(batches):
            counts, classes, lows = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                classes.append(_set_hash(shingles))
                lows.append(_minima(shingles, factors))
            rows = np.array(lows, np.uint64).reshape(-1, BANDS, BAND_ROWS)
            keys = mix(mix(rows + lift).sum(2, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in kept),
                    pa.array(counts, pa.int64()),
                    pa.array(classes, pa.int64()),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel()),
                ],
                names=[*kept, "n_shingles", "class", "bands"],
            )

    kept = ["doc_id", *key]
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "text").mapInArrow(tidy(sign), f"{kinds}, n_shingles long, class long, bands array<long>")


def signed_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set hash, the full set as packed 64-bit hashes, and its b-bit signature.

    ``planes`` holds the low bits of the minima by place: bit p of all of
    them fills 32 longs, so equal minima are counted by XOR, OR and
    bit_count.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, places = _factors(), np.arange(BITS, dtype=np.uint32)[:, None]
        for batch in _slices(batches):
            classes, sets, planes = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                bits = (_minima(shingles, factors) >> places) & np.uint32(1)
                classes.append(_set_hash(shingles))
                sets.append(shingles.tobytes())
                planes.append(np.packbits(bits.astype(np.uint8), axis=1).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [pa.array(classes, pa.int64()), pa.array(sets, pa.binary()), pa.array(planes, pa.list_(pa.int64()))],
                names=["class", "shingles", "planes"],
            )

    return docs.select("text").mapInArrow(tidy(sign), "class long, shingles binary, planes array<long>")


def similarity(a: str, b: str):
    """Column: estimated Jaccard similarity of two packed signatures."""
    unequal = sum(
        F.bit_count(
            F.expr(" | ".join(f"({a}[{p * WORDS + w}] ^ {b}[{p * WORDS + w}])" for p in range(BITS)))
        )
        for w in range(WORDS)
    )
    chance = 2.0**-BITS
    return (1 - unequal / F.lit(float(MINIMA)) - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets share at least ``percent`` of their union."""

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(y, x)
                shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("y"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").mapInArrow(tidy(intersect), "a long, b long")


def _contested_pairs(members: DataFrame, signed: DataFrame, least: float, nearest: bool, limit_rows: int = 10_000) -> DataFrame:
    """Pairs within a bucket, of different components, that their signatures bring near the threshold.

    ``members`` has bucket, band, class and root, ``signed`` per class the planes
    and early, 32 bits of every band key. Buckets are compared in blocks of about BLOCK members; a pair is
    reported only in the first band that it shares. With ``nearest``, a node is
    paired only with the nearest node of each other component.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("r"), F.max("root").alias("s"))
    sizes = stored(sizes.filter("r < s").select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")), "contested")
    members = members.join(broadcast_if_small(sizes), "bucket")
    groups = 1 + members.count() // limit_rows
    own = F.expr("pmod(xxhash64(class), blocks)")
    spread = (
        members.join(signed, "class")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .withColumn("piece", F.expr("xxhash64(bucket, least(own, other), greatest(own, other))"))
        .withColumn("task", F.expr(f"IF(blocks = 1, pmod(piece, {groups}L), piece)"))
        .select("task", "piece", "band", "class", "root", "early", "planes", "own")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        piece, ids, roots, side, band = (table.column(c).to_numpy() for c in ("piece", "class", "root", "own", "band"))
        planes = np.array(table.column("planes").combine_chunks().flatten()).view(np.uint64).reshape(-1, BITS, WORDS)
        early = np.array(table.column("early").combine_chunks().flatten()).reshape(-1, BANDS)
        cuts = np.append(np.unique(piece, return_index=True)[1], len(piece))
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            own_roots, counts = np.unique(roots[begin:end], return_counts=True)
            single = (side[begin:end] == side[begin]).all()
            # one end of every pair lies outside the largest component
            for i in begin + np.flatnonzero(roots[begin:end] != own_roots[counts.argmax()]):
                other = (roots[begin:end] != roots[i]) & (single | (side[begin:end] != side[i]))
                rest = begin + np.flatnonzero(other)
                unequal = np.bitwise_count(np.bitwise_or.reduce(planes[rest] ^ planes[i], axis=1)).sum(1)
                close = (1 - unequal / MINIMA - 2.0**-BITS) / (1 - 2.0**-BITS) >= least
                near = rest[close]
                if nearest:
                    near = near[np.argsort(unequal[close], kind="stable")]
                    near = near[np.unique(roots[near], return_index=True)[1]]
                else:
                    near = near[(early[near] == early[i]).argmax(1) == band[i]]
                a.append(np.minimum(ids[near], ids[i]))
                b.append(np.maximum(ids[near], ids[i]))
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)}).group_by(["a", "b"]).aggregate([])

    return spread.groupBy("task").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over such links), kept (doc_id is that one), root
    (a number for the group, null without shingles) and the ``key`` columns,
    which tell apart rows that share a doc_id.

    Documents with equal sets are one node. Every bucket of nodes with a
    common band key is first linked to its smallest node, a linear number of
    pairs. Nodes that this leaves apart are compared with the nearest node of each other component, and
    what is still apart then with all nodes. A pair at exactly 0.8 shares no
    band key in one of ten million cases.

    Null or blank texts have no shingles and stay alone. A null doc_id never
    names a component, unless no other id is there; repeated rows are
    documents of their own with the same result. Other columns are ignored.
    """
    least = percent / 100 - MARGIN
    signed = stored(band_keys(docs, size, key), "bands")
    nodes = signed.filter("n_shingles > 0").dropDuplicates(["class"]).select("class", "doc_id", "bands")
    nodes = stored(nodes, "nodes")
    banded = nodes.select("class", F.posexplode("bands").alias("band", "key")).select(
        "class", "band", F.xxhash64("band", "key").alias("bucket")
    )
    centres = banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("centre")).filter("n > 1")
    shared = stored(banded.join(centres.select("bucket", "centre"), "bucket"), "buckets")

    crowd = stored(shared.select("class").distinct().join(nodes, "class"), "crowd")
    wanted = broadcast_if_small(crowd.select(F.col("doc_id").alias("wanted_id")).distinct())
    chosen = docs.select("doc_id", "text").join(wanted, F.expr("doc_id <=> wanted_id"), "left_semi")
    sets = signed_sets(chosen, size).join(broadcast_if_small(crowd.select("class")), "class", "left_semi")
    sets = stored(sets.dropDuplicates(["class"]), "sets")

    planes = sets.select("class", "planes")
    stars = (
        shared.filter("class <> centre").select(F.col("centre").alias("a"), F.col("class").alias("b")).distinct()
        .join(planes.toDF("a", "planes_a"), "a").join(planes.toDF("b", "planes_b"), "b")
        .filter(similarity("planes_a", "planes_b") >= least)
    )
    links = stored(_confirmed(stars, sets, percent), "links")
    roots = contracted(links)

    early = F.expr("transform(bands, x -> cast(x & 2147483647 as int))").alias("early")
    compared = planes.join(crowd.select("class", early), "class")
    for nearest in (True, False):
        label = roots.groupBy(F.col("a").alias("class")).agg(F.min("b").alias("root"))
        members = stored(shared.join(label, "class", "left").withColumn("root", F.coalesce("root", "class")), "members")
        more = stored(_confirmed(_contested_pairs(members, compared, least, nearest), sets, percent), "more-links")
        roots = connected_components(roots.union(more)).toDF("a", "b")
    roots = roots.toDF("node", "root")

    located = signed.select("doc_id", *key, "n_shingles", "class").join(
        roots.withColumnRenamed("node", "class"), "class", "left"
    ).withColumn("root", F.expr("IF(n_shingles > 0, coalesce(root, class), NULL)"))
    located = stored(located, "located")
    names = located.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    return (
        located.join(names, "root", "left")
        .withColumn("component_id", F.expr("IF(root IS NULL, doc_id, first_id)"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "root", *key)
    )
