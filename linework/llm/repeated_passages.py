"""Passages that documents repeat from earlier ones, found by suffix arrays.

Every 50-byte window has an anchor, the smallest hashed 24-byte string in
it, so equal windows have equal anchors. A run of windows with one anchor is
a piece of at most 76 bytes. Pieces that are equal as a whole are resolved
by their hashes. Pieces that share only their anchor meet in one block,
where an enhanced suffix array over them gives all maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.blocks import SCHEMA, gather, scatter
from linework.llm.hashing import mix, text_buffer
from linework.llm.stores import broadcast_if_small, stored, with_row_key

WINDOW, ANCHOR = 50, 24
PIECE = 2 * WINDOW - ANCHOR
SLICE = 1 << 17
#: Text bytes whose pieces a task combines before it sends them, and whose pieces one block holds.
GROUP_BYTES, BLOCK_BYTES = 16 << 20, 32 << 20

#: Spans are sent to all tasks up to this size; beyond it they are joined by a shuffle.
BROADCAST_BYTES = 32 << 20

_B = 0x9E3779B97F4A7C15
_POWER = {n: np.uint64(pow(_B, n, 1 << 64)) for n in (1, 2, 4, 8)}
_VALUES = np.random.Generator(np.random.PCG64(50)).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPAN = [np.int64, np.int64, np.int32, np.int32]


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, anchor, start and length of every piece of the concatenated texts.

    The key's upper 28 bits come from the anchor, the others from the piece. The
    anchor's own 64 bits say which block a piece goes to, so however many blocks there are,
    28 bits tell the anchors of one block apart.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for begin in range(0, len(data) - WINDOW + 1, SLICE):
        part = data[begin : begin + SLICE + WINDOW - 1]
        h = {1: _VALUES[part]}
        for n in (1, 2, 4, 8):
            h[2 * n] = h[n][:-n] * _POWER[n] + h[n][n:]
        anchors = mix(h[16][:-8] * _POWER[8] + h[8][16:])
        low = (anchors & ~np.uint64((1 << 20) - 1)) | np.arange(len(anchors), dtype=np.uint64)
        for n in (1, 2, 4, 8):
            low = np.minimum(low[:-n], low[n:])
        rest = WINDOW - ANCHOR + 1 - 16
        at = (np.minimum(low[:-rest], low[rest:]) & np.uint64((1 << 20) - 1)).astype(np.int64)
        whole = np.ones(len(at) + 1, bool)
        whole[-1] = False
        first, last = np.searchsorted(offsets, [begin + 1, begin + len(part)])
        for cut in (offsets[first:last] - begin).tolist():
            whole[max(0, cut - WINDOW + 1) : cut] = False
        fresh = np.ones(len(at), bool)
        fresh[1:] = (at[1:] != at[:-1]) | ~whole[:-2]
        start = np.flatnonzero(fresh & whole[:-1])
        ends = np.flatnonzero(whole[:-1] & np.append(fresh[1:], True) | whole[:-1] & ~whole[1:])
        length = ends - start + WINDOW
        key = (at[start] - start + (length << 8)).astype(np.uint64)
        for place in (start, start + 16, start + 32, start + length - 32, start + length - 16):
            key = mix(key * np.uint64(_B) + h[16][place])
        key = (anchors[at[start]] << np.uint64(36)) | (key >> np.uint64(28))
        found.append((key, mix(anchors[at[start]]), start + begin, length))
    return tuple(np.concatenate(x) for x in zip(*found))


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, 100):
            part = batch.slice(k, 100)
            held.append(part)
            size += part.column("text").nbytes
            if size >= most:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _runs(values: np.ndarray) -> np.ndarray:
    """Start of each run of equal neighbours."""
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    return np.flatnonzero(fresh)


def _least(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least value of its run, for every entry."""
    return np.repeat(np.minimum.reduceat(values, starts), np.diff(np.append(starts, len(values))))


def _home(ids: np.ndarray, tags: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(ids.view(np.uint64) + tags.view(np.uint64)) % np.uint64(blocks)).astype(np.int64)


def _find_pieces(blocks: int):
    """Task: pieces of whole groups of documents, without those that an earlier document of the group has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, GROUP_BYTES):
            data, offsets = text_buffer(table.column("text").combine_chunks())
            key, anchor, start, length = pieces(data, offsets)
            if not len(key):
                continue
            row = np.searchsorted(offsets, start, side="right") - 1
            ids, tags = (table.column(c).to_numpy()[row] for c in ("row_id", "row_tag"))
            start = (start - offsets[row]).astype(np.int32)
            length = length.astype(np.int32)
            order = np.argsort(key, kind="stable")
            least = np.empty_like(ids)
            least[order] = _least(ids[order], _runs(key[order]))
            again = ids > least
            home = _home(ids[again], tags[again], blocks)
            yield from scatter(-1 - home, [x[again] for x in (ids, tags, start, length)])
            left = ~again
            yield from scatter(
                (anchor[left] % np.uint64(blocks)).astype(np.int64),
                [key[left], ids[left], tags[left], start[left], length[left].astype(np.uint8)],
            )

    return run


def _resolve(blocks: int):
    """Task: equal pieces of a block. Repeats become spans; pieces that share their anchor with others are asked for."""

    def run(table: pa.Table) -> pa.Table:
        if table.num_rows and table.column("block")[0].as_py() < 0:
            return table  # spans that a task has found by itself
        key, ids, tags, start, length = gather(
            table.column("payload"), [np.uint64, np.int64, np.int64, np.int32, np.uint8]
        )
        order = np.argsort(key, kind="stable")
        key, ids, tags, start, length = (x[order] for x in (key, ids, tags, start, length))
        again = ids > _least(ids, _runs(key))
        group = key >> np.uint64(36)
        runs = _runs(group)
        shared = (_least(ids, runs) != -_least(-ids, runs)) & (_least(key, runs) != ~_least(~key, runs)) & ~again
        take = again | shared
        block = table.column("block")[0].as_py() if table.num_rows else 0
        label = np.where(shared, group.astype(np.int64) | (block << 28), -1)[take]
        ids, tags, start, length = ids[take], tags[take], start[take], length[take].astype(np.int32)
        out = list(scatter(_home(ids, tags, blocks), [ids, tags, start, length, label]))
        return pa.Table.from_batches(out, schema=pa.schema([("block", pa.int64()), ("payload", pa.binary())]))

    return run


def _merge(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Maximal runs covered by the spans, as rows (start, end)."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    fresh = np.ones(len(start), bool)
    fresh[1:] = start[1:] > end[:-1]
    first = np.flatnonzero(fresh)
    return np.stack([start[first], end[np.append(first[1:], len(start)) - 1]], 1) if len(start) else np.zeros((0, 2), np.int32)


_DOC = "row_id long, row_tag long, spans binary, asks binary"


def _by_document(table: pa.Table) -> pa.Table:
    """Task: the spans of each document of a block, merged, and its asked-for pieces."""
    local = pa.compute.less(table.column("block"), 0)
    ids, tags, start, length = gather(table.filter(local).column("payload"), _SPAN)
    more = gather(table.filter(pa.compute.invert(local)).column("payload"), [*_SPAN, np.int64])
    ids, tags, start, length = (np.concatenate([a, b]) for a, b in zip((ids, tags, start, length), more))
    label = np.concatenate([np.full(len(ids) - len(more[4]), -1), more[4]])
    order = np.lexsort((tags, ids))
    ids, tags, start, length, label = (x[order] for x in (ids, tags, start, length, label))
    first = np.union1d(_runs(ids), _runs(tags)) if len(ids) else np.zeros(0, np.int64)
    spans, asks = [], []
    for begin, end in zip(first, np.append(first[1:], len(ids))):
        s, n, g = start[begin:end], length[begin:end], label[begin:end]
        known = g < 0
        spans.append(_merge(s[known], s[known] + n[known]).astype(np.int32).tobytes())
        asks.append(np.stack([s[~known], n[~known], g[~known]], 1).astype(np.int64).tobytes())
    return pa.table([pa.array(ids[first]), pa.array(tags[first]), pa.array(spans, pa.binary()), pa.array(asks, pa.binary())],
                    names=["row_id", "row_tag", "spans", "asks"])


def _cut_pieces(blocks: int):
    """Task: the bytes of the asked-for pieces, dealt by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, GROUP_BYTES // 4):
            data, offsets = text_buffer(table.column("text").combine_chunks())
            asks = [np.frombuffer(a.as_buffer(), np.int64).reshape(-1, 3) for a in table.column("asks")]
            row = np.repeat(np.arange(len(asks)), [len(a) for a in asks])
            start, length, label = np.concatenate(asks).T
            if not len(row):
                continue
            data = np.append(data, np.zeros(PIECE, np.uint8))
            text = data[(offsets[row] + start)[:, None] + np.arange(PIECE)]
            text[np.arange(PIECE) >= length[:, None]] = 0
            ids, tags = (table.column(c).to_numpy()[row] for c in ("row_id", "row_tag"))
            yield from scatter(
                (mix(label.astype(np.uint64)) % np.uint64(blocks)).astype(np.int64),
                [label, ids, tags, start.astype(np.int32), length.astype(np.int32), text.view(f"V{PIECE}").ravel()],
            )

    return run


def maximal_repeats(texts: np.ndarray, lengths: np.ndarray, ids: np.ndarray, least: int = WINDOW):
    """Longest match of each text position with a text of smaller id, from all maximal repeats.

    ``texts`` holds one zero-padded text per row. Returns rows, starts and
    lengths. The suffixes that begin a repeat of ``least`` bytes are sorted,
    with the common prefix of neighbours beside them. A stack scan over these
    gives every interval of suffixes with a common prefix. Where all suffixes
    of an interval follow the same byte, a longer repeat holds it and it is
    left out; otherwise it is a maximal repeat with all its occurrences.
    """
    none = np.zeros(0, np.int64)
    width = texts.shape[1]
    starts = np.arange(width - least + 1)
    row, at = np.nonzero(starts + least <= lengths[:, None])
    if not len(row):
        return none, none, none
    powers = np.array([pow(_B, least - 1 - k, 1 << 64) for k in range(least)], np.uint64)
    values = _VALUES[texts]
    window = sum((values[:, k : k + len(starts)] * powers[k] for k in range(1, least)), values[:, : len(starts)] * powers[0])
    window = mix(window)[row, at]
    left = np.where(at > 0, texts[row, np.maximum(at - 1, 0)].astype(np.int64), -1 - row)
    order = np.argsort(window, kind="stable")
    runs = _runs(window[order])
    own, before = ids[row][order], left[order]
    keep = (_least(own, runs) != -_least(-own, runs)) & (_least(before, runs) != -_least(-before, runs))
    chosen = order[keep]
    row, at, left = row[chosen], at[chosen], left[chosen]
    if not len(row):
        return none, none, none

    padded = np.concatenate([texts, np.zeros_like(texts)], 1)
    suffix = padded[row[:, None], at[:, None] + np.arange(width)]
    order = np.argsort(suffix.view(f"S{width}").ravel(), kind="stable")
    row, at, left, suffix = row[order], at[order], left[order], suffix[order]
    size, own = lengths[row] - at, ids[row]
    unequal = suffix[1:] != suffix[:-1]
    common = np.where(unequal.any(1), unequal.argmax(1), width)
    common = np.append(np.minimum(common, np.minimum(size[1:], size[:-1])), 0).tolist()
    best = np.zeros(len(row), np.int64)
    stack: list[list[int]] = []  # prefix length, first suffix, smallest id, common byte before or -2 if they differ
    lefts, owners = left.tolist(), own.tolist()
    for k, ahead in enumerate(common):
        first, low, byte = k, owners[k], lefts[k]
        while stack and stack[-1][0] > ahead:
            length, first, least_id, before_all = stack.pop()
            low = min(low, least_id)
            byte = byte if byte == before_all else -2
            byte = byte if byte >= 0 else -2
            if byte == -2:
                part = slice(first, k + 1)
                best[part] = np.where((own[part] > low) & (best[part] == 0), length, best[part])
        if ahead >= least:
            if stack and stack[-1][0] == ahead:
                top = stack[-1]
                top[2] = min(top[2], low)
                top[3] = byte if byte == top[3] and byte >= 0 else -2
            else:
                stack.append([ahead, first, low, byte])
    hit = best > 0
    return row[hit], at[hit], best[hit]


def _compare_pieces(blocks: int):
    """Task: maximal repeats among the pieces of a block, as spans of their documents."""

    def run(table: pa.Table) -> pa.Table:
        label, ids, tags, start, length, text = gather(
            table.column("payload"), [np.int64, np.int64, np.int64, np.int32, np.int32, f"V{PIECE}"]
        )
        order = np.argsort(label, kind="stable")
        label, ids, tags, start, length, text = (x[order] for x in (label, ids, tags, start, length, text))
        text = text.view(np.uint8).reshape(-1, PIECE)
        cuts, out = [0], []
        for end in np.append(_runs(label)[1:], len(label)).tolist():
            if end - cuts[-1] >= 20_000 or end == len(label):
                cuts.append(end)
        for begin, end in zip(cuts[:-1], cuts[1:]):
            row, at, size = maximal_repeats(text[begin:end], length[begin:end].astype(np.int64), ids[begin:end])
            row += begin
            out.append((ids[row], tags[row], start[row] + at.astype(np.int32), size.astype(np.int32)))
        found = [np.concatenate(x) for x in zip(*out)]
        return pa.Table.from_batches(
            scatter(-1 - _home(found[0], found[1], blocks), found),
            schema=pa.schema([("block", pa.int64()), ("payload", pa.binary())]),
        )

    return run


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: cut the spans out of each text."""
    for batch in batches:
        out = []
        for text, *spans in zip(*(batch.column(c) for c in ("text", "spans", "more"))):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            both = np.concatenate([np.frombuffer(s.as_buffer() if s.is_valid else b"", np.int32) for s in spans]).reshape(-1, 2)
            merged = _merge(both[:, 0], both[:, 1]).tolist()
            digest, at = hashlib.sha256(), 0
            for begin, end in merged:
                digest.update(data[at:begin])
                at = end
            digest.update(data[at:])
            out.append((len(data), sum(e - b for b, e in merged), len(merged), digest.hexdigest(), np.array(merged, np.int32).ravel()))
        columns = list(zip(*out)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"],
        )


def _deal(df: DataFrame, task, schema: str) -> DataFrame:
    return df.groupBy("block").applyInArrow(task, schema)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove from each text what 50-byte strings of documents with a smaller doc_id already hold.

    Returns per row: doc_id, n_bytes, n_removed, n_spans, kept_sha256 of the
    remaining bytes, and removed (starts and ends of the removed byte spans).
    Matches never cross documents; overlapping strings count; strings are
    judged on the input. A null text is empty. A null doc_id counts as the
    largest; rows with the same doc_id never remove each other's text.
    """
    keyed = with_row_key(docs.select("doc_id", "text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = keyed.select("row_id", "row_tag", "text").mapInArrow(_find_pieces(blocks), SCHEMA)
    resolved = stored(_deal(found, _resolve(blocks), SCHEMA), "resolved")
    together = resolved.withColumn("home", F.expr("IF(block < 0, -1 - block, block)"))
    known = stored(together.groupBy("home").applyInArrow(lambda t: _by_document(t), _DOC), "known")

    asks = known.filter("length(asks) > 0").select("row_id", "row_tag", "asks")
    asking = keyed.join(broadcast_if_small(asks.select("row_id", "row_tag")), ["row_id", "row_tag"], "left_semi")
    cut = asking.join(asks.hint("shuffle_hash"), ["row_id", "row_tag"]).select("row_id", "row_tag", "text", "asks")
    compared = _deal(cut.mapInArrow(_cut_pieces(4 * blocks), SCHEMA), _compare_pieces(blocks), SCHEMA)
    more = stored(_deal(compared, _by_document, _DOC), "compared")

    spans = known.select("row_id", "row_tag", "spans").join(
        more.select("row_id", "row_tag", F.col("spans").alias("more")), ["row_id", "row_tag"], "full"
    )
    spans = stored(spans.filter("length(spans) > 0 OR length(more) > 0"), "spans")
    weight = spans.agg(F.sum(F.expr("32 + coalesce(length(spans), 0) + coalesce(length(more), 0)"))).first()[0] or 0
    spans = F.broadcast(spans) if weight <= BROADCAST_BYTES else spans
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, ["row_id", "row_tag"], "left").select("doc_id", "text", "spans", "more").mapInArrow(
        _strip, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<int>"
    )
