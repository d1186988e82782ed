"""Token ids of documents packed into rows of equal length, best fit first."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linework.llm.stores import tidy

#: The split pattern that belongs to the rank files of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT, _RUN = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")
#: Marks that are encoded apart from the word before them, so that the word is known with and without.
MARKS = frozenset(".,;:!?")
#: Tokens that one packing holds at most before its rows are written.
GROUP_TOKENS = 1_000_000
#: Rows that are handed on at once, and short pieces of text whose ids an encoder remembers.
ROWS, KNOWN_PIECES = 64, 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Byte-level BPE that encodes each distinct piece of text once.

    A text is cut before every space that no other white space follows. The split
    pattern cuts there too, so the pieces' ids in a row are the text's ids. Known
    pieces are kept without their space and looked up for a whole text at once.
    """

    def __init__(self, ranks: dict[bytes, int], most_known: int = KNOWN_PIECES):
        import tiktoken

        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._marks: dict[str, bytes] = {}
        self._known: dict[str, bytes] = {}
        self._most = most_known

    def ids(self, text: str) -> np.ndarray:
        if len(self._known) > self._most:
            self._known.clear()
        first, *rest = _CUT.split(text) if _RUN.search(text) else text.split(" ")
        found = list(map(self._known.get, rest))
        if None in found:
            found = [self._ids_after_space(piece) if ids is None else ids for piece, ids in zip(rest, found)]
        return np.frombuffer(b"".join([self._encoded(first), *found]), np.int32)

    def _encoded(self, piece: str) -> bytes:
        return array("i", self._encode(piece)).tobytes()

    def _ids_after_space(self, piece: str) -> bytes:
        ids = self._known.get(piece)
        if ids is None:
            mark = piece[-1]
            if mark in MARKS and piece[-2:-1].isalnum():  # the split pattern cuts before such a mark
                if mark not in self._marks:
                    self._marks[mark] = self._encoded(mark)
                return self._ids_after_space(piece[:-1]) + self._marks[mark]
            ids = self._encoded(" " + piece)
            if len(piece) < 64:
                self._known[piece] = ids
        return ids


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Row of each length; every row holds at most ``capacity``.

    Longest first, each goes into the fullest row that still has room. A
    segment tree over the capacities from 0 up knows which ones some row has
    left, so that row is found in logarithmic time.
    """
    size = 1 << int(capacity).bit_length()
    tree = [0] * (2 * size)
    rows: list[list[int]] = [[] for _ in range(capacity + 1)]
    out, count = np.zeros(len(lengths), np.int64), 0

    def change(room: int, by: int) -> None:
        at = room + size
        while at:
            tree[at] += by
            at >>= 1

    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        at = need + size
        while not tree[at]:
            while at & 1 and at > 1:
                at >>= 1
            if at <= 1:
                at = 0
                break
            at += 1
        if at:
            while at < size:
                at = 2 * at if tree[2 * at] else 2 * at + 1
            room = at - size
            row = rows[room].pop()
            change(room, -1)
        else:
            room, row, count = capacity, count, count + 1
        out[k] = row
        if room > need:
            rows[room - need].append(row)
            change(room - need, 1)
    return out


def pack_tokens(docs: DataFrame, ranks: dict[bytes, int], length: int = 2048) -> DataFrame:
    """Pack the documents' token ids into rows of ``length`` ids.

    Each document ends with one id beyond the vocabulary. A longer document is
    cut into pieces, and no token is lost. Returns per row: ids (little-endian
    unsigned 16-bit, or 32-bit for large vocabularies, zero after the last
    segment), n_tokens, segment_ends (cumulative lengths), positions (unsigned
    32-bit position of every id in its segment, restarting at 0), doc_ids and
    piece (number of the segment within its document). Rows are packed from
    bounded groups of neighbouring documents, without a shuffle. Null and
    empty texts give their end id only; repeated rows are packed each.
    """
    end = max(ranks.values(), default=-1) + 1
    kind = np.uint16 if end < 1 << 16 else np.uint32
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # bounded by the vocabulary

    def rows(held: list[tuple[object, int, np.ndarray]], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        row = best_fit_decreasing(np.array([len(x[2]) for x in held]), length)
        order = np.argsort(row, kind="stable")
        cuts = np.flatnonzero(np.diff(row[order], prepend=-1))
        cuts = np.append(cuts, len(order)).tolist()
        kinds = [pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.list_(id_type), pa.list_(pa.int32())]
        for k in range(0, len(cuts) - 1, ROWS):
            columns: list[list] = [[] for _ in kinds]
            for begin, stop in zip(cuts[k : k + ROWS], cuts[k + 1 : k + ROWS + 1]):
                own = [held[j] for j in order[begin:stop]]
                ids, positions = np.zeros(length, kind), np.zeros(length, np.uint32)
                ends = np.cumsum([len(x[2]) for x in own])
                ids[: ends[-1]] = np.concatenate([x[2] for x in own])
                positions[: ends[-1]] = np.concatenate([np.arange(len(x[2])) for x in own])
                for column, value in zip(columns, (ids.tobytes(), int(ends[-1]), ends, positions.tobytes(), [x[0] for x in own], [x[1] for x in own])):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["ids", "n_tokens", "segment_ends", "positions", "doc_ids", "piece"],
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size, id_type = Encoder(shared.value), [], 0, pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(encoder.ids(text.as_py() or ""), end)
                for k in range(0, len(ids), length):
                    held.append((doc_id.as_py(), k // length, ids[k : k + length].astype(kind)))
                    size += length if len(ids) > length else len(ids)
                    if size >= GROUP_TOKENS:
                        yield from rows(held, id_type)
                        held, size = [], 0
        if held:
            yield from rows(held, id_type)

    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tidy(pack), f"ids binary, n_tokens int, segment_ends array<int>, positions binary, doc_ids array<{doc_kind}>, piece array<int>"
    )
