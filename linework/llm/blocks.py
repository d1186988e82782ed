"""Numpy columns as compressed blobs, one per target block, for lean shuffles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SCHEMA = "block long, payload binary"


def scatter(block: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows (block, payload): the entries of equal-length columns, dealt by block number."""
    if not len(block):
        return
    order = np.argsort(block, kind="stable")
    columns = [c[order] for c in columns]
    blocks, starts = np.unique(block[order], return_index=True)
    payloads = []
    for begin, end in zip(starts, np.append(starts[1:], len(order))):
        raw = b"".join(c[begin:end].tobytes() for c in columns)
        payloads.append(len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True))
    yield pa.RecordBatch.from_arrays(
        [pa.array(blocks.astype(np.int64)), pa.array(payloads, pa.binary())], names=["block", "payload"]
    )


def gather(payloads: pa.ChunkedArray, kinds: list[type]) -> list[np.ndarray]:
    """The columns of all payloads of a block, one after the other."""
    width = sum(np.dtype(k).itemsize for k in kinds)
    parts: list[list[np.ndarray]] = [[np.zeros(0, k)] for k in kinds]
    for payload in payloads:
        payload = payload.as_buffer()
        size = int.from_bytes(payload[:8], "little")
        raw, at = pa.decompress(payload[8:], decompressed_size=size, codec="zstd"), 0
        for kind, part in zip(kinds, parts):
            part.append(np.frombuffer(raw, kind, size // width, at))
            at += size // width * np.dtype(kind).itemsize
    return [np.concatenate(p) for p in parts]
