"""Word and shingle hashes for whole Arrow batches of text.

A batch of texts is one byte buffer with offsets, so every word of every
text is hashed by a handful of numpy passes over that buffer, without a
Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_values() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its texts; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte unchanged."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base)]), dtype=np.uint64)[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span ``data[start:end]``; equal bytes, equal hash anywhere."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values()[data] * _powers(_BASE, n), dtype=np.uint64, out=sums[1:])
    shift = _powers(_INVERSE, n + 1)[starts]
    return mix((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64))


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside`` bytes, and the first run of each text; a run never spans two texts."""
    step = np.diff(inside.astype(np.int8), prepend=0, append=0)
    fresh, last = step[:-1] == 1, step[1:] == -1
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    fresh[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(fresh)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def space_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: space, tab, line feed, vertical tab, form feed and carriage return."""
    return word_spans(~((data == 32) | ((data >= 9) & (data <= 13))), offsets)


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of 0-9, a-z and anything beyond ASCII, in lower-cased bytes."""
    return word_spans((data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)), offsets)
