"""Fill-in-the-middle samples: the parts of a text change places between marks.

All texts of a batch lie in one buffer. A difference array holds by how much
each part's shift differs from that of the part before it. Its running sum
gives every byte its shift, and one scatter moves all of them. The inverse
finds the marks in the outputs and gathers the bytes back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linework.llm.hashing import space_words, text_buffer

#: What comes before prefix, middle and suffix.
PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
MARK = 3
FORMS = ("plain", "psm", "spm")
#: Order of the parts (0 prefix, 1 middle, 2 suffix) in each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Bytes that are moved at once, and text bytes that are handled together.
STEP, GROUP_BYTES = 1 << 18, 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``GROUP_BYTES`` of text; a longer text is a slice of its own."""
    for batch in batches:
        offsets = text_buffer(batch.column(column))[1]
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + GROUP_BYTES, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def _shifts(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Where each of ``size`` bytes goes, in steps: bytes from ``starts[k]`` on move by ``shifts[k]``."""
    change = np.diff(shifts, prepend=0)
    carried = 0
    for begin in range(0, size, STEP):
        end = min(begin + STEP, size)
        first, last = np.searchsorted(starts, [begin, end])
        step = np.zeros(end - begin, np.int64)
        np.add.at(step, starts[first:last] - begin, change[first:last])
        step[0] += carried
        np.cumsum(step, out=step)
        carried = step[-1]
        yield begin, step + np.arange(begin, end)


def scatter(data: np.ndarray, out: np.ndarray, starts: np.ndarray, shifts: np.ndarray) -> None:
    for begin, target in _shifts(starts, shifts, len(data)):
        out[target] = data[begin : begin + len(target)]


def gather(data: np.ndarray, out: np.ndarray, starts: np.ndarray, shifts: np.ndarray) -> None:
    for begin, origin in _shifts(starts, shifts, len(out)):
        out[begin : begin + len(origin)] = data[origin]


def marks(data: np.ndarray, mark: bytes) -> np.ndarray:
    """Where a mark of three bytes starts."""
    return np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2]))


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _draws(seed: int, ids: pa.Array) -> np.ndarray:
    """Four unsigned 32-bit numbers for each id."""
    hashes = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids.to_pylist()]
    return np.frombuffer(b"".join(hashes), ">u4").reshape(-1, 4).astype(np.int64)


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the words with the white space before them, and the number of units of each text.

    White space after the last word is one more unit, which ends with the text.
    """
    _, ends, first = space_words(data, offsets)
    count = np.diff(first)
    last = np.where(count > 0, np.append(ends, 0)[np.maximum(first[1:] - 1, 0)], offsets[:-1])
    return ends, count + (last < offsets[1:])


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm: int = 80) -> DataFrame:
    """Move the middle of ``rate`` percent of the texts to their end.

    A text is cut at two places between words, drawn from a hash of ``seed`` and
    doc_id, so reruns agree. Form ``psm`` is <P>prefix<S>suffix<M>middle; ``spm``,
    for ``spm`` percent of the changed texts, is <S>suffix<P>prefix<M>middle. The other texts
    stay as they are, form ``plain``, and so do texts that hold one of the marks.

    Returns per row of ``docs``: doc_id, n (units between which cuts may fall),
    form, prefix_chars and middle_chars (null if plain), and output. A null or
    empty text gives an empty plain output. Rows with the same doc_id draw the
    same numbers, as do all rows without one; repeated rows get the same result
    each, an empty table gives an empty one, and other columns are ignored.
    """

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            begin, end = offsets[:-1], offsets[1:]
            ends, n = _units(data, offsets)
            first = np.searchsorted(ends, begin, side="right")
            h = _draws(seed, batch.column("doc_id"))
            places = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
            words = np.searchsorted(ends, end, side="right") - first
            cuts = [np.where(k == 0, begin, np.where(k > words, end, np.append(ends, 0)[np.maximum(first + k - 1, 0)])) for k in places.T]

            marked = np.zeros(len(n), bool)
            for mark in (PREFIX, MIDDLE, SUFFIX):
                at = marks(data, mark)
                row = np.searchsorted(offsets, at, side="right") - 1
                marked[row[at + MARK <= end[row]]] = True
            form = np.where((begin == end) | marked | (h[:, 2] % 100 >= rate), 0, np.where(h[:, 3] % 100 < spm, 2, 1))

            sizes = np.stack([cuts[0] - begin, cuts[1] - cuts[0], end - cuts[1]], 1)
            targets = np.append(0, np.cumsum(end - begin + 3 * MARK * (form > 0)))
            out = np.zeros(targets[-1], np.uint8)
            starts = np.stack([begin, *cuts], 1)
            shifts = np.repeat((targets[:-1] - begin)[:, None], 3, 1)
            for code, name in enumerate(FORMS[1:], 1):
                own = form == code
                at = targets[:-1][own]
                for part in ORDERS[name]:
                    out[at[:, None] + np.arange(MARK)] = np.frombuffer((PREFIX, MIDDLE, SUFFIX)[part], np.uint8)
                    shifts[own, part] = at + MARK - starts[own, part]
                    at = at + MARK + sizes[own, part]
            scatter(data, out, starts.ravel(), shifts.ravel())

            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            plain = form == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(np.array(FORMS)[form].tolist(), pa.string()),
                    pa.array(chars[cuts[0]] - chars[begin], pa.int64(), mask=plain),
                    pa.array(chars[cuts[1]] - chars[cuts[0]], pa.int64(), mask=plain), _texts(out, targets),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        change, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restore_texts(changed: DataFrame) -> DataFrame:
    """Add ``restored``, the text that each ``output`` of the given ``form`` was made from."""
    names = changed.columns

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "output"):
            data, offsets = text_buffer(batch.column("output"))
            form = np.array([FORMS.index(f) for f in batch.column("form").to_pylist()], np.int64)
            begin, end = offsets[:-1], offsets[1:]
            targets = np.append(0, np.cumsum(end - begin - 3 * MARK * (form > 0)))
            found = np.repeat(begin[:, None], 3, 1)
            for part, mark in enumerate((PREFIX, MIDDLE, SUFFIX)):
                at = marks(data, mark)
                row = np.searchsorted(offsets, at, side="right") - 1
                own = (form[row] > 0) & (at + MARK <= end[row])
                found[row[own], part] = at[own] + MARK
            starts = np.repeat(targets[:-1, None], 3, 1)
            for code, name in enumerate(FORMS[1:], 1):
                own = form == code
                order = ORDERS[name]
                sizes = np.zeros((own.sum(), 3), np.int64)
                for part, following in zip(order, (*order[1:], None)):
                    stop = end[own] if following is None else found[own, following] - MARK
                    sizes[:, part] = stop - found[own, part]
                starts[own, 1] += sizes[:, 0]
                starts[own, 2] += sizes[:, 0] + sizes[:, 1]
            # all parts of a plain text start at its first byte, with one shift
            out = np.zeros(targets[-1], np.uint8)
            gather(data, out, starts.ravel(), (found - starts).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, _texts(out, targets)], names=[*names, "restored"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changed.schema)
    return changed.mapInArrow(restore, f"{fields}, restored string")
