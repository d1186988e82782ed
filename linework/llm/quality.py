"""Document quality by co-training: a text classifier and a metadata classifier teach each other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.hashing import lower_ascii, plain_words, span_hashes, text_buffer
from linework.llm.stores import stored, tidy

WORDS, ROUNDS, CONFIDENT = 2000, 3, 0.97
_META = 64
#: Documents whose features are held at once, and the steps per unit in which tasks report their sums.
ROWS, STEPS = 200, 4096


def _text_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the first word of each text, and five figures per text on its form."""
    data, offsets = text_buffer(texts)
    data = lower_ascii(data)
    starts, ends, first = plain_words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    marks = np.concatenate([[0], np.cumsum((data > 32) & (data < 128) & ~((data >= 97) & (data <= 122)))])
    size = np.maximum(np.diff(offsets), 1)
    count = np.diff(first)
    letters = np.concatenate([[0], np.cumsum(ends - starts)])
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])], float)
    form = np.stack([
        np.diff(marks[offsets]) / size,
        distinct / np.maximum(count, 1),
        distinct / np.maximum(count, 1) ** 0.75,
        np.diff(letters[first]) / np.maximum(count, 1) / 10,
        np.log1p(count) / 10,
    ], 1)
    return hashes, first, form


def _metadata(batch: pa.RecordBatch) -> np.ndarray:
    """Source, language and length as hashed indicators."""
    out = np.zeros((batch.num_rows, _META))
    for k, name in enumerate(("source", "lang")):
        data, offsets = text_buffer(batch.column(name).cast(pa.string()))
        out[np.arange(len(out)), 8 + k * 28 + (span_hashes(data, offsets[:-1], offsets[1:]) % np.uint64(28)).astype(int)] = 1
    size = np.nan_to_num(batch.column("n_chars").cast(pa.float64()).to_numpy(zero_copy_only=False))
    out[np.arange(len(out)), np.clip(np.log10(np.maximum(size, 1)), 0, 7).astype(int)] = 1
    return out


@dataclass
class Lesson:
    """What a view learns from documents that the other view has labelled.

    The view's loss on them, as a function of its weights, lies below the
    parabola with this slope and curvature at ``start``, and touches it there.
    """

    start: np.ndarray
    slope: np.ndarray
    curve: np.ndarray


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 200, lesson: Lesson | None = None) -> np.ndarray:
    """Logistic regression, balanced by class, by gradient steps with momentum and own rates.

    Rows whose ``y`` is below 0 take no part; leaving them in place saves a copy of ``x``.
    A ``lesson`` counts as much as all rows.
    """
    good = (y == 1).sum() / max((y >= 0).sum(), 1)
    weight = np.select([y == 1, y == 0], [0.5 / max(good, 1e-9), 0.5 / max(1 - good, 1e-9)], 0) / max((y >= 0).sum(), 1)
    weight, target = weight.astype(x.dtype), y.astype(x.dtype)  # another type would copy x in every step
    w, m, v = (np.zeros(x.shape[1] + 1, x.dtype) for _ in range(3))
    for t in range(1, steps + 1):
        apart = (_chance(_logit(x, w)) - target) * weight
        gradient = np.append(apart @ x, apart.sum()) + penalty * w
        if lesson:
            gradient += lesson.slope + lesson.curve * (w - lesson.start)
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        w -= 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-9)
    return w


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class QualityModel:
    """Both views' weights, and the scales that turn their outputs into one calibrated score."""

    words: np.ndarray
    scale: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    text: np.ndarray
    meta: np.ndarray
    blend: np.ndarray

    def text_features(self, hashes: np.ndarray, first: np.ndarray, form: np.ndarray) -> np.ndarray:
        out = np.zeros((len(form), len(self.words) + form.shape[1]), np.float32)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            out[np.repeat(np.arange(len(form)), np.diff(first))[known], at[known]] = self.scale[at[known]]
        out[:, len(self.words) :] = (form - self.centre) / self.spread
        return out

    def views(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        return [self.text_features(*_text_parts(batch.column("text"))), _metadata(batch)]

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        both = np.stack([_logit(v, w) for v, w in zip(self.views(batch), (self.text, self.meta))], 1)
        return _chance(_logit(np.clip(both, -20, 20), self.blend))

    def study(self, batch: pa.RecordBatch) -> np.ndarray:
        """For both views and classes: slope, curvature and number of the documents that the other view is sure of."""
        views, sums = self.views(batch), []
        chances = [_chance(_logit(v, w)) for v, w in zip(views, (self.text, self.meta))]
        for view, own, other in zip(views, chances, chances[::-1]):
            for label, sure in enumerate((other < 1 - CONFIDENT, other > CONFIDENT)):
                x = np.append(view[sure], np.ones((sure.sum(), 1)), 1)
                sums += [(own[sure] - label) @ x, np.abs(x).sum(1) @ np.abs(x) / 4, [sure.sum()]]
        return np.concatenate(sums)


def _exchange(docs: DataFrame, model: QualityModel) -> list[Lesson | None]:
    """Let each view learn from all documents that the other one is sure of, both classes alike.

    One pass over the table; each task returns sums only, as whole numbers, so
    that their order doesn't change the result.
    """

    def study(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                found = model.study(batch.slice(k, ROWS))
                total = total + found if len(total) else found
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": pa.array(at, pa.int64()), "value": pa.array(np.rint(total[at] * STEPS).astype(np.int64))})

    sums = docs.select("text", "source", "lang", "n_chars").mapInArrow(tidy(study), "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(sum(2 * (2 * len(w) + 1) for w in (model.text, model.meta)))
    for place, value in sums.collect():  # a few values per feature, whatever the size of the corpus
        total[place] = value / STEPS
    lessons: list[Lesson | None] = []
    for start in (model.text, model.meta):
        own, total = total[: 2 * (2 * len(start) + 1)].reshape(2, -1), total[2 * (2 * len(start) + 1) :]
        if own[:, -1].min() < 1:  # sure of one class only
            lessons.append(None)
            continue
        slope, curve = np.split((own[:, :-1] / own[:, -1:]).mean(0).astype(start.dtype), 2)
        lessons.append(Lesson(start, slope, curve))
    return lessons


def train_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 5000) -> QualityModel | None:
    """Co-train the two views: first on labelled documents, then on what each can teach the other.

    A document is good if its quality is 1 and it isn't toxic. The first fit uses at most
    ``most_labelled`` labelled rows. Then, in each round, both classifiers label all
    documents of the table that they are sure of for the other. A fifth of the
    labelled rows is held back to calibrate the views' sum.
    Returns None unless both classes are among the labels.
    """
    named = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min(F.expr("IF(quality = 1 AND coalesce(toxic, 0) = 0, 1, 0)")).alias("good")
    )
    named = stored(named.orderBy(F.xxhash64("doc_id")).limit(most_labelled), "labels")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first, form = _text_parts(batch.column("text"))
            own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
            columns = [batch.column("doc_id").cast(pa.int64()), batch.column("good").cast(pa.int64()), pa.array(own, pa.binary())]
            columns += [pa.array([r.tobytes() for r in a], pa.binary()) for a in (form, _metadata(batch))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "good", "words", "form", "meta"])

    chosen = docs.select("doc_id", "text", "source", "lang", "n_chars").join(F.broadcast(named), "doc_id")
    sample = chosen.mapInArrow(tidy(parts), "doc_id long, good long, words binary, form binary, meta binary").toPandas()
    sample = sample.sort_values(["doc_id", "words"]).drop_duplicates("doc_id")
    y = sample["good"].to_numpy()
    if not ((y == 0).any() and (y == 1).any()):
        return None
    owns = [np.frombuffer(w, np.uint64) for w in sample["words"]]
    form, meta = (np.stack([np.frombuffer(r) for r in sample[c]]) for c in ("form", "meta"))
    first = np.concatenate([[0], np.cumsum([len(o) for o in owns])])
    hashes = np.concatenate(owns)

    # words whose presence tells the classes apart most, scaled by their log odds
    names, at = np.unique(hashes, return_inverse=True)
    of = np.repeat(y, np.diff(first))
    good, bad = (np.bincount(at[of == k], minlength=len(names)) for k in (1, 0))
    odds = np.log((good + 0.5) / ((y == 1).sum() + 1)) - np.log((bad + 0.5) / ((y == 0).sum() + 1))
    value = np.where(good + bad >= 5, np.abs(odds) * np.sqrt(good + bad), 0)
    best = np.sort(np.argsort(-value, kind="stable")[:WORDS])
    model = QualityModel(names[best], np.abs(odds[best]).astype(np.float32), form.mean(0), form.std(0) + 1e-6, *[np.zeros(0)] * 3)
    views = [model.text_features(hashes, first, form), meta]
    del sample, owns, hashes, names, at, of

    held = np.arange(len(y)) % 5 == 0
    taught = np.where(held, -1, y)
    lessons: list[Lesson | None] = [None, None]
    for k in range(ROUNDS):
        if k:
            lessons = _exchange(docs, model)
        fitted = [_fit(v, taught, lesson=lesson) for v, lesson in zip(views, lessons)]
        model.text, model.meta = fitted
    both = np.stack([np.clip(_logit(v, w), -20, 20) for v, w in zip(views, fitted)], 1)
    base = held if len(set(y[held])) == 2 else np.full(len(y), True)
    model.blend = _fit(both[base], y[base], penalty=1e-3)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, most_labelled: int = 5000) -> DataFrame:
    """Score every document: all columns of ``docs``, then quality_score (0 to 1) and accepted.

    The classifiers start from at most ``most_labelled`` documents with labels,
    chosen by a hash of their ids, and then teach each other on all documents, with or
    without labels. Equal inputs give equal scores. Whole texts are scored, repeated
    rows each; an empty table gives an empty one. Null texts count as empty, null metadata as a
    value of its own. Without labels of both classes every score is 1. Columns
    of ``docs`` with the added names are replaced.
    """
    docs = docs.drop("quality_score", "accepted")
    model = train_quality(docs, labels, most_labelled)
    if model is None:
        return docs.withColumn("quality_score", F.lit(1.0)).withColumn("accepted", F.lit(True))
    schema = docs.select("*", F.lit(1.0).alias("quality_score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part), pa.float64())], names=schema.names)

    return docs.mapInArrow(tidy(score), schema).withColumn("accepted", F.col("quality_score") >= threshold)
