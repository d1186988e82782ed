"""What the two quality classifiers teach each other on all documents."""

import numpy as np
import pyarrow as pa

from linework.llm import quality


def _model():
    rng = np.random.default_rng(1)
    words = np.unique(quality._text_parts(pa.array(["good fine bad poor odd"]))[0])
    return quality.QualityModel(
        words, np.ones(len(words), np.float32), np.zeros(5), np.ones(5),
        np.append(np.linspace(-8, 8, len(words)), np.zeros(6)), rng.normal(size=65) * 10, np.zeros(3),
    )


def _loss(x, w, label):
    return np.logaddexp(0, (1 - 2 * label) * (x @ w)).mean()


def test_lessons_come_from_all_documents(spark):
    texts = ["good", "bad", None, "", "odd", "poor " * 3000, "fine"]
    rows = [(k, texts[k % 7], f"s{k % 5}", None if k % 11 == 0 else "en", 10 ** (k % 5)) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    model = _model()
    found = quality._exchange(docs.repartition(7), model)
    batch = pa.RecordBatch.from_pydict({c: [r[k] for r in rows] for k, c in enumerate(docs.columns)})
    views = model.views(batch)
    chances = [quality._chance(v @ w[:-1] + w[-1]) for v, w in zip(views, (model.text, model.meta))]
    rng = np.random.default_rng(2)
    for lesson, view, other in zip(found, views, chances[::-1]):
        sure = [other < 1 - quality.CONFIDENT, other > quality.CONFIDENT]
        assert all(s.any() for s in sure)
        x = np.append(view, np.ones((len(view), 1)), 1)
        loss = lambda w: np.mean([_loss(x[s], w, label) for label, s in enumerate(sure)])
        for size in (1e-4, 0.1, 1, 10):
            step = rng.normal(size=len(lesson.start)) * size
            parabola = loss(lesson.start) + lesson.slope @ step + lesson.curve @ step**2 / 2
            assert loss(lesson.start + step) <= parabola + 1e-2 * size
            if size == 1e-4:  # same slope at the start
                assert abs(loss(lesson.start + step) - parabola) < 1e-6


def test_no_lesson_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string, n_chars long")
    assert quality._exchange(docs, _model()) == [None, None]


def test_a_lesson_moves_the_weights():
    x, y = np.array([[1.0, 0], [-1, 0]]), np.array([1, 0])
    lesson = quality.Lesson(np.zeros(3), np.array([0, -0.5, 0]), np.array([0, 0.25, 0]))
    assert abs(quality._fit(x, y)[1]) < 1e-6 and quality._fit(x, y, lesson=lesson)[1] > 1
