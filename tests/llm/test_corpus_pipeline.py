"""Stages of the corpus pipeline on documents without ids or with shared ones. All texts are made up for the tests."""

from base64 import b64encode
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(start, n=60):
    return " ".join(f"w{start + k}" for k in range(n))


def test_near_copies_go_row_by_row(spark):
    rows = [
        (1, text(0)), (None, text(0) + " more"), (None, text(1000)), (None, text(2000)), (None, text(2000) + " more"),
        (7, text(3000)), (7, text(4000)), (3, text(4000) + " more"), (None, None), (8, text(5000)), (8, text(5000)),
    ]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], SCHEMA)
    left = [(r.doc_id, r.text and r.text.split()[0]) for r in corpus_pipeline.keep_first_of_near_copies(spark, docs, "").collect()]
    assert Counter(left) == Counter([(1, "w0"), (None, "w1000"), (None, "w2000"), (7, "w3000"), (3, "w4000"), (None, None), (8, "w5000")])


def test_mix_copies_row_by_row(spark):
    rows = [(None if k % 3 else k % 30, text(100 * k, 64), f"s{k % 2}") for k in range(120)] + [(5, text(9), "s0")] * 3
    docs = spark.createDataFrame([(i, t, "en", s, 1) for i, t, s in rows], SCHEMA)
    mixed = Counter(r.text for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert abs(sum(mixed.values()) - 1.5 * len(rows)) <= 4
    assert all(n <= 2 for t, n in mixed.items() if t != text(9))


def test_all_stages_on_documents_and_on_none(spark, tmp_path, monkeypatch):
    """Rough texts, near copies and benchmark passages go; every token of what is left is packed."""
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    (tmp_path / "byte_bpe_50k.tiktoken").write_text("".join(f"{b64encode(bytes([b])).decode()} {b}\n" for b in range(256)))
    good = [(k, text(100 * k, 80), "en", f"s{k % 2}", 300) for k in range(60)]
    rough = [(100 + k, "### %%% " * 40 + str(k), "en", "s2", 300) for k in range(40)]
    copies = [(200, good[3][1] + " more", "en", "s0", 300), (201, text(50_000, 40) + " " + text(90_000, 40), "en", "s1", 300)]
    for name, rows in (("full", good + rough + copies), ("empty", [])):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        labels = [(r[0], int(r[0] < 100), 0) for r in rows if r[0] % 2 and r[0] < 200]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([("b1", text(90_000, 30))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    kept = {i for row in packed for i in row.doc_ids}
    assert kept <= set(range(60)) and len(kept) > 40
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").collect() == []
