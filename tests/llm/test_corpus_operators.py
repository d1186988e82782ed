"""Mixing, packing, search, url and quality operators on small made-up tables."""

import os

import numpy as np
import pytest

from linework.llm.mixing import apportion, mix_sources
from linework.llm.nearest import nearest_vectors
from linework.llm.packing import SPLIT, Encoder, best_fit_decreasing, pack_tokens, read_ranks
from linework.llm.quality import score_quality
from linework.llm.url_filter import judge_urls, personalised_pagerank


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_apportion_equals_dealing_seat_by_seat():
    rng = np.random.default_rng(1)
    for _ in range(50):
        n = rng.integers(1, 8)
        weights, most, seats = rng.integers(1, 6, n).astype(float), rng.integers(0, 30, n), int(rng.integers(0, 90))
        dealt = np.zeros(n, int)
        for _ in range(min(seats, most.sum())):
            dealt[np.argmax(np.where(dealt < most, weights / (2 * dealt + 1), -1))] += 1
        assert apportion(weights, most, seats).tolist() == dealt.tolist()


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "w " * (k % 700), f"s{k % 3}") for k in range(900)] + [(None, None, None), (5, "x", None), (5, "x", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(df).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all() and (got["taken"] >= 0).all()
    for _, own in got.groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 3 * 64
    assert got["taken"].sum() == pytest.approx(1.5 * got["size"].sum(), abs=4 * 2 * 64)
    again = mix_sources(df.repartition(5)).toPandas()
    assert sorted(got["taken"]) == sorted(again["taken"])
    assert mix_sources(df.limit(0)).count() == 0


def test_best_fit_decreasing():
    lengths = np.array([7, 3, 5, 5, 4, 6, 10])
    rows = best_fit_decreasing(lengths, 10)
    assert len(set(rows)) == 4 and np.bincount(rows, lengths).tolist() == [10, 10, 10, 10]


def test_packing_loses_nothing(spark, ranks):
    import tiktoken

    plain = tiktoken.Encoding("t", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["Hello  world", "  a \n  b's 12  ", None, "", "naïve été \t x", "word " * 9000, "one two"]
    encoder = Encoder(ranks)
    for text in filter(None, texts):
        assert encoder.ids(text).tolist() == plain.encode_ordinary(text)
    rows = pack_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks, 512).collect()
    pieces = {}
    for row in rows:
        ids, positions = np.frombuffer(row.ids, np.uint16), np.frombuffer(row.positions, np.uint32)
        assert len(ids) == 512 and row.segment_ends[-1] == row.n_tokens
        for begin, end, doc_id, piece in zip([0, *row.segment_ends], row.segment_ends, row.doc_ids, row.piece):
            pieces.setdefault(doc_id, {})[piece] = ids[begin:end].tolist()
            assert positions[begin:end].tolist() == list(range(end - begin))
    for doc_id, text in enumerate(texts):
        joined = sum((pieces[doc_id][k] for k in sorted(pieces[doc_id])), [])
        assert plain.decode(joined[:-1]) == (text or "")


def test_words_are_known_with_and_without_marks(ranks):
    import tiktoken

    plain = tiktoken.Encoding("t", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = Encoder(ranks)
    text = "see harbour, harbour. harbour; harbour  harbour! ,, \n, é. ².\u3000x harbour"
    assert encoder.ids(text).tolist() == plain.encode_ordinary(text)
    assert [piece for piece in encoder._known if "harbour" in piece and not piece.endswith(" ")] == ["harbour"]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1200, 16)).tolist()
    rows = [(k, v) for k, v in enumerate(vectors)] + [(2000 + k, vectors[20]) for k in range(60)]
    odd = [(5000, None), (5020, []), (5040, [0.0] * 16), (5060, [float("nan")] * 16), (None, vectors[3])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(df, "vec_id % 20 = 0", 10).toPandas()
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    hits = 0
    for query in ids[ids % 20 == 0]:
        score = matrix @ matrix[ids == query][0]
        best = [i for i in ids[np.lexsort((ids, -np.round(score, 9)))] if i != query][:10]
        own = got[got["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and query not in own["vec_id"].tolist()
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 10 * (ids % 20 == 0).sum()
    assert nearest_vectors(df.limit(0), "vec_id % 20 = 0").count() == 0


def test_urls(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("allow", "www.bad.com", "/x/"), ("block", "spam.net", "/")]
    link = '<a href="http://spam.net/a">'
    rows = [
        (1, "http://A.Bad.com/x/1?q", None), (2, "http://www.bad.com/x/", None), (3, "http://spam.net/", None), (4, "https://farm.org/p#t", link),
        (5, "http://good.com/", '<a href="https://fine.org">'), (6, "http://fine.org", None), (7, None, None), (8, "no url", None), (9, "http://notbad.com?x", None),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got == {
        1: ("a.bad.com", "/x/1", "bad.com/x/", "block"), 2: ("www.bad.com", "/x/", "www.bad.com/x/", "allow"), 3: ("spam.net", "/", "spam.net/", "block"),
        4: ("farm.org", "/p", None, "block"), 5: ("good.com", "/", "com/", "allow"), 6: ("fine.org", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notbad.com", "", None, "allow"),
    }


def test_hosts_without_links_are_judged_by_their_pages_and_domain(spark):
    rules = [("block", "net", "/x/"), ("allow", "org", "/x/")]
    urls = ["a.farm.net/x/1", "a.farm.net/y", "b.farm.net/y", "a.fine.org/x/1", "a.fine.org/y", "b.fine.org/y", "big.net/x/1", *["big.net/y"] * 99, "10.0.0.1/y"]
    pages = spark.createDataFrame([(k, "http://" + u, "<a href='/y'>") for k, u in enumerate(urls)], "page_id long, url string, html string")
    got = {(r.host, r.path): r.verdict for r in judge_urls(pages, rules).collect()}
    assert {host for (host, path), verdict in got.items() if path == "/y" and verdict == "block"} == {"a.farm.net", "b.farm.net"}


def test_rank_reaches_distant_hosts(spark):
    edges = spark.range(0, 75, 1, 1).selectExpr("'trust' AS walk", "concat('h', id) AS source", "concat('h', id + 1) AS target", "1D AS share")
    ranks = personalised_pagerank(edges, spark.sql("SELECT 'trust' AS walk, 'h0' AS host, 1D AS seed"))
    assert {r.host: r["rank"] for r in ranks.collect()}["h75"] == pytest.approx(0.15 * 0.85**75)


def test_quality_on_held_out_documents(spark):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(400)]
    rows = []
    for k in range(900):
        own = rng.choice(words, 60).tolist()
        if k % 3 == 0:
            own = [w + "%%%" for w in own] if k % 2 else own[:30] + ["vile"] + own[30:]
        rows.append((k, " ".join(own), "en", "s", 300))
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(k, int(k % 3 > 0 or k % 2 == 0), int(k % 6 == 0)) for k in range(600)], "doc_id long, quality int, toxic int")
    got = score_quality(docs, labels).toPandas()
    held = got[got["doc_id"] >= 600]
    assert len(got) == 901 and (held["accepted"] == (held["doc_id"] % 3 > 0)).mean() > 0.95
    assert score_quality(docs, labels.limit(0)).filter("accepted").count() == 901
