"""Line cleaning, source divergence and fill-in-the-middle, through their table jobs, against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from linework.llm import queries
from linework.llm.divergence import source_divergence
from linework.llm.fill_in_middle import fill_in_middle, restore_texts
from linework.llm.line_cleaning import clean_lines

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, form string, n_words string, uses int"
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")


def _odd_texts():
    """Texts made up for these tests: blank, repeated, marked, long, and with wide characters and odd white space."""
    draw = random.Random(5)
    vocabulary = ["the", "The", "été", "Œuvre", "x", "日本", "a.b", "$$$", "word", "Ending.", "|", "𝄞"]
    texts = [None, "", " ", "\n\n", "one", "  lead", "trail \t ", "a<P>b c d", "<M>", "no break one\x0btwo", "a b\n a b\na b\n\na b"]
    texts += [" ".join(["same"] * 9), "a b c d e f g h " * 3, "x" * 70_000, "word " * 3000]
    for _ in range(150):
        words = draw.choices(vocabulary, k=draw.choice([3, 25, 60, 400]))
        texts.append("".join(w + draw.choice([" ", " ", "  ", "\n", ".\n", "\t"]) for w in words))
    return texts + texts[-20:]


@pytest.fixture(scope="module")
def odd_documents(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [
        (None if k % 50 == 7 else k, text, (None, "en", "en", "de")[k % 4], (None, "a", "b", "a", "hot", "hot")[k % 6], 0, "x", "y", 1)
        for k, text in enumerate(_odd_texts())
    ]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def _line_counts(doc_id, text):
    text = text or ""
    words = TOKEN.findall(text)
    windows = defaultdict(list)
    for k in range(len(words) - 7):
        windows[tuple(words[k : k + 8])].append(k)
    repeated = {k + i for places in windows.values() if len(places) > 1 for k in places for i in range(8)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if TOKEN.search(line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed)


def test_line_counts_equal_brute_force(spark, odd_documents):
    folder, rows = odd_documents
    found = queries.cleaned_lines(spark, folder)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(map(tuple, found.select(columns).collect())) == Counter(_line_counts(*r[:2]) for r in rows)
    assert found.filter("kept AND base_failed").count() == 0


def test_lines_that_are_no_text_go(spark):
    prose = [" ".join(f"word{k * n}" for n in range(3, 12)) + "." for k in (1, 20, 300, 4000)]
    bad = ["Home | News | Sports | Weather | Contact", "BUY NOW AND SAVE A LOT OF MONEY!!", "All rights reserved.", "Best$$$ offers%%% ever&&&"]
    texts = ["\n".join([prose[0], *bad, *prose, ""]), "\n".join(prose[:2] + ["Home | News | Sports | Weather | Contact"] * 9), "\n".join(prose)]
    found = clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert found[0].text == found[2].text == "\n".join(prose)
    assert [r.kept for r in found] == [True, False, True]
    assert found[2].lost_chars == 0


def _divergence(rows, least=30):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        own = Counter(term.findall("".join(c.lower() if c < "\x80" else c for c in text or "")))
        groups[lang or "", source or ""].update(own)
        held[lang or ""].update(own.keys())
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in held[lang].items() if n >= least]
        own = {s: c for (g, s), c in groups.items() if g == lang}
        whole = sum(own.values(), Counter())

        def shares(count):
            uses = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (uses + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(whole)
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)]
    return Counter(out)


def test_divergence_equals_brute_force(spark, odd_documents):
    folder, rows = odd_documents
    assert Counter(map(tuple, queries.source_divergence(spark, folder).collect())) == _divergence(rows)


def test_divergence_over_many_terms_and_counts(spark):
    draw = random.Random(1)
    vocabulary = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(700)]
    weights = [1 / (k + 1) for k in range(700)]
    rows = [(k, " ".join(draw.choices(vocabulary, weights, k=80)), "en", f"s{k % 7}") for k in range(400)]
    found = source_divergence(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), least_docs=3)
    assert Counter(map(tuple, found.collect())) == _divergence(rows, 3)


def _moved(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return (doc_id, len(units), "plain", None, None, sha(text), sha(text))
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, len(units), form, len(prefix), len(middle), sha(out), sha(text))


def test_forms_equal_brute_force(spark, odd_documents):
    folder, rows = odd_documents
    assert Counter(map(tuple, queries.fill_in_middle_texts(spark, folder).collect())) == Counter(_moved(*r[:2]) for r in rows)


def test_texts_longer_than_a_step_are_restored(spark):
    texts = [" ".join(f"wörd{k}" for k in range(n)) + " " for n in (90_000, 3, 200_000)]
    docs = spark.createDataFrame([(k, texts[k % 3]) for k in range(9)], "doc_id int, text string").coalesce(1)
    found = restore_texts(fill_in_middle(docs, rate=100, spm=50))
    assert {r.form for r in found.select("form").collect()} == {"psm", "spm"}
    assert all(r.restored == texts[r.doc_id % 3] for r in found.select("doc_id", "restored").collect())


@pytest.mark.parametrize("job", [clean_lines, source_divergence, fill_in_middle])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []
