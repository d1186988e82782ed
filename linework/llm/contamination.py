"""Benchmark passages in training documents, found with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linework.llm.stores import broadcast_if_small, stored, with_row_key
from linework.llm.text import words

_ROW = ["row_id", "row_tag"]
#: Terms of a phrase whose lists are intersected one by one, rarest first.
_SINGLY = 3


def positional_index(keyed: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (row_id, row_tag, term, pos) of every word of ``terms`` in the texts.

    Each document has one more posting, of the empty term, at its number of
    words. The table is stored in document order, where ids and positions
    compress to a few bytes.
    """
    wanted = broadcast_if_small(stored(terms.select("term").union(terms.sparkSession.sql("SELECT ''")).distinct(), "terms"))
    tokens = keyed.select(*_ROW, F.posexplode(F.array_append(words(F.col("text")), F.lit(""))).alias("pos", "term"))
    return stored(tokens.join(wanted, "term").select(*_ROW, "term", "pos"), "postings")


def _ranked_terms(index: DataFrame, phrases: DataFrame, absent: int = 0) -> DataFrame:
    """Per phrase its terms as (frequency, place, term), rarest first; phrases with more than ``absent`` absent terms are left out."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    spread = phrases.select("phrase", F.posexplode("words").alias("place", "term")).join(counts, "term", "left" if absent else "inner").na.fill(0, ["n"])
    ranked = spread.groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("n", "place", "term"))).alias("ranked"))
    ranked = ranked.join(phrases, "phrase").filter("size(ranked) = size(words)")
    few = F.expr(f"size(array_distinct(filter(ranked, r -> r.n = 0).term)) <= {absent}")
    return stored(ranked.filter(few).select("phrase", "ranked"), "ranked")


def _expected(found: DataFrame, rank: int) -> DataFrame:
    term = F.col("ranked")[rank]
    return found.withColumn("pos", F.col("start") + term["place"]).withColumn("term", term["term"])


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact occurrences (row_id, row_tag, phrase, start) of phrases (phrase, words).

    The list of a phrase's rarest term, shifted by the term's place, gives the
    candidates. Each further list keeps those that have the term where the
    phrase puts it.
    """
    ranked = broadcast_if_small(_ranked_terms(index, phrases), 100_000)
    first = ranked.withColumn("term", F.col("ranked")[0]["term"])
    found = (
        index.join(first, "term").withColumn("start", F.col("pos") - F.col("ranked")[0]["place"])
        .filter("start >= 0").select(*_ROW, "phrase", "start", "ranked")
    )
    for rank in range(1, _SINGLY):
        terms = broadcast_if_small(ranked.filter(f"size(ranked) > {rank}").select(F.col("ranked")[rank]["term"].alias("term")).distinct())
        more = _expected(found.filter(f"size(ranked) > {rank}"), rank)
        more = more.join(index.join(terms, "term", "left_semi"), [*_ROW, "pos", "term"], "left_semi")
        found = more.select(*found.columns).union(found.filter(f"size(ranked) <= {rank}"))
    found = stored(found.select(*_ROW, "phrase", "start", F.slice("ranked", _SINGLY + 1, 1_000_000).alias("ranked")).distinct(), "candidates")

    rows = broadcast_if_small(stored(found.select(*_ROW).distinct(), "candidate-rows"))
    rest = (
        found.withColumn("next", F.explode("ranked"))
        .select(*_ROW, "phrase", "start", F.size("ranked").alias("n"), (F.col("start") + F.col("next.place")).alias("pos"), F.col("next.term").alias("term"))
        .join(index.join(rows, _ROW, "left_semi"), [*_ROW, "pos", "term"], "left_semi")
        .groupBy(*_ROW, "phrase", "start", "n").agg(F.count("*").alias("present")).filter("present = n")
    )
    short = found.filter("size(ranked) = 0")
    return rest.select(*_ROW, "phrase", "start").union(short.select(*_ROW, "phrase", "start"))


def _near(places: DataFrame, index: DataFrame, distance: int) -> DataFrame:
    """Those of ``places`` that have the term ``other`` at most ``distance`` words from ``pos``, some of them repeatedly."""
    span = 2 * distance + 1
    # a reach touches at most two spans, so a common word in a long text isn't paired with all its places
    reach = F.explode(F.expr(f"array_distinct(array(floor((pos - {distance}) / {span}), floor((pos + {distance}) / {span})))"))
    at = index.select(*_ROW, F.col("term").alias("other"), F.col("pos").alias("at"), F.expr(f"floor(pos / {span})").alias("part"))
    return places.withColumn("part", reach).join(at, [*_ROW, "other", "part"]).filter(f"abs(at - pos) <= {distance}").drop("part", "at")


def proximity_matches(index: DataFrame, phrases: DataFrame, distance: int, missing: int = 0) -> DataFrame:
    """Places (row_id, row_tag, phrase, pos) of a phrase's rarest term with all its other terms near.

    Near means at most ``distance`` words away, on either side and in any order.
    Up to ``missing`` of the terms may be absent. If the rarest is, the next one
    gives the place. Pairs of rare terms are looked up first, once for all
    phrases that share them.
    """
    tried = _ranked_terms(index, phrases, missing).select("phrase", F.expr("array_distinct(ranked.term)").alias("terms"))
    tried = tried.withColumn("skipped", F.explode(F.sequence(F.lit(0), F.lit(missing)))).filter("skipped < size(terms)")
    tried = tried.selectExpr("phrase", "terms[skipped] AS term", "slice(terms, skipped + 2, size(terms)) AS others", f"{missing} - skipped AS spare")
    tried = stored(tried, "tried")
    alone = index.join(broadcast_if_small(tried.filter("size(others) <= spare").select("phrase", "term")), "term")

    pairs = tried.filter("size(others) > spare").withColumn("other", F.explode(F.expr("slice(others, 1, spare + 1)")))
    pairs = stored(pairs, "pairs")
    rare = broadcast_if_small(stored(pairs.select("term", "other").distinct(), "rare-pairs"))
    wanted = broadcast_if_small(stored(pairs.select(F.col("other").alias("term")).distinct(), "rare-terms"))
    close = stored(_near(index.join(rare, "term"), index.join(wanted, "term", "left_semi"), distance).distinct(), "close")

    rows = broadcast_if_small(stored(close.select(*_ROW).distinct(), "close-rows"))
    found = close.join(broadcast_if_small(pairs, 100_000), ["term", "other"]).select(
        *_ROW, "phrase", "pos", "spare", (F.size("others") - F.col("spare")).alias("least"), F.explode("others").alias("other")
    )
    found = _near(found, index.join(rows, _ROW, "left_semi"), distance)
    found = found.groupBy(*_ROW, "phrase", "pos", "spare", "least").agg(F.count_distinct("other").alias("present")).filter("present >= least")
    return found.select(*_ROW, "phrase", "pos").union(alone.select(*_ROW, "phrase", "pos")).distinct()


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Every ``size`` consecutive words of each item, as (item_id, phrase, words); a shorter item is one window."""
    listed = items.select("item_id", words(F.col("text")).alias("all")).filter("size(all) > 0")
    cut = listed.select("item_id", F.expr(f"transform(sequence(0, greatest(size(all) - {size}, 0)), i -> slice(all, i + 1, {size}))").alias("cut"))
    return cut.select("item_id", F.explode("cut").alias("words")).select("item_id", F.array_join("words", " ").alias("phrase"), "words").distinct()


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Mark documents that hold ``size`` consecutive words of a benchmark item.

    Returns per row of ``docs``: doc_id, n_words, n_hit (words inside any such
    passage), n_items, items (ids as sorted strings) and contaminated. Null
    and empty texts have no words and hold nothing. An item with a null id
    marks words but isn't listed. Rows that repeat a doc_id are judged on
    their own text; other columns are ignored.

    near and near_items tell the same of passages with a word changed, added or
    moved: all but one of the different words of ``size`` consecutive ones stand
    at most ``size`` words from the rarest. Passages with less than four fifths
    different words, and items of fewer words, are only searched exactly.
    """
    windows = stored(item_windows(items, size), "windows")
    phrases = windows.select("phrase", "words").distinct()
    keyed = with_row_key(docs.select("doc_id", "text"))
    index = positional_index(keyed, windows.select(F.explode("words").alias("term")))
    matches = stored(phrase_matches(index, phrases), "matches")

    spans = matches.select(*_ROW, "start", (F.col("start") + F.size(F.split("phrase", " "))).alias("end")).distinct()
    before = F.max("end").over(W.partitionBy(*_ROW).orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1))
    hits = spans.withColumn("fresh", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0)))))
    hits = hits.groupBy(*_ROW).agg(F.sum("fresh").alias("n_hit"))
    varied = phrases.filter(f"size(words) = {size} AND 5 * size(array_distinct(words)) >= {4 * size}")
    close = stored(proximity_matches(index, varied, size, missing=1).select(*_ROW, "phrase").distinct(), "near-matches")

    def named(matches: DataFrame, name: str) -> DataFrame:
        items = matches.join(windows.select("phrase", F.col("item_id").cast("string").alias("item")), "phrase")
        return items.groupBy(*_ROW).agg(F.sort_array(F.collect_set("item")).alias(name))

    lengths = index.filter("term = ''").select(*_ROW, F.col("pos").cast("long").alias("n_words")).distinct()
    return (
        keyed.select("doc_id", *_ROW).join(lengths, _ROW).join(hits, _ROW, "left").join(named(matches, "items"), _ROW, "left")
        .join(named(close, "near_items"), _ROW, "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.expr("coalesce(size(items), 0L)").cast("long").alias("n_items"),
            F.coalesce("items", F.expr("array()").cast("array<string>")).alias("items"),
            F.expr("coalesce(n_hit, 0) > 0").alias("contaminated"),
            F.col("near_items").isNotNull().alias("near"), F.coalesce("near_items", F.expr("array()").cast("array<string>")).alias("near_items"), *_ROW,
        )
    )
