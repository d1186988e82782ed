"""How far the sources of each language lie apart in their use of words.

Terms are numbered in words of 64 bits. For every source and every count,
the terms that occur there so often form a bitset, of which only words with a
set bit are stored. Two bitsets combined by AND have as many bits set as
terms hold that pair of counts, and all of these differ by the same amount.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.stores import BROADCAST_ROWS, broadcast_if_small, stored

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Distinct terms that a task counts before it sends them on.
HELD_TERMS = 300_000
#: Terms that are numbered together.
SLOT = 4096
#: One plus a thousand-millionth part each, with five uses added to every term.
SHARE = "1L + (1000000000BD * ({uses} + 5)) div ({all_uses} + 5BD * {terms})"


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: uses of each term and number of documents with it, by language and source."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def sent() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in uses.items():
            terms, n = list(own), len(own)
            columns = [[lang] * n, [source] * n, terms, list(own.values()), [docs[lang, source][t] for t in terms]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "source", "term", "uses", "docs"])
        uses.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            group = lang.as_py(), source.as_py()
            lower = text.as_py().encode().lower().decode()  # bytes change A-Z only
            own = Counter(found[0] for found in TERM.finditer(lower))
            if own:
                uses[group].update(own)
                docs[group].update(own.keys())
        if sum(map(len, uses.values())) > HELD_TERMS:
            yield from sent()
    yield from sent()


def term_counts(docs: DataFrame) -> DataFrame:
    """Uses and documents of every term by lang and source; terms are runs of letters, A-Z in lower case."""
    partial = _named(docs).mapInArrow(_count_terms, "lang string, source string, term string, uses long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))


def numbered_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """Terms in at least ``least_docs`` documents of a language: lang, term, total, word (slot and number) and bit.

    Terms are dealt to slots by hash and numbered there by falling use, so terms
    that share a word have few different counts. No task numbers a whole language.
    """
    kept = counts.groupBy("lang", "term").agg(F.sum("uses").alias("total"), F.sum("docs").alias("docs")).filter(f"docs >= {least_docs}")
    kept = stored(kept.drop("docs"), "kept-terms")
    slots = kept.groupBy("lang").agg(F.ceil(F.count("*") / SLOT).alias("slots"))
    dealt = kept.join(broadcast_if_small(slots), "lang").withColumn("slot", F.expr("pmod(xxhash64(term), slots)"))
    number = F.row_number().over(Window.partitionBy("lang", "slot").orderBy(F.desc("total"), "term")) - 1
    return stored(
        dealt.withColumn("number", number).select(
            "lang", "term", "total", F.expr("slot * 1000000 + number div 64").alias("word"), F.expr("number % 64").alias("bit")
        ),
        "numbered-terms",
    )


def _compare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: for all pairs of sources, the summed differences over the terms of each word."""
    for batch in batches:
        totals: dict[str, tuple[list[str], np.ndarray]] = {}
        for row in batch.to_pylist():
            names = [s["source"] for s in row["sources"]]
            place = {name: k for k, name in enumerate(names)}
            owner = np.array([place[e["source"]] for e in row["sets"]], np.int64)
            share = np.array([e["share"] for e in row["sets"]], np.int64)
            bits = np.array([e["bits"] for e in row["sets"]], np.int64).view(np.uint64)
            # terms that a source never uses are the complement of those it uses
            used = np.zeros(len(names), np.uint64)
            np.bitwise_or.at(used, owner, bits)
            owner = np.append(owner, np.arange(len(names)))
            share = np.append(share, [s["unused"] for s in row["sources"]])
            bits = np.append(bits, np.uint64((1 << row["size"]) - 1) & ~used)
            order = np.argsort(owner, kind="stable")
            owner, share, bits = owner[order], share[order], bits[order]
            first = np.searchsorted(owner, np.arange(len(names) + 1))
            sums = totals.setdefault(row["lang"], (names, np.zeros((len(names), len(names)), np.int64)))[1]
            for k, (begin, end) in enumerate(zip(first[:-1], first[1:])):
                cells = np.bitwise_count(bits[begin:end, None] & bits).astype(np.int64)
                apart = cells * np.abs(share[begin:end, None] - share)
                sums[k] += np.add.reduceat(apart.sum(0), first[:-1])
        for lang, (names, sums) in totals.items():
            for k, name in enumerate(names):
                others = [i for i in range(len(names)) if i != k]
                columns = [[lang] * len(others), [name] * len(others), [names[i] for i in others]]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.string()) for c in columns), pa.array(sums[k][others])], names=["lang", "source", "item", "value"]
                )


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Compare the sources of each language with one another, and with the language as a whole.

    A language keeps the terms that at least ``least_docs`` of its documents
    hold. A group's share of a term is 1 + floor(10^9 (uses + 5) / (all uses + 5
    terms)), in exact arithmetic. Returns lang, source, part, item, value and rank:

    * part ``pair``: item is another source of the language, value the
      differences of their shares, summed over all kept terms;
    * part ``term``: the ``most_terms`` terms whose share in the source is
      most above that in the whole language, value being the difference.

    Ranks count from 1 by falling value, ties by item. A null text, lang or
    source counts as ''. Sources without kept terms still take part in pairs; a
    language with one source has none. Repeated rows count again, an empty
    table gives an empty result, and other columns are ignored.
    """
    counts = stored(term_counts(docs), "term-counts")
    terms = numbered_terms(counts, least_docs)
    used = counts.select("lang", "source", "term", "uses").join(terms, ["lang", "term"])
    group_uses = used.groupBy("lang", "source").agg(F.sum("uses").alias("all_uses"))
    lang_terms = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_uses"))
    groups = (
        _named(docs).select("lang", "source").distinct().join(group_uses, ["lang", "source"], "left").join(lang_terms, "lang", "left")
        .na.fill(0, ["all_uses", "terms", "lang_uses"])
        .withColumn("unused", F.expr(f"IF(terms = 0, 0L, {SHARE.format(uses='0', all_uses='all_uses', terms='greatest(terms, 1)')})"))
    )
    groups = stored(groups, "groups")
    small = groups.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    at_hand = F.broadcast if small else (lambda df: df)

    share = lambda uses, all_uses: F.expr(SHARE.format(uses=uses, all_uses=all_uses, terms="terms"))
    shares = used.join(at_hand(groups), ["lang", "source"]).withColumn("share", share("uses", "all_uses"))

    sets = shares.groupBy("lang", "word", "source", "uses", "share").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    sizes = terms.groupBy("lang", "word").agg(F.count("*").alias("size"))
    words = sets.groupBy("lang", "word").agg(F.collect_list(F.struct("source", "share", "bits")).alias("sets")).join(sizes, ["lang", "word"])
    no_terms = groups.filter("terms = 0").select("lang").distinct().selectExpr(
        "lang", "0L AS word", "CAST(array() AS array<struct<source: string, share: bigint, bits: bigint>>) AS sets", "0L AS size"
    )
    languages = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "unused"))).alias("sources"))
    pairs = (
        words.unionByName(no_terms).join(at_hand(languages), "lang")
        .mapInArrow(_compare_words, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    above = shares.withColumn("value", F.col("share") - share("total", "lang_uses")).filter("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value").withColumn("rank", rank)
    return ranked(pairs, "pair").union(ranked(above.withColumnRenamed("term", "item"), "term").filter(f"rank <= {most_terms}"))
