"""Allow or block pages by url rules, and where none fits by trust spread over links between hosts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.stores import broadcast_if_small, stored

Rule = tuple[str, str, str]
DAMPING, TOLERANCE = 0.85, 1e-6
#: Passes between two looks at the change.
TOGETHER = 8
#: What a page that no rule fits counts for, of an allowed one.
UNJUDGED = 0.1
#: Domains under which anyone can have a site; sites below one have nothing to do with each other.
SHARED_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.za", "co.in", "co.jp", "ne.jp", "or.jp", "co.kr",
    "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "blogspot.com", "wordpress.com", "github.io", "gitlab.io", "netlify.app", "pages.dev", "web.app",
)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule whose host, or a parent of it, and path prefix fit; else null."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1], r[2]))
    fits = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(prefix),
            F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, prefix in ordered
    ]
    return F.coalesce(*fits)


def site_links(hosts: DataFrame, shared_suffixes: tuple[str, ...] = SHARED_SUFFIXES) -> DataFrame:
    """Links (source, target) both ways between each host and the domain above it, up to one of two labels.

    No host is linked to one of the ``shared_suffixes``. The domains need no page of
    their own. IP addresses have none above them, nor have names of over 253
    characters, which can't be domains.
    """
    named = hosts.filter(r"length(host) <= 253 AND NOT host RLIKE '^[0-9.:]+$'").select(F.split("host", r"\.").alias("labels"))
    above = named.filter("size(labels) > 2").select(F.expr("transform(sequence(1, size(labels) - 1), k -> array_join(slice(labels, k, size(labels)), '.'))").alias("names"))
    pairs = above.select(F.explode(F.expr("transform(sequence(0, size(names) - 2), k -> struct(names[k] AS low, names[k + 1] AS high))")).alias("pair")).select("pair.*").distinct()
    pairs = pairs.filter(~F.col("high").isin(*shared_suffixes))
    return pairs.toDF("source", "target").union(pairs.select("high", "low"))


def personalised_pagerank(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Ranks (walk, host, rank) of walks that start anew from their seeds (walk, host, seed) with probability 0.15.

    ``edges`` has walk, source, target and share, the shares of a source summing
    to at most 1. Passes go on until eight of them together move no rank by
    more than a millionth. The damping sees to it that they end.
    """
    edges, parts = broadcast_if_small(edges), 1 + (edges.count() + seeds.count()) // 100_000
    seeds = seeds.coalesce(parts)
    restart = seeds.select("walk", "host", ((1 - DAMPING) * F.col("seed")).alias("rank"))
    ranks = seeds.withColumnRenamed("seed", "rank")
    while True:
        after = ranks
        for _ in range(TOGETHER):
            moved = after.withColumnRenamed("host", "source").join(edges, ["walk", "source"])
            moved = moved.select("walk", F.col("target").alias("host"), (DAMPING * F.col("share") * F.col("rank")).alias("rank"))
            # few rows in many partitions would leave thousands of tiny shuffle files
            after = moved.union(restart).groupBy("walk", "host").agg(F.sum("rank").alias("rank")).coalesce(parts)
        after = stored(after, "ranks")
        change = after.join(ranks.withColumnRenamed("rank", "old"), ["walk", "host"], "full").agg(
            F.max(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))))
        ).first()[0]
        ranks = after
        if (change or 0) <= TOLERANCE:
            return ranks


def judge_urls(pages: DataFrame, rules: list[Rule], threshold: float = 0.5, shared_suffixes: tuple[str, ...] = SHARED_SUFFIXES) -> DataFrame:
    """Verdict for every page: page_id, host, path, rule, verdict, and the host's trust and distrust.

    A page without a fitting rule gets its host's verdict. Trust starts at each
    host with its share of allowed pages and flows along links. Distrust starts
    with the share of blocked pages and flows against links, to hosts that link
    there. A host and the domain above it count as linking to each other, unless that
    is one of the ``shared_suffixes``. Pages
    that no rule fits add a tenth of an allowed page's trust, so that a few
    blocked pages alone don't block a large host. A host is blocked if distrust
    makes up more than ``threshold`` of both. Null urls and urls without
    ``://`` have an empty host, which is allowed; null html has no links. Repeated rows are
    judged each and count each; equal trust and distrust allow; no pages give no rows.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    parsed = parsed.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    links = parsed.select("host", F.explode(F.regexp_extract_all("html", F.lit(r'''(?i)href\s*=\s*["']?([a-z]+://[^"'\s>]+)'''), F.lit(1))).alias("link"))
    links = links.select(F.col("host").alias("source"), url_host(F.col("link")).alias("target")).filter("source <> target AND source <> '' AND target <> ''")
    counts = parsed.filter("host <> ''").groupBy("host").agg(
        F.count("*").alias("n"), F.count_if(F.col("fit.verdict") == "allow").alias("allowed"), F.count_if(F.col("fit.verdict") == "block").alias("blocked")
    )
    counts = stored(counts, "hosts")
    links = stored(links.groupBy("source", "target").agg(F.count("*").alias("n")), "host-links")
    known = counts.select("host").union(links.select("target")).distinct()
    links = links.union(site_links(known, shared_suffixes).withColumn("n", F.lit(1)))
    flows = links.select(F.lit("trust").alias("walk"), "source", "target", "n").union(links.select(F.lit("distrust"), "target", "source", "n"))
    flows = stored(flows.groupBy("walk", "source", "target").agg(F.sum("n").alias("n")), "flows")
    total = flows.groupBy("walk", "source").agg(F.sum("n").alias("total"))
    edges = stored(flows.join(total, ["walk", "source"]).select("walk", "source", "target", (F.col("n") / F.col("total")).alias("share")), "edges")

    trusted = counts.select(F.lit("trust").alias("walk"), "host", F.expr(f"(allowed + {UNJUDGED}D * (n - allowed - blocked)) / n").alias("seed"))
    seeds = trusted.union(counts.select(F.lit("distrust"), "host", F.expr("blocked / n"))).filter("seed > 0")
    ranks = personalised_pagerank(edges, stored(seeds, "seeds"))
    one = lambda walk: F.coalesce(F.sum(F.when(F.col("walk") == walk, F.col("rank"))), F.lit(0.0)).alias(walk)
    hosts = stored(ranks.groupBy("host").agg(one("trust"), one("distrust")), "trust")
    method = F.when(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return parsed.drop("html").join(broadcast_if_small(hosts), "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce(F.col("fit.verdict"), method).alias("verdict"), "trust", "distrust"
    )
