"""Jobs over the tables of a folder: each reads whole tables and returns one row per document, page or query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import divergence
from linework.llm.contamination import contamination
from linework.llm.fill_in_middle import fill_in_middle, restore_texts
from linework.llm.licenses import scan_licenses
from linework.llm.line_cleaning import clean_lines
from linework.llm.mixing import mix_sources
from linework.llm.near_duplicates import near_duplicates
from linework.llm.nearest import nearest_vectors
from linework.llm.packing import pack_tokens, read_ranks
from linework.llm.personal_data import KINDS, personal_data
from linework.llm.quality import score_quality
from linework.llm.repeated_passages import repeated_passages
from linework.llm.url_filter import judge_urls

#: Verdict, host and path prefix.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from each document."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item, exactly or with one changed."""
    found = contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        "near", F.array_join("near_items", ",").alias("near_items"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked, by rule or by its host's standing."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), size=2, percent=80).drop("root")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents hold."""
    return repeated_passages(_table(spark, tables_dir, "documents")).drop("removed")


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids. TOKENIZER_DIR names the folder of the vocabulary."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack_tokens(_table(spark, tables_dir, "documents"), ranks)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    place = f"array_position(array({', '.join(map(repr, (*KINDS, 'secret')))}), s.kind)"
    ordered = f"array_sort(transform({{}}, s -> struct(s.start, {place} AS place, s.end, s.kind)))"
    joined = f"array_join(transform({ordered}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    found = personal_data(_table(spark, tables_dir, "documents"))
    counts = [F.expr(f"CAST(size(filter(exact, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(F.expr(joined.format("exact")), 256).alias("base_sha256"),
        F.expr(joined.format("concat(exact, added)")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    found = scan_licenses(_table(spark, tables_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    scored = score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "quality_score", "accepted")


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What line rules leave of each document, and whether it is kept."""
    return clean_lines(_table(spark, tables_dir, "documents")).drop("text")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and which terms set them apart."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes of every document's fill-in-the-middle form and of the text restored from it."""
    changed = restore_texts(fill_in_middle(_table(spark, tables_dir, "documents")))
    hashes = [F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return changed.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *hashes)
