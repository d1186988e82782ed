from collections import Counter, defaultdict

from pyspark.sql import functions as F

from comparing import assert_same_rows, duck
from linework.operators.ordering import prior_max
from linework.plans import keyed


def _brute(records):
    by_key = defaultdict(list)
    for r in records:
        by_key[r.key].append(r)
    return by_key


def test_group_and_count_per_key(spark, odd):
    df = spark.read.parquet(f"{odd}/keyed_records.parquet")
    rows = df.collect()
    by_key = _brute(rows)
    got = {r.key: Counter(r["values"]) for r in keyed.group_by_key(df).collect()}
    assert got == {k: Counter(x.value for x in v) for k, v in by_key.items()}
    assert_same_rows(keyed.count_per_key(df), duck(odd, "keyed_records").sql(keyed.COUNT_PER_KEY_SQL).fetchall())


def test_concat_per_key_code_points(spark):
    # Made-up values: a flag emoji, a decomposed accent, padded text, NULL and empty.
    rows = [(1, "k", "🇳🇴"), (2, "k", "é"), (3, "k", " rye "), (4, "k", None), (5, "j", ""), (6, "j", None)]
    df = spark.createDataFrame(rows, "record_id bigint, key string, value string")
    got = {r.key: sorted(r.chars) for r in keyed.concat_per_key(df).collect()}
    assert got == {"k": sorted(["🇳", "🇴", "e", "́", " ", "r", "y", "e", " "]), "j": []}


def test_append_per_key_keeps_null_records(spark, odd):
    df = spark.read.parquet(f"{odd}/keyed_records.parquet")
    got = keyed.append_per_key(df).collect()
    assert sum(len(r.records) for r in got) == df.count()
    nulls = sum(1 for r in got for x in r.records if x is None)
    assert nulls == df.where(F.col("rec").isNull()).count()


def test_group_into_batches_sizes_under_salting(spark, sf):
    df = spark.read.parquet(f"{sf}/keyed_records.parquet").repartition(5)
    n = 4
    got = keyed.group_into_batches(df, n, rows_per_group=50).collect()
    per_key = defaultdict(list)
    for r in got:
        per_key[r.key].append((r.batch_id, len(r.record_ids)))
    counts = {r.key: r.records for r in keyed.count_per_key(df).collect()}
    for k, batches in per_key.items():
        m = counts[k]
        assert sorted(b for b, _ in batches) == list(range(-(-m // n)))
        assert sum(s for _, s in batches) == m
        assert sum(1 for _, s in batches if s != n) <= 1
    ids = [i for r in got for i in r.record_ids]
    assert len(ids) == len(set(ids)) == df.count()


def test_prior_max_same_for_any_chunking(spark):
    # Made-up sequences with copies (equal positions) and a late row.
    rows = [("a", 1, 5), ("a", 2, 3), ("a", 2, 3), ("a", 3, 9), ("a", 4, 1), ("b", 1, 2), ("b", 7, 1)]
    df = spark.createDataFrame(rows, "s string, pos bigint, v bigint")
    expected = []
    for s, pos, v in rows:
        before = [w for s2, p2, w in rows if s2 == s and p2 < pos]
        expected.append((s, pos, v, max(before) if before else None))
    for span in (1, 2, 3, 1000):
        assert_same_rows(prior_max(df, ["s"], "pos", "v", chunk_span=span), expected)
