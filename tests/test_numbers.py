import os

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck
from linework.functions.numbers import integer_reject_reason, parse_integer
from linework.plans import numbers

# Lines and the integer they spell, or None when rejected (Python int rules).
CASES = [
    ("7", 7), (" 7 ", 7), ("+12", 12), ("1_000", 1000), ("٣٢", 32), ("-0", 0), ("\t40\t", 40),
    ("", None), ("value", None), ("1.0", None), ("0x1F", None), ("1e3", None), ("NaN", None),
    ("9223372036854775808", None), ("9223372036854775807", 9223372036854775807), ("1__0", None),
    ("_1", None), ("12abc", None), ("  ", None), ("-3", -3),
]


def test_parse_matches_python_int(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "line string")
    got = [r.v for r in df.select(parse_integer(F.col("line")).alias("v")).collect()]
    assert got == [v for _, v in CASES]
    for s, _ in CASES:
        try:
            x = int(s)
            ok = -(1 << 63) <= x < (1 << 63)
        except ValueError:
            ok = False
        assert ok == (dict(CASES)[s] is not None), s


def test_reasons_only_for_rejected(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "line string")
    rows = df.select(integer_reject_reason(F.col("line")).alias("r")).collect()
    for (s, v), r in zip(CASES, rows):
        assert (r.r is None) == (v is not None), s


def test_routing_example(spark):
    lines = spark.createDataFrame([("p", i + 1, str(i)) for i in range(23)], "path string, line_no bigint, line string")
    summary = numbers.number_route_summary(numbers.route_numbers(numbers.accepted_numbers(lines)))
    assert_same_rows(summary, [("even", 12, 132), ("odd", 11, 121), ("main", 3, 30), ("all", 23, 253)])


def test_weighted_even_sum_example(spark):
    df = spark.createDataFrame([(0,), (2,), (4,), (-2,), (3,)], "value bigint")
    assert numbers.weighted_even_sum(df).collect()[0].total == pytest.approx(74.0)
    empty = spark.createDataFrame([], "value bigint")
    assert numbers.weighted_even_sum(empty).collect()[0].total == 0.0


def test_weighted_sum_equals_explicit_repeat(spark):
    from linework.operators.transforms import repeat_rows

    df = spark.createDataFrame([(x,) for x in [0, 2, 4, 6, 8, -4, 10]], "value bigint")
    kept = df.where(F.pmod("value", F.lit(2)) == 0)
    explicit = repeat_rows(kept, "value", F.col("value") * F.lit(3.7), out="copy").agg(F.sum("copy")).collect()[0][0]
    assert numbers.weighted_even_sum(df).collect()[0].total == pytest.approx(explicit)


@pytest.mark.parametrize("name", ["ROUTE_NUMBERS_SQL", "NUMBER_ROUTE_SUMMARY_SQL", "PARSE_INTEGER_LINES_SQL"])
def test_number_jobs_match_sql(spark, sf, name):
    lines = spark.read.parquet(f"{sf}/number_lines.parquet")
    job = {
        "ROUTE_NUMBERS_SQL": lambda: numbers.route_numbers(numbers.accepted_numbers(lines)),
        "NUMBER_ROUTE_SUMMARY_SQL": lambda: numbers.number_route_summary(
            numbers.route_numbers(numbers.accepted_numbers(lines))),
        "PARSE_INTEGER_LINES_SQL": lambda: numbers.accepted_numbers(lines),
    }[name]()
    assert_same_rows(job, duck(sf, "number_lines").sql(getattr(numbers, name)).fetchall())


def test_route_laws(spark, odd):
    lines = spark.read.parquet(f"{odd}/number_lines.parquet")
    routed = numbers.route_numbers(numbers.accepted_numbers(lines))
    counts = {r.tag: r["count"] for r in routed.groupBy("tag").count().collect()}
    assert counts["all"] == counts["even"] + counts["odd"]
    assert routed.where((F.col("tag") == "main") & (F.pmod("value", F.lit(2)) != 0)).count() == 0


def test_routed_outputs_written_per_tag(spark, sf, tmp_path):
    lines = spark.read.parquet(f"{sf}/number_lines.parquet")
    back = numbers.run_route_numbers(lines, str(tmp_path / "out"), str(tmp_path / "rejected"))
    assert_same_rows(back, numbers.route_numbers(numbers.accepted_numbers(lines)).collect())
    assert sorted(d for d in os.listdir(tmp_path / "out") if d.startswith("tag=")) == [
        "tag=all", "tag=even", "tag=main", "tag=odd"]
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.count() + numbers.accepted_numbers(lines).count() == lines.count()


def test_batched_files_exact_sizes(spark, tmp_path):
    rows = [("p", i, f"{i} line") for i in range(5)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    manifest = numbers.run_write_batched_line_files(lines, str(tmp_path / "b"), size=2).collect()
    assert sorted(r.line_count for r in manifest) == [1, 2, 2]
    names = [r.batch_file for r in manifest]
    assert len(set(names)) == 3 and all(n.startswith("batch-") and n.endswith(".txt") for n in names)
    written = []
    for n in names:
        written += open(tmp_path / "b" / n, encoding="utf-8").read().splitlines()
    assert sorted(written) == sorted(r[2] for r in rows)


def test_batched_files_keep_folders_small(spark, tmp_path):
    lines = spark.range(4_100).selectExpr("'p' AS path", "id AS line_no", "string(id) AS line")
    manifest = numbers.run_write_batched_line_files(lines, str(tmp_path / "b"), size=1).collect()
    names = {r.batch_file for r in manifest}
    found = {str(f.relative_to(tmp_path / "b")) for f in (tmp_path / "b").rglob("batch-*.txt")}
    assert len(names) == 4_100 and names == found
    assert max(sum(f.is_file() for f in d.iterdir()) for d in [tmp_path / "b", *(tmp_path / "b").glob("batch-*")]) <= 2_000
    assert sorted(int((tmp_path / "b" / n).read_text()) for n in names) == list(range(4_100))


def test_batched_files_many_salt_groups(spark, odd, tmp_path):
    from linework.sinks.text import write_batched_line_files

    lines = spark.read.parquet(f"{odd}/number_lines.parquet").repartition(7)
    m = lines.count()
    manifest = write_batched_line_files(lines.select("path", "line_no", "line"), str(tmp_path / "b"), 3,
                                        order=["path", "line_no"], rows_per_group=100).collect()
    sizes = sorted(r.line_count for r in manifest)
    assert sum(sizes) == m and len(sizes) == -(-m // 3)
    assert sum(1 for s in sizes if s != 3) <= 1


def test_text_shards_round_trip(spark, tmp_path):
    from linework.sinks.text import read_text_folder, write_text_shards

    # Made-up lines including empty and white-space-only ones.
    lines = ["a", "", "  ", "\t", "emoji 🌕", "x\ty", "trailing "]
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(3)
    names = write_text_shards(df, str(tmp_path / "s"), prefix="out", suffix=".txt")
    assert all(n.startswith("out-") and n.endswith(".txt") and "-of-" in n for n in names)
    assert sorted(r.line for r in read_text_folder(spark, str(tmp_path / "s")).collect()) == sorted(lines)
    write_text_shards(df.limit(2), str(tmp_path / "s"))
    assert read_text_folder(spark, str(tmp_path / "s")).count() == 2
