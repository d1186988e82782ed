"""Values at the edge of what the jobs accept. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from linework.functions.events import sensor_line_is_valid
from linework.operators.aggregates import global_sum, sum_per_key
from linework.plans.packages import run_grep
from linework.sinks.text import write_tagged_text
from linework.sources.csv import csv_fields
from linework.streaming.runner import run_until_caught_up


def test_grep_returns_lines_unchanged(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"import a;\r\nimport b;\nother\r\n")
    out = run_grep(spark, str(tmp_path / "a.txt"), str(tmp_path / "out"), prefix="import")
    assert_same_rows(out, [("import a;\r",), ("import b;",)])


def test_tag_with_most_rows_is_written_by_all_tasks(spark, tmp_path):
    rows = spark.range(0, 800, 1, 8).select(F.lit("all").alias("tag"), F.col("id").alias("value"))
    write_tagged_text(rows, str(tmp_path / "tags"), "value")
    assert len(list((tmp_path / "tags" / "tag=all").glob("part-*"))) == 8


def test_long_quoted_fields(spark):
    lines = ['"' + "x" * 1_000_000 + '",b', '"' + '""' * 100_000 + '",b']
    got = spark.createDataFrame([(line,) for line in lines], "line string").select(csv_fields(F.col("line")).alias("f"))
    assert sorted(len(r.f[0]) for r in got.collect()) == [100_000, 1_000_000]


def test_sensor_lines_are_valid_or_not_but_never_neither(spark):
    line = "2026-03-04 07:12:09,33.4,-110.2,361,N,6,59.8"
    rows = [line, line + "\r", line + "\u0085", line + " ", line + "\r\r", line[:-4] + "9" * 400]
    got = spark.createDataFrame([(r,) for r in rows], "line string").select(sensor_line_is_valid(F.col("line"))).collect()
    assert [r[0] for r in got] == [True, True, False, False, False, False]


def test_sums_do_not_depend_on_row_order(spark):
    big = 2**63 - 1
    rows = spark.createDataFrame([(1, big), (1, big), (1, -big)], "k int, v long").coalesce(1)
    assert global_sum(rows, "v").first()[0] == sum_per_key(rows, "k", "v").first()[1] == big


def test_stream_limit_is_the_callers(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    stream = lambda: spark.readStream.schema("id long").parquet(str(tmp_path / "in")).writeStream.format("parquet")
    run_until_caught_up(stream(), str(tmp_path / "c1"), str(tmp_path / "o1"))
    assert spark.read.parquet(str(tmp_path / "o1")).count() == 3
    with pytest.raises(TimeoutError):
        run_until_caught_up(stream(), str(tmp_path / "c2"), str(tmp_path / "o2"), timeout_seconds=0.001)
