import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from comparing import assert_same_rows
from linework.functions.numbers import is_multiple_of, parity_tag
from linework.functions.text import format_record, keyword_hits, strip_unicode
from linework.operators import aggregates as A
from linework.operators import transforms as T
from linework.sinks.text import multi_sink, write_tagged_text
from linework.sources.values import range_source, values_source


def test_map_filter_keys(spark):
    df = values_source(spark, [0, 1, 2, 3, 4], "value bigint")
    mapped = T.map_rows(df, scaled=F.col("value") * F.lit(3.7))
    assert [round(r.scaled, 6) for r in mapped.orderBy("value").collect()] == [0.0, 3.7, 7.4, 11.1, 14.8]
    kept = T.filter_rows(df, F.col("value") < 3)
    keyed = T.with_keys(kept, F.pmod("value", F.lit(2)))
    assert sorted(tuple(r) for r in keyed.collect()) == [(0, 0), (1, 1), (2, 0)]
    assert T.drop_keys(keyed).columns == ["value"]


def test_repeat_and_expand_guard_non_positive(spark):
    df = values_source(spark, [0, 2, 4, -1], "value bigint")
    assert sorted(r.copy for r in T.repeat_rows(df, "value", out="copy").collect()) == [2, 2, 4, 4, 4, 4]
    expanded = T.expand_range(values_source(spark, [(5,), (3,), (0,), (-2,), (None,)], "n bigint"), "n")
    assert sorted(r.value for r in expanded.collect()) == [0, 0, 1, 1, 2, 2, 3, 4]


def test_even_sum_example(spark):
    df = values_source(spark, [0, 1, 2, 3, 4], "value bigint")
    evens = T.filter_rows(df, F.pmod("value", F.lit(2)) == 0)
    copies = T.repeat_rows(evens, "value", F.col("value") * F.lit(3.7), out="copy")
    assert A.global_sum(copies, "copy").collect()[0].total == pytest.approx(74.0)
    assert A.global_sum(copies.limit(0), "copy").collect()[0].total == 0.0


def test_grep_and_field_default(spark):
    # Made-up source lines.
    lines = values_source(spark, ["import org.kalum.core.x;", "import java.util;", "  import a;", "x"], "line string")
    assert T.grep_prefix(lines, "import").count() == 2
    assert T.grep_contains(lines, ["import", "kalum"]).count() == 1
    rows = values_source(spark, [("Full Moon", "2018-01-02"), ("Full Moon", None), ("Full Moon", "2017-12-03")],
                         "phase string, peak string")
    assert T.filter_field_default(rows, "peak", "2018", default="2018").count() == 2
    assert T.filter_field_default(rows, "peak", "2018").count() == 1


def test_route_select_union(spark):
    df = range_source(spark, 23)
    x = F.col("value")
    routed = T.route_tags(df, {"even": F.pmod(x, F.lit(2)) == 0, "odd": F.pmod(x, F.lit(2)) == 1,
                              T.MAIN_TAG: is_multiple_of(x, 10)})
    assert sorted(r.value for r in T.select_tag(routed, "main").collect()) == [0, 10, 20]
    assert T.union_tags(routed, ["even", "odd"]).count() == 23
    both = T.union_all(T.select_tag(routed, "even"), T.select_tag(routed, "odd").withColumn("x", F.lit(1)))
    assert both.count() == 23 and both.where(F.col("x").isNull()).count() == 12


def test_parity_sign_rule(spark):
    df = values_source(spark, [-3, -2, 0, 7], "v bigint")
    assert [r.p for r in df.select(parity_tag(F.col("v")).alias("p")).collect()] == ["odd", "even", "even", "odd"]


def test_sum_count_top_k(spark):
    pairs = values_source(spark, [("a", 1), ("b", 3), ("a", 2), ("c", 3)], "k string, v bigint")
    assert_same_rows(A.sum_per_key(pairs, "k", "v"), [("a", 3), ("b", 3), ("c", 3)])
    assert_same_rows(A.count_per_key(pairs, "k"), [("a", 2), ("b", 1), ("c", 1)])
    top = A.top_k(A.sum_per_key(pairs, "k", "v"), 2, "total", "k").collect()
    assert [r.k for r in top] == ["a", "b"]


def test_keyword_hits_once_per_line(spark):
    lines = values_source(spark, ["kalum kalum java", "java", "none"], "line string")
    hits = lines.select(F.explode(keyword_hits(F.col("line"), ["kalum", "java"])).alias("t"))
    assert_same_rows(hits.groupBy("t").count(), [("kalum", 1), ("java", 2)])


def test_unicode_strip_and_records(spark):
    df = values_source(spark, [("　 a\tb  ",)], "s string")
    assert df.select(strip_unicode(F.col("s"))).collect()[0][0] == "a\tb"
    rec = values_source(spark, [("org", 15)], "package string, uses bigint").select(format_record("package", "uses"))
    assert rec.collect()[0][0] == '{"package":"org","uses":15}'


def test_tagged_sink_and_multi_sink(spark, tmp_path):
    df = range_source(spark, 23)
    x = F.col("value")
    routed = T.route_tags(df, {"even": F.pmod(x, F.lit(2)) == 0, "odd": F.pmod(x, F.lit(2)) == 1})
    seen = []
    multi_sink(routed, [lambda d: write_tagged_text(d, str(tmp_path / "tags"), "value"),
                        lambda d: seen.append(d.count())], level=StorageLevel.MEMORY_AND_DISK)
    back = spark.read.text(str(tmp_path / "tags"))
    assert seen == [23] and back.count() == 23
    assert sorted(r.tag for r in back.select("tag").distinct().collect()) == ["even", "odd"]


def test_plans_have_no_python_for_column_operators(spark, sf):
    lines = spark.read.parquet(f"{sf}/number_lines.parquet")
    from linework.plans import numbers

    for df in [numbers.route_numbers(numbers.accepted_numbers(lines)),
               numbers.weighted_even_sum(numbers.accepted_numbers(lines))]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
