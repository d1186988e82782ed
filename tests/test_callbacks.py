from collections import Counter

from pyspark.sql import functions as F

from comparing import assert_same_rows
from linework.plans import callbacks
from linework.plans.numbers import accepted_numbers, route_numbers


def test_generator_yields_tagged_and_untagged_values(spark):
    lines = [('int x = 42; // the answer',), ('call("a 7", 8)',), ("nothing",), (None,)]
    out = callbacks.source_literals(spark.createDataFrame(lines, "line string"))
    assert_same_rows(out, [("number", "42"), ("main", "the answer"), ("quoted", '"a 7"'), ("number", "8")])


def test_composite_routes_like_the_number_job(spark, sf):
    lines = spark.read.parquet(f"{sf}/number_lines.parquet")
    routed = route_numbers(accepted_numbers(lines)).where(F.col("tag") != "all")
    assert Counter(tuple(r) for r in routed.collect()) == Counter(tuple(r) for r in callbacks.parse_and_route(lines).collect())


def test_user_aggregate_equals_builtin(spark, sf):
    records = spark.read.parquet(f"{sf}/keyed_records.parquet").repartition(6)
    got = {r.key: (r.stats.n, r.stats.max) for r in callbacks.record_id_stats(records).collect()}
    builtin = records.groupBy("key").agg(F.count("rec.id").alias("n"), F.max("rec.id").alias("m")).collect()
    assert got == {r.key: (r.n, r.m) for r in builtin}


def test_scalar_callable_and_resource(spark, sf):
    lines = spark.createDataFrame([("p", 1, "\tx"), ("p", 2, "  y"), ("p", 3, "z")], "path string, line_no bigint, line string")
    assert_same_rows(callbacks.indentation(lines, tab_width=4), [("p", 1, 4), ("p", 2, 2)])
    phases = spark.read.parquet(f"{sf}/moon_phases.parquet")
    out = callbacks.canonical_phases(phases)
    assert out.count() == phases.count()
    assert out.where(F.col("phase_canonical").isNull()).count() == 0


def test_literal_table_join(spark, sf):
    phases = spark.read.parquet(f"{sf}/moon_phases.parquet")
    got = callbacks.phase_counts_in_order(spark, phases).collect()
    assert sum(r.rows for r in got) == phases.count()
    assert {r.phase: r.quarter for r in got if r.quarter is not None} == dict(callbacks.PHASE_ORDER)
