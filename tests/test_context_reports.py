"""Sessions, alert context, usual speeds and package dependencies: against DuckDB, and at their borders."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from comparing import assert_close_rows, duck
from linework.operators.ordering import gap_sessions, trailing_stats
from linework.plans import packages, sensors, tables, topics


def _same(df, statement, folder, *names):
    expected = duck(folder, *names).sql(statement).fetchall()
    assert expected
    assert_close_rows(df, expected)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf, odd):
    return {"sf0.01": sf, "odd": odd}[request.param]


def test_sensor_sessions(spark, folder):
    _same(tables.sensor_sessions(spark, folder), sensors.SENSOR_SESSIONS_SQL, folder, "sensor_lines")


def test_freeway_speed_vs_usual(spark, folder):
    _same(tables.freeway_speed_vs_usual(spark, folder), sensors.FREEWAY_SPEED_VS_USUAL_SQL, folder, "sensor_lines")


def test_alert_speed_context(spark, folder):
    _same(tables.alert_speed_context(spark, folder), sensors.ALERT_SPEED_CONTEXT_SQL, folder, "sensor_lines", "topic_messages")


def test_package_dependencies(spark, folder):
    _same(tables.package_dependencies(spark, folder), packages.PACKAGE_DEPENDENCIES_SQL, folder, "code_lines")


def test_drop_keys_keeps_every_value(spark, odd):
    expected = duck(odd, "keyed_records").sql("SELECT value FROM keyed_records").fetchall()
    assert Counter(map(tuple, tables.drop_keys(spark, odd).collect())) == Counter(expected)


START = datetime(2026, 3, 1, 22, 0)


def _times(spark, minutes, key="a"):
    rows = [(key, START + timedelta(minutes=m), float(k)) for k, m in enumerate(minutes)]
    return spark.createDataFrame(rows, "key string, time timestamp_ntz, value double")


def test_sessions_split_only_beyond_the_gap(spark):
    # exactly 30 minutes apart, over midnight, then a second more; another key in between
    minutes = [0, 30, 60, 90, 119, 149, 179 + 1 / 60, 5000, 5000]
    rows = _times(spark, minutes).union(_times(spark, [45, 170], "b")).repartition(5)
    found = gap_sessions(rows, ["key"], "time", "value", 30).orderBy("key", "session_start").collect()
    at = lambda m: START + timedelta(minutes=m)
    assert [tuple(r) for r in found] == [
        ("a", at(0), at(149), 6, 15.0), ("a", at(179 + 1 / 60), at(179 + 1 / 60), 1, 6.0), ("a", at(5000), at(5000), 2, 15.0),
        ("b", at(45), at(45), 1, 0.0), ("b", at(170), at(170), 1, 1.0),
    ]


def test_a_session_may_last_for_days(spark):
    found = gap_sessions(_times(spark, range(0, 6000, 30)), ["key"], "time", "value", 30).collect()
    assert [(r.session_start, r.session_end, r.rows) for r in found] == [(START, START + timedelta(minutes=5970), 200)]


def test_span_borders(spark):
    # the span's start is left out, its end belongs to it
    rows = _times(spark, [0, 1, 60, 61, 300])
    points = spark.createDataFrame(
        [(k, key, START + timedelta(minutes=m)) for k, (key, m) in enumerate([("a", 60), ("a", 61), ("a", 59), ("b", 60), ("a", 200), ("a", 200)])],
        "id int, key string, at timestamp_ntz",
    )
    found = trailing_stats(points, "at", rows, "time", "key", "value", 60).orderBy("id").collect()
    assert [(r.id, r.rows, r["mean"]) for r in found] == [(0, 2, 1.5), (1, 2, 2.5), (2, 2, 0.5), (3, 0, None), (4, 0, None), (5, 0, None)]


def test_unreadable_alerts_are_set_aside(spark, tmp_path):
    # made-up alerts: no freeway, a freeway in quotes, a cut text, and one that comes twice
    payloads = ['{"freeway": 5}', '{"level": "LOW"}', '{"freeway": "5", "level": "LOW"}', '{"freeway": 5, "lev', '{"freeway": 99999999999}']
    rows = [(str(k), "alerts", START, 1, None, p) for k, p in enumerate(payloads)]
    rows += [("0", "alerts", START + timedelta(hours=1), 2, None, '{"freeway": 6}'), ("9", "other", START, 1, None, '{"freeway": 5}')]
    messages = spark.createDataFrame(rows, "message_id string, topic string, publish_time timestamp_ntz, delivery_attempt int, ordering_key string, payload string")
    readings = spark.createDataFrame([(5, START, 50.0)], "freeway_id int, event_time timestamp_ntz, speed double")
    found = topics.run_alert_speed_context(messages, readings, str(tmp_path / "aside")).collect()
    assert [tuple(r) for r in found] == [("0", START, 5, None, 1, 50.0)]
    assert {r.message_id for r in spark.read.parquet(str(tmp_path / "aside")).collect()} == {"1", "2", "3", "4"}


def test_imports_belong_to_the_longest_package(spark):
    files = {
        "one": ["package a.b;", "import a.b.c.D;", "import static a.b.c.D.E;", "import a.bc.X;", "import a.b.Own;"],
        "two": ["package ;", "package a.b.c;", "package z;", "import a.b.*;", "import a.b;"],
        "three": ["import a.b.X;"],
        "four": ["package .a;", "import a.b.X;", "import .a.b;"],
        "five": ["package a.b;", "import .a.b;", "import a.b.c;"],
    }
    rows = [(path, n, line) for path, own in files.items() for n, line in enumerate(own, 1)]
    found = packages.package_dependencies(spark.createDataFrame(rows + rows[:3], "path string, line_no long, line string"))
    assert {tuple(r) for r in found.collect()} == {("a.b", "a.b.c", 2), ("a.b.c", "a.b", 1), (".a", "a.b", 1), ("a.b", ".a", 1)}


def test_readings_are_not_joined_with_one_another(spark, sf):
    plan = tables.freeway_speed_vs_usual(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    plan = tables.package_dependencies(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
