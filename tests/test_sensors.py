import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck
from linework.functions.events import SENSOR_HEADER, sensor_readings, sensor_rejects
from linework.plans import sensors

# Made-up sensor lines and whether each is a valid reading.
LINES = [
    ("2026-03-04 07:12:09,33.407244,-110.262133,361,N,6,59.8", True),
    ("2026-3-4 7:5:9,33.4,-110.2,361,S,6,0", True),
    ("2026-03-04 07:12:09,33.4,-110.2,361,N,6,59.8\r", True),
    ("2026/03/04 07:12:09,33.4,-110.2,361,N,6,59.8", False),
    ("2026-03-04 07:12:09,33.4,-110.2,361,N,6,", False),
    ("2026-03-04 07:12:09,33.4,-110.2,361,N,6,NaN", False),
    ("2026-03-04 07:12:09,33.4,-110.2,361,N,6,-1", False),
    ("2026-03-04 07:12:09,33.4,-110.2,361,N,6,59.8,ERR5", False),
    ("2026-03-04 07:12:09,33.4,-1", False),
    ("", False),
    ("2026-02-30 07:12:09,33.4,-110.2,361,N,6,59.8", False),
    ("2026-03-04 07:12:09,33.4,-110.2,361,n,6,59.8", False),
    (SENSOR_HEADER, False),
]


def test_validity_rules(spark):
    df = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(LINES)], "i int, line string")
    valid = {r.i for r in sensor_readings(df).collect()}
    assert valid == {i for i, (_, ok) in enumerate(LINES) if ok}
    rejected = sensor_rejects(df).collect()
    assert {r.i for r in rejected} == {i for i, (_, ok) in enumerate(LINES) if not ok}
    assert all(r.reason for r in rejected)
    first = sensor_readings(df).where("i = 1").collect()[0]
    assert first.event_time == dt.datetime(2026, 3, 4, 7, 5, 9) and first.speed == 0.0


@pytest.mark.parametrize("name", [
    "SENSOR_LOG_PARSE_VALIDATE_SQL", "SENSOR_LINE_DEDUP_SQL", "SENSOR_READINGS_PER_SENSOR_DAY_SQL",
    "SENSOR_REPLAY_SCHEDULE_SQL", "SENSOR_REPLAY_DUE_BATCHES_SQL", "SENSOR_OUT_OF_ORDER_LINES_SQL",
])
def test_sensor_jobs_match_sql(spark, sf, name):
    lines = spark.read.parquet(f"{sf}/sensor_lines.parquet")
    job = {
        "SENSOR_LOG_PARSE_VALIDATE_SQL": lambda: sensors.valid_readings(lines),
        "SENSOR_LINE_DEDUP_SQL": lambda: sensors.line_dedup(sensors.valid_readings(lines)),
        "SENSOR_READINGS_PER_SENSOR_DAY_SQL": lambda: sensors.readings_per_sensor_day(sensors.valid_readings(lines)),
        "SENSOR_REPLAY_SCHEDULE_SQL": lambda: sensors.replay_schedule(lines),
        "SENSOR_REPLAY_DUE_BATCHES_SQL": lambda: sensors.replay_due_batches(sensors.replay_schedule(lines)),
        "SENSOR_OUT_OF_ORDER_LINES_SQL": lambda: sensors.out_of_order_lines(lines, chunk_span=37),
    }[name]()
    assert_same_rows(job, duck(sf, "sensor_lines").sql(getattr(sensors, name)).fetchall())


def test_replay_offsets_cross_days(spark):
    # Made-up log: events at 0, 5 and 60 minutes and 24 hours after the first.
    rows = [("f", 0, SENSOR_HEADER), ("f", 1, "2026-03-01 00:00:00,1,1,1,N,1,1"),
            ("f", 2, "2026-03-01 00:05:00,1,1,1,N,1,1"), ("f", 3, "2026-03-01 01:00:00,x"),
            ("f", 4, "2026-03-02 00:00:00,1,1,1,N,1,1"), ("f", 5, "2026/03/02 00:00:00,1")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: r.offset_seconds for r in sensors.replay_schedule(df, 60).collect()}
    assert got == {1: 0.0, 2: 5.0, 3: 60.0, 4: 1440.0}
    due = sensors.replay_due_batches(sensors.replay_schedule(df, 60)).collect()
    assert sum(r.events for r in due) == 4


def test_quality_report_laws(spark, sf):
    lines = spark.read.parquet(f"{sf}/sensor_lines.parquet")
    report = sensors.file_quality_report(lines, chunk_span=100).collect()
    assert len(report) == lines.select("file_name").distinct().count()
    assert sum(r.lines for r in report) == lines.where("line_no >= 1").count()
    assert sum(r.valid for r in report) == sensors.valid_readings(lines).count()
    assert sum(r.late for r in report) == sensors.out_of_order_lines(lines).count()
    assert all(r.header_ok for r in report)


def test_quality_report_repeats_and_header(spark):
    # Made-up file: a BOM header, a re-sent line and a bad header in a second file.
    good = "2026-03-01 00:00:00,1,1,1,N,1,1"
    rows = [("a", 0, "﻿" + SENSOR_HEADER + "\r"), ("a", 1, good), ("a", 2, good), ("a", 3, "x"),
            ("b", 0, "TIME,LAT"), ("b", 1, good)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.file_name: r for r in sensors.file_quality_report(df).collect()}
    assert (got["a"].lines, got["a"].valid, got["a"].invalid, got["a"].repeated, got["a"].header_ok) == (3, 2, 1, 1, True)
    assert got["b"].header_ok is False and got["b"].repeated == 0


def test_estimates_within_tolerance(spark, sf):
    lines = spark.read.parquet(f"{sf}/sensor_lines.parquet")
    readings = sensors.valid_readings(lines)
    exact = {r.freeway_id: r.n for r in readings.groupBy("freeway_id").agg(
        F.count_distinct("latitude", "longitude", "direction", "lane").alias("n")).collect()}
    for r in sensors.approx_distinct_sensors_per_freeway(readings).collect():
        assert abs(r.sensors_estimate - exact[r.freeway_id]) <= 0.05 * exact[r.freeway_id]
    for r in sensors.approx_speed_quantiles_per_freeway(readings).collect():
        assert r.p50 <= r.p90 <= r.p99


def test_parse_plan_is_jvm_only_and_pushed_down(spark, sf):
    lines = spark.read.parquet(f"{sf}/sensor_lines.parquet")
    plan = sensors.valid_readings(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "GreaterThanOrEqual(line_no,1)" in plan


def test_quality_report_brute_force(spark, odd):
    from collections import defaultdict

    from linework.functions.events import SENSOR_HEADER

    lines = spark.read.parquet(f"{odd}/sensor_lines.parquet")
    valid = {(r.file_name, r.line_no) for r in sensors.valid_readings(lines).select("file_name", "line_no").collect()}
    timed = {(r.file_name, r.line_no): r.event_time for r in sensors.timed_lines(lines).collect()}
    rows = lines.collect()
    by_file = defaultdict(list)
    for r in rows:
        by_file[r.file_name].append(r)
    expected = []
    for f, rs in by_file.items():
        at = {r.line_no: r.line for r in rs}
        data = [r for r in rs if r.line_no >= 1]
        late = 0
        for r in data:
            t = timed.get((f, r.line_no))
            earlier = [timed[(f, x.line_no)] for x in data if x.line_no < r.line_no and (f, x.line_no) in timed]
            if t is not None and earlier and max(earlier) > t:
                late += 1
        repeated = sum(1 for r in rs if r.line_no >= 2 and at.get(r.line_no - 1) == r.line)
        heads = [r.line for r in rs if r.line_no == 0]
        header_ok = bool(heads) and all(h.removeprefix("﻿").removesuffix("\r") == SENSOR_HEADER for h in heads)
        n_valid = sum(1 for r in data if (f, r.line_no) in valid)
        expected.append((f, len(data), n_valid, len(data) - n_valid, late, repeated, header_ok))
    assert_same_rows(sensors.file_quality_report(lines, chunk_span=64), expected)
