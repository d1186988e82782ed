import gzip

import pytest

from linework.functions.events import SENSOR_HEADER
from linework.streaming import sensors


def _log(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(("\n".join(lines) + "\n").encode("utf-8")))


# Made-up readings across two days, with a late line and a malformed one.
DAY1 = [SENSOR_HEADER, "2026-03-01 00:00:10,33.1,-110.1,5,N,1,60.0", "2026-03-01 00:07:00,33.1,-110.1,5,N,1,50.0",
        "2026-03-01 00:01:00,33.1,-110.1,5,N,1,40.0", "2026-03-01 00:02:00,33.1,-1"]
DAY2 = [SENSOR_HEADER, "2026-03-02 23:59:59,33.2,-110.2,5,S,2,70.0", "2026-3-2 0:0:1,33.2,-110.2,5,S,2,30.0"]


def test_ingest_resumes_and_quarantines(spark, tmp_path):
    src = tmp_path / "logs"
    _log(src / "d0" / "obs_1.csv.gz", DAY1)
    glob = str(src / "*" / "*.csv.gz")
    table, bad, cp = str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "cp")
    sensors.ingest_readings(spark, glob, table, bad, cp)
    _log(src / "d0" / "obs_2.csv.gz", DAY2)
    sensors.ingest_readings(spark, glob, table, bad, cp)
    sensors.ingest_readings(spark, glob, table, bad, cp)
    rows = spark.read.parquet(table)
    assert rows.count() == 5
    assert {str(r.event_date) for r in rows.select("event_date").distinct().collect()} == {"2026-03-01", "2026-03-02"}
    quarantine = spark.read.parquet(bad).collect()
    assert [(r.line_no, r.reason) for r in quarantine] == [(4, "expected 7 fields, found 3")]


def test_windows_update_with_late_readings(spark, tmp_path):
    src = tmp_path / "logs"
    _log(src / "a" / "obs_1.csv.gz", DAY1)
    glob = str(src / "*" / "*.csv.gz")
    changes, cp = str(tmp_path / "w"), str(tmp_path / "cp")
    sensors.freeway_speed_windows(spark, glob, changes, cp)
    # A later file brings another reading for the first window.
    _log(src / "a" / "obs_3.csv.gz", [SENSOR_HEADER, "2026-03-01 00:04:59,33.1,-110.1,5,N,1,20.0"])
    sensors.freeway_speed_windows(spark, glob, changes, cp)
    got = {(r.direction, str(r.window_start)): (r.readings, r.mean_speed)
           for r in sensors.window_results(spark, changes).collect()}
    assert got == {("N", "2026-03-01 00:00:00"): (3, 40.0), ("N", "2026-03-01 00:05:00"): (1, 50.0)}


def test_publish_sends_each_timed_line_once(spark, tmp_path):
    src = tmp_path / "logs"
    _log(src / "a" / "obs_1.csv.gz", DAY1)
    glob = str(src / "*" / "*.csv.gz")
    topic, aside, cp = str(tmp_path / "topic"), str(tmp_path / "aside"), str(tmp_path / "cp")
    sensors.publish_lines(spark, glob, topic, aside, cp)
    sensors.publish_lines(spark, glob, topic, aside, cp)
    sent = spark.read.parquet(topic)
    assert sent.count() == 4
    assert spark.read.parquet(aside).count() == 0


def test_windows_must_divide_a_day(spark, tmp_path):
    with pytest.raises(ValueError, match="7 minutes"):
        sensors.freeway_speed_windows(spark, str(tmp_path), str(tmp_path / "w"), str(tmp_path / "cp"), window_minutes=7)
