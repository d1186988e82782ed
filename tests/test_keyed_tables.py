"""Tables that streams keep up to date, message stores, and outputs found in the data. All logs and messages are made up."""

import gzip
import itertools
from collections import Counter
from datetime import datetime, timedelta

import pytest

from comparing import assert_same_rows, duck
from linework.functions.events import SENSOR_HEADER
from linework.plans import sensors as plans
from linework.plans import topics
from linework.sources.stores import MESSAGE_SCHEMA, MessageStore
from linework.streaming import sensors
from linework.streaming.runner import KeyedTable
from linework.streaming.topics import subscriber_pull


def _log(folder, name, *readings):
    folder.mkdir(parents=True, exist_ok=True)
    lines = [SENSOR_HEADER, *(f"2026-03-01 {time},33.1,-110.1,{freeway},N,1,{speed}" for time, freeway, speed in readings)]
    (folder / f"{name}.csv.gz").write_bytes(gzip.compress(("\n".join(lines) + "\n").encode()))


LOGS = {
    "a": [("08:00:00", 5, 60.0), ("09:00:00", 5, 50.0), ("09:00:00", 5, 55.5)],
    "b": [("08:30:00", 5, 99.0), ("07:00:00", 6, 10.0), ("08:30:00", 5, 99.0)],
    "c": [("06:00:00", 6, 80.0), ("09:00:00", 5, 52.0), ("cut", 5, 1.0)],
}


@pytest.mark.parametrize("order", list(itertools.permutations("abc"))[::2])
def test_conditions_in_any_order_and_after_restarts(spark, tmp_path, order):
    folders = [str(tmp_path / x) for x in ("table", "checkpoint")]
    for name in order:
        _log(tmp_path / "logs", name, *LOGS[name])
        sensors.track_conditions(spark, str(tmp_path / "logs"), *folders)
    sensors.track_conditions(spark, str(tmp_path / "logs"), *folders)
    found = sensors.current_conditions(spark, folders[0]).collect()
    assert sorted((r.freeway_id, str(r.event_time), r.speed) for r in found) == [(5, "2026-03-01 09:00:00", 55.5), (6, "2026-03-01 07:00:00", 10.0)]


def test_snapshots_replace_changes(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["k"], compact_every=3)
    batch = lambda *rows: spark.createDataFrame(list(rows), "k int, v string")
    for n in range(10):
        table.write(batch((n % 4, f"v{n}"), (9, f"w{n}")), n)
        if n == 5:  # a batch that is replayed after a failure
            table.write(batch((n % 4, f"v{n}"), (9, f"w{n}")), n)
    assert {tuple(r) for r in table.read(spark).collect()} == {(0, "v8"), (1, "v9"), (2, "v6"), (3, "v7"), (9, "w9")}
    kept = sorted(p.name for p in (tmp_path / "t" / "changes").iterdir())
    assert kept == ["batch=6", "batch=7", "batch=8", "batch=9"]
    # another run reads the same table, goes on, and deletes nothing that it didn't write
    later = KeyedTable(str(tmp_path / "t"), ["k"], compact_every=1)
    later.write(batch((0, "new")), 10)
    later.write(batch((0, "newer")), 11)
    assert {tuple(r) for r in later.read(spark).collect()} == {(0, "newer"), (1, "v9"), (2, "v6"), (3, "v7"), (9, "w9")}
    assert (tmp_path / "t" / "changes" / "batch=6").exists()


def test_episodes_are_corrected_by_late_readings(spark, tmp_path):
    folders = [str(tmp_path / x) for x in ("table", "checkpoint")]
    run = lambda: sensors.watch_congestion(spark, str(tmp_path / "logs"), *folders)
    found = lambda: sorted(
        (str(r.episode_start)[11:16], str(r.episode_end)[11:16], r.readings, r.lowest_speed) for r in sensors.congestion_episodes(spark, folders[0]).collect()
    )
    _log(tmp_path / "logs", "a", ("08:00:00", 5, 30.0), ("08:14:59", 5, 90.0), ("08:15:00", 5, 44.9), ("08:45:00", 5, 20.0), ("09:00:00", 5, 45.0))
    run()
    assert found() == [("08:00", "08:30", 3, 30.0), ("08:45", "09:00", 1, 20.0)]
    _log(tmp_path / "logs", "b", ("08:31:00", 5, 10.0), ("08:01:00", 5, 70.0))  # joins two episodes and shortens the first
    run()
    assert found() == [("08:15", "09:00", 3, 10.0)]


START = datetime(2026, 3, 1, 9, 30, 0, 123456)
MESSAGES = [
    ("1", "greetings", START, 2, None, "later"), ("1", "greetings", START, 1, None, "hello "), ("2", "alerts", START + timedelta(microseconds=1), 1, "k", ""),
    ("3", "greetings", START, 1, "", 'emoji 🌕, a "quote"\nand a line'), ("3", "greetings", START, 1, "", 'emoji 🌕, a "quote"\nand a line'), (" 3", "x", START, 3, None, "  "),
]
RELAYED = [(m[0], m[1], m[2], m[4], m[5]) for m in (MESSAGES[1], MESSAGES[2], MESSAGES[3], MESSAGES[5])]


@pytest.mark.parametrize("source, target", [("parquet", "orc"), ("json", "csv"), ("csv", "packed text"), ("packed text", "json")])
def test_relay_between_formats(spark, tmp_path, source, target):
    stores = [MessageStore(kind.split()[-1], {"path": str(tmp_path / side)}, kind.startswith("packed")) for side, kind in (("in", source), ("out", target))]
    stores[0].write(spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA))
    assert_same_rows(topics.relay_backlog(spark, *stores), RELAYED)
    stores[0].write(spark.createDataFrame([("4", "new", START, 1, None, "x")], MESSAGE_SCHEMA))
    assert_same_rows(topics.relay_backlog(spark, *stores, resume=True), RELAYED + [("4", "new", START, None, "x")])


def test_a_subscriber_may_use_any_store(spark, tmp_path):
    source, target = (MessageStore("json", {"path": str(tmp_path / "in")}), MessageStore("text", {"path": str(tmp_path / "out")}, packed=True))
    source.write(spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA))
    for _ in range(2):
        subscriber_pull(spark, source, target, str(tmp_path / "checkpoint"))
    assert_same_rows(target.read(spark), MESSAGES)


def test_log_split_returns_every_line(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/sensor_lines.parquet")
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000", "spark.sql.shuffle.partitions": "400"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = plans.run_log_split(lines.repartition(6), str(tmp_path / "split"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    con = duck(odd, "sensor_lines")
    expected = con.sql(f"""
        SELECT v.freeway_id, l.line FROM (SELECT *, row_number() OVER () AS n FROM sensor_lines WHERE line_no >= 1) l
        LEFT JOIN (SELECT DISTINCT file_name, line_no, freeway_id FROM ({plans.SENSOR_LOG_PARSE_VALIDATE_SQL})) v USING (file_name, line_no)
    """).fetchall()
    assert_same_rows(found, expected)
    files = {folder.name.split("=")[1]: [p.name for p in folder.iterdir() if p.name[0] not in "._"] for folder in (tmp_path / "split").glob("freeway=*")}
    assert all(name.startswith("rejected-" if f == "rejected" else f"freeway-{f}-") for f, names in files.items() for name in names)
    # the freeway with a tenth of the lines is written by several tasks, most others by one
    assert len(files["417"]) > 1 and Counter(map(len, files.values()))[1] > len(files) / 2
