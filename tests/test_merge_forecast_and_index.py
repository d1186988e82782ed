"""The merged log, speed forecasts, package ratings, the word index and exported databases."""

import os
import sqlite3
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck
from linework.operators.graphs import page_rank
from linework.plans import almanac, packages, sensors, tables
from linework.sinks.sqlite import write_sqlite_files


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf, odd):
    return {"sf0.01": sf, "odd": odd}[request.param]


@pytest.fixture
def several_files(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, "true")


def test_merged_log_is_in_order_of_time(spark, folder, tmp_path, several_files):
    log = str(tmp_path / "log")
    found = sensors.run_log_merge(tables.read_table(spark, folder, "sensor_lines"), log, str(tmp_path / "aside")).orderBy("position").collect()
    assert [r.position for r in found] == list(range(len(found)))
    times = [r.event_time for r in found]
    assert times == sorted(times)
    assert Counter((r.event_time, r.line) for r in found) == Counter(duck(folder, "sensor_lines").sql(sensors.MERGED_LINES_SQL).fetchall())
    files = sorted(n for n in os.listdir(log) if n.endswith(".csv"))
    assert len(files) > 1
    text = "".join(open(os.path.join(log, n), encoding="utf-8", newline="").read() for n in files)
    assert text.split("\n")[:-1] == [r.line for r in found]
    aside = spark.read.parquet(str(tmp_path / "aside")).count()
    assert aside + len(found) == duck(folder, "sensor_lines").sql("SELECT count(*) FROM sensor_lines WHERE line_no > 0").fetchall()[0][0]


def test_forecast_beats_the_mean_speed(spark, folder):
    start = datetime(2026, 3, 24)
    readings = sensors.valid_readings(tables.read_table(spark, folder, "sensor_lines")).toPandas()
    forecast = tables.freeway_speed_forecast(spark, folder).toPandas()
    past = readings[readings.event_time < start]
    ways = past[["freeway_id", "direction"]].drop_duplicates()
    expected = {(f, d, start + timedelta(hours=h)) for f, d in ways.itertuples(index=False) for h in range(168)}
    assert len(forecast) == len(expected)
    assert set(zip(forecast.freeway_id, forecast.direction, forecast.hour_start)) == expected
    assert np.isfinite(forecast.predicted_speed).all()
    readings["hour_start"] = readings.event_time.dt.floor("h")
    both = readings.merge(forecast, on=["freeway_id", "direction", "hour_start"])
    assert len(both) > 1000
    assert (both.speed - both.predicted_speed).abs().mean() < 0.75 * (both.speed - past.speed.mean()).abs().mean()


def test_forecast_learns_only_from_the_past(spark):
    # working days 40, weekends 80, each at 8 o'clock only; the readings from the start on must not count
    first = datetime(2026, 3, 2, 8)
    rows = [(1, "N", first + timedelta(days=d), 80.0 if d % 7 > 4 else 40.0) for d in range(21) for _ in range(1000)]
    later = [(1, "N", datetime(2026, 3, 23), 999.0), (2, "S", datetime(2026, 3, 25), 999.0)]
    schema = "freeway_id int, direction string, event_time timestamp_ntz, speed double"
    found = sensors.speed_forecast(spark.createDataFrame(rows + later, schema), "2026-03-23 00:00:00").collect()
    assert len(found) == 168 and {(r.freeway_id, r.direction) for r in found} == {(1, "N")}
    speeds = {r.hour_start: r.predicted_speed for r in found}
    assert speeds[datetime(2026, 3, 24, 8)] == pytest.approx(40, abs=0.5)
    assert speeds[datetime(2026, 3, 28, 8)] == pytest.approx(80, abs=0.5)
    assert speeds[datetime(2026, 3, 24, 3)] == pytest.approx((15 * 40 + 6 * 80) / 21)
    assert sensors.speed_forecast(spark.createDataFrame(later, schema), "2026-03-01 00:00:00").count() == 0


def test_packages_needing_help(spark, folder):
    expected = duck(folder, "code_lines").sql(packages.PACKAGES_NEEDING_HELP_SQL).fetchall()
    assert expected
    assert_same_rows(tables.packages_needing_help(spark, folder), expected)


def test_marked_lines_count_once_for_every_prefix(spark):
    files = {
        "one": ["package a.b;", "// TODO FIXME", "// todo", "import a.b.C;", "import a.x;", "# TODO"],
        "two": ["// TODO", "import a.b;"],
        "three": ["package .a;", "TODO", "import .a;"],
    }
    rows = [(path, n, line) for path, own in files.items() for n, line in enumerate(own, 1)]
    found = packages.packages_needing_help(spark.createDataFrame(rows + rows[1:2], "path string, line_no long, line string"))
    assert {tuple(r) for r in found.collect()} == {("a", 3, 3, 9), ("a.b", 2, 3, 6), (".a", 1, 1, 1)}


def _exact_ranks(nodes, links, damping=0.85):
    n, place = len(nodes), {node: k for k, node in enumerate(nodes)}
    passing = np.zeros((n, n))
    for source, target in links:
        passing[place[target], place[source]] = 1
    ways = passing.sum(0)
    passing = np.where(ways > 0, passing / np.maximum(ways, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - damping * passing, np.full(n, (1 - damping) / n))))


def test_package_importance(spark, folder):
    lines = tables.read_table(spark, folder, "code_lines")
    nodes = [r.package for r in packages.file_packages(lines).select("package").distinct().collect()]
    exact = _exact_ranks(nodes, [(r.package, r.depends_on) for r in packages.package_dependencies(lines).collect()])
    found = {r.package: r.importance for r in tables.package_importance(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[p] / exact[p] - 1) < 0.001 for p in exact)
    assert sum(found.values()) == pytest.approx(1)


@pytest.mark.parametrize("links", [[], [("a", "b")], [("a", "b"), ("b", "a"), ("c", "a")]])
def test_ranks_of_small_graphs(spark, links):
    nodes = ["a", "b", "c", "d"]
    found = page_rank(spark.createDataFrame([(n,) for n in nodes], "n string"), spark.createDataFrame(links, "s string, t string"))
    exact = _exact_ranks(nodes, links)
    assert {r.node: r["rank"] for r in found.collect()} == {n: pytest.approx(exact[n], rel=0.001) for n in nodes}


def test_ranks_without_nodes(spark):
    assert page_rank(spark.createDataFrame([], "n string"), spark.createDataFrame([], "s string, t string")).collect() == []


def test_word_index(spark, folder):
    got = {(r.word, r.path): r.line_nos for r in tables.source_word_index(spark, folder).collect()}
    expected = duck(folder, "code_lines").sql(packages.SOURCE_WORD_INDEX_SQL).fetchall()
    assert len(got) == len(expected) and got == {(w, p): n for w, p, n in expected}


def test_looking_up_a_word(spark, tmp_path):
    lines = [("a", 1, "import a.b_1;"), ("a", 2, "b_1 b_1 B_1 café"), ("a", 2, "b_1 b_1 B_1 café"), ("b", 7, "ab_1 ٣x"), ("b", 9, "b_1"), ("b", 8, "")]
    folder = str(tmp_path / "index")
    packages.write_word_index(spark.createDataFrame(lines, "path string, line_no long, line string"), folder, groups=4)
    find = lambda word: {tuple(r) for r in ((x.path, tuple(x.line_nos)) for x in packages.look_up_word(spark, folder, word, groups=4).collect())}
    assert find("b_1") == {("a", (1, 2)), ("b", (9,))}
    assert find("café") == {("a", (2,))} and find("٣x") == {("b", (7,))} and find("cafe") == set()
    plan = packages.look_up_word(spark, folder, "b_1", groups=4)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(word_group" in plan and "EqualTo(word,b_1)" in plan


def test_exported_databases(spark, folder, tmp_path):
    rows = tables.read_table(spark, folder, "moon_phases")
    expected = duck(folder, "moon_phases").sql(almanac.EXPORTED_PHASES_SQL).fetchall()
    for _ in range(2):  # a second run replaces the rows
        assert_same_rows(almanac.run_database_export(rows, str(tmp_path / "db"), str(tmp_path / "undated")), expected)
    assert set(os.listdir(tmp_path / "db")) == {r.db_file for r in rows.select("db_file").distinct().collect()}
    assert spark.read.parquet(str(tmp_path / "undated")).count() == rows.where("peak_datetime IS NULL").count()


def test_databases_check_their_rows(spark, tmp_path):
    rows = [("a.db", 1, "x"), ("a.db", 1, "x"), ("a.db", 2, None), ("b.db", 5, None)]
    schema = "file string, id long, text string"
    write_sqlite_files(spark.createDataFrame(rows, schema), str(tmp_path), "file", "t", "id")
    with sqlite3.connect(tmp_path / "a.db") as con:
        assert con.execute("SELECT * FROM t").fetchall() == [(1, "x")]
        for bad in [(1, "y"), (None, "y"), (3, None), ("three", "y")]:
            if bad[0] is not None:  # SQLite numbers a row without an id by itself
                with pytest.raises(sqlite3.IntegrityError):
                    con.execute("INSERT INTO t VALUES (?, ?)", bad)
    with sqlite3.connect(tmp_path / "b.db") as con:
        assert con.execute("SELECT * FROM t").fetchall() == []
    with pytest.raises(PythonException, match="UNIQUE"):
        write_sqlite_files(spark.createDataFrame([("a.db", 1, "x"), ("a.db", 1, "y")], schema), str(tmp_path), "file", "t", "id")
    assert sorted(os.listdir(tmp_path)) == ["a.db", "b.db"]
    with pytest.raises(PythonException, match="no file name"):
        write_sqlite_files(spark.createDataFrame([("../a.db", 1, "x")], schema), str(tmp_path / "c"), "file", "t", "id")
