import gzip
import sqlite3
from pathlib import PurePosixPath

import pytest

from comparing import assert_same_rows
from linework.plans import almanac
from linework.sources.listing import file_listing


def _write(path, text, binary=False):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text if binary else text.encode("utf-8"))


def test_file_listing_matches_path_globs(spark, tmp_path):
    names = ["a/x.java", "a/b/y.java", "a/b/z.txt", "c/x.java", "c/d/e/f.java"]
    for n in names:
        _write(tmp_path / "root" / n, "content\n")
    patterns = ["*/*.java", "a/*/*", "?/x.java", "nothing/*"]
    got = file_listing(spark, str(tmp_path / "root"), patterns).collect()
    expected = [(p, n) for p in patterns for n in names if PurePosixPath(n).full_match(p)]
    assert sorted((r.pattern, r.path) for r in got) == sorted(expected)


def _make_db(path, rows):
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE moon_phases (id INTEGER, phase_emoji TEXT, peak_datetime DATETIME, phase TEXT)")
    con.executemany("INSERT INTO moon_phases VALUES (?, ?, ?, ?)", rows)
    con.commit()
    con.close()


def test_sqlite_scan_and_full_moon_filter(spark, tmp_path):
    # Made-up almanac rows, one repeated, one undated, one lower-case phase.
    a = [(1, "🌕", "2017-12-03 15:47:00", "Full Moon"), (2, "🌕", "2018-01-02 02:24:00", "Full Moon"),
         (2, "🌕", "2018-01-02 02:24:00", "Full Moon"), (3, "🌑", "2018-01-17 02:17:00", "New Moon")]
    b = [(1, "🌕", None, "Full Moon"), (2, "🌕", "2018-03-31", "full moon"), (3, "🌓", "2018-02-23", "First Quarter")]
    (tmp_path / "db").mkdir()
    _make_db(tmp_path / "db" / "one.db", a)
    _make_db(tmp_path / "db" / "two.db", b)
    scanned = almanac.scan_moon_phases(spark, str(tmp_path / "db"))
    assert_same_rows(scanned, [("one.db", *r) for r in a] + [("two.db", *r) for r in b])
    reordered = almanac.scan_moon_phases(spark, str(tmp_path / "db"), ["phase", "id"])
    assert reordered.columns == ["phase", "id"]
    multi = almanac.moon_phase_multi_select(spark, str(tmp_path / "db"))
    assert multi.count() == 2 * (len(a) + len(b))
    full = almanac.full_moons_in_year_or_undated(spark, str(tmp_path / "db"))
    # Through the dateless selection: all 4 'Full' rows; with dates: the two 2018 rows and the NULL one.
    assert full.count() == 4 + 3


def test_sqlite_splits_cover_every_row(spark, tmp_path):
    from linework.sources.sqlite import sqlite_scan

    (tmp_path / "db").mkdir()
    rows = [(i, "x", None, "New Moon") for i in range(1, 101)]
    _make_db(tmp_path / "db" / "big.db", rows)
    got = sqlite_scan(spark, str(tmp_path / "db"), "moon_phases", ["id"], "id bigint", part_bytes=1000)
    assert sorted(r.id for r in got.collect()) == list(range(1, 101))


def test_sqlite_splits_skip_gaps_between_ids(spark, tmp_path):
    from linework.sources.sqlite import sqlite_scan

    (tmp_path / "db").mkdir()
    path = tmp_path / "db" / "sparse.db"
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE t (id INTEGER PRIMARY KEY, v)")
    ids = [-5, 1, 2, 10**6, 10**15, 10**15 + 1, 10**18]
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, 2.5) for i in ids])
    con.commit()
    con.close()
    got = sqlite_scan(spark, str(tmp_path / "db"), "t", ["id", "v"], "id bigint, v double", part_bytes=1000)
    assert_same_rows(got, [(i, 2.5) for i in ids])
    # a value is never changed to fit a type; as text it can be read
    with pytest.raises(Exception, match="column v of sparse.db holds 2.5"):
        sqlite_scan(spark, str(tmp_path / "db"), "t", ["v"], "v bigint").collect()
    assert sqlite_scan(spark, str(tmp_path / "db"), "t", ["v"], "v string").first().v == "2.5"


def test_tagged_outputs_have_names_of_their_own(spark, tmp_path):
    from linework.sinks.text import write_tagged_text

    rows = spark.createDataFrame([("odd", "1"), ("even", "2"), ("odd", "3")], "tag string, value string").repartition(2)
    folder = tmp_path / "out"
    write_tagged_text(rows, str(folder), "value", names={"odd": ("uneven", ".csv"), "none": ("x", ".txt")})
    odd = [p for p in (folder / "tag=odd").iterdir() if not p.name.startswith(".")]
    assert all(p.name.startswith("uneven-0000") and p.name.endswith(f"-of-{len(odd):05d}.csv") for p in odd)
    assert sorted("".join(p.read_text() for p in odd).split()) == ["1", "3"]


def test_large_csv_files_keep_their_header(spark, tmp_path):
    from linework.sources.csv import read_csv_files

    # made-up measurements: another order of columns, quoted commas and quotes
    _write(tmp_path / "one" / "x.csv", "a,b\n" + "".join(f'{i},"say ""{i}"", twice"\n' for i in range(5000)))
    _write(tmp_path / "two" / "x.csv", " b , a\nb0,a0,surplus\nb1\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_csv_files(spark, [str(tmp_path / "one"), str(tmp_path / "two")]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [("x.csv", i + 2, str(i), f'say "{i}", twice') for i in range(5000)] + [("x.csv", 2, "a0", "b0"), ("x.csv", 3, None, "b1")]
    assert sorted(((r.path, r.line_no, r.a, r.b) for r in rows), key=repr) == sorted(expected, key=repr)


def test_filters_run_inside_sqlite(spark, tmp_path):
    from pyspark.sql.datasource import EqualTo, In, IsNull, StringContains, StringEndsWith, StringStartsWith

    from linework.sources.sqlite import Part, SqliteReader
    from pyspark.sql.types import DataType

    with sqlite3.connect(tmp_path / "a.sqlite") as con:
        con.execute("CREATE TABLE moon_phases (id INTEGER, phase)")
        con.executemany("INSERT INTO moon_phases VALUES (?, ?)", [(1, "Full Moon"), (2, "New Moon"), (3, "full moon"), (4, 5)])
    con.close()
    options = {"paths": "[]", "pattern": "*", "partBytes": "1", "fetchRows": "2", "requests": '[["moon_phases", ["id", "phase"]], ["moon_phases", ["id"]]]'}

    def returned(*filters):
        reader = SqliteReader(options, DataType.fromDDL("id bigint, phase string"))
        assert list(reader.pushFilters(list(filters))) == list(filters)
        return sorted(i for batch in reader.read(Part(str(tmp_path / "a.sqlite"), 0, 1)) for i in batch.column("id").to_pylist())

    # a number may read as a text that passes, so it is left to Spark; the selection without phases has none that pass
    assert returned(StringContains(("phase",), "Full")) == [1, 4]
    assert returned(StringStartsWith(("phase",), "New")) == [2, 4]
    assert returned(StringEndsWith(("phase",), "moon")) == [3, 4]
    assert returned(IsNull(("phase",))) == [1, 2, 3, 4]
    assert returned(EqualTo(("id",), 2)) == [2, 2]
    assert returned(In(("phase",), ("New Moon", "Full Moon"))) == [1, 2, 4]
