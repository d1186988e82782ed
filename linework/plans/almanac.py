"""Almanac jobs: moon phase tables read from many SQLite database files.

Each database holds a ``moon_phases`` table (id, phase_emoji,
peak_datetime, phase). ``db_file`` is the name of the database file a row
came from.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.transforms import filter_field_default
from linework.sinks.sqlite import write_sqlite_files
from linework.sources.sqlite import sqlite_multi_select, sqlite_scan

TABLE = "moon_phases"
SCHEMA = "db_file string, id bigint, phase_emoji string, peak_datetime string, phase string"
ALL_COLUMNS = ["db_file", "id", "phase_emoji", "peak_datetime", "phase"]
# The two selections of the multi-select job: with and without the date.
REQUESTS = [(TABLE, ["phase_emoji", "peak_datetime", "phase"]), (TABLE, ["phase_emoji", "phase"])]


def scan_moon_phases(spark: SparkSession, paths: str | list[str],
                     columns: list[str] | None = None) -> DataFrame:
    """Chosen columns of every database's moon_phases table, in the given order."""
    return sqlite_scan(spark, paths, TABLE, columns or ALL_COLUMNS, SCHEMA, file_column="db_file")


def moon_phase_multi_select(spark: SparkSession, paths: str | list[str],
                            requests: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """All requests over every database as one result with the union of columns."""
    out = sqlite_multi_select(spark, paths, requests or REQUESTS, SCHEMA, file_column="db_file")
    return out.select("phase_emoji", "peak_datetime", "phase")


def phases_in_year_or_undated(selected: DataFrame, term: str = "Full", year: str = "2018") -> DataFrame:
    """Rows whose phase contains ``term`` (case-sensitive) and whose peak time
    contains ``year`` or is absent (NULL). The year test is a substring test."""
    by_phase = selected.where(F.col("phase").contains(F.lit(term)))
    return filter_field_default(by_phase, "peak_datetime", year, default=year)


def full_moons_in_year_or_undated(spark: SparkSession, paths: str | list[str], term: str = "Full",
                                  year: str = "2018") -> DataFrame:
    """Both selections of every database, filtered to full moons in the year or undated."""
    return phases_in_year_or_undated(moon_phase_multi_select(spark, paths), term, year)


def run_database_export(phases: DataFrame, folder: str, undated_dir: str) -> DataFrame:
    """Write almanac rows as one SQLite database per ``db_file``, each with a checked moon_phases table.

    Rows that lack a value, as undated ones do, can't be stored; they go to a Parquet
    table in ``undated_dir``. Returns the stored rows, read back from the databases.
    """
    rows = phases.select(ALL_COLUMNS)
    rows.where(reduce(or_, (F.col(c).isNull() for c in ALL_COLUMNS))).write.mode("overwrite").parquet(undated_dir)
    write_sqlite_files(rows, folder, "db_file", TABLE, "id")
    return scan_moon_phases(phases.sparkSession, folder)


EXPORTED_PHASES_SQL = "SELECT DISTINCT db_file, id, phase_emoji, peak_datetime, phase FROM moon_phases WHERE peak_datetime IS NOT NULL"

REPEAT_ROWS_SQL = """
SELECT id AS value FROM (SELECT id, unnest(range(greatest(id, 0))) AS copy FROM moon_phases)
"""

EXPAND_RANGE_SQL = """
SELECT unnest(range(greatest(id, 0))) AS value FROM moon_phases
"""
