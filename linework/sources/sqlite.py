"""Tables from many SQLite database files, as a Spark data source.

Each task opens its database file read-only, once, runs all requested
selections there, streams their rows in Arrow batches and closes the file, also when a read
fails. Filters on the result go into the statements, so SQLite returns only
rows that may pass; Spark then checks them again, since SQLite types values
per row.

A large file is read by several tasks, each with an equal part of the range
of its row ids. Identifiers are quoted, never pasted raw. The files must be
reachable by every executor through a local or mounted path.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringContains,
    StringEndsWith,
    StringStartsWith,
)
from pyspark.sql.types import DataType, StructType

PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


def _quote(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def _local(uri: str) -> str:
    return "/" + uri[len("file:"):].lstrip("/") if uri.startswith("file:") else uri


def _open_read_only(path: str):
    import sqlite3
    from urllib.parse import quote

    return sqlite3.connect(f"file:{quote(path)}?mode=ro", uri=True)


def database_files(paths: list[str], pattern: str) -> list[tuple[str, int]]:
    """Path and size of every file under ``paths`` whose name matches ``pattern``."""
    found = []
    for root in map(_local, paths):
        folders = [(os.path.dirname(root), [], [os.path.basename(root)])] if os.path.isfile(root) else os.walk(root)
        found += [os.path.join(folder, name) for folder, _, names in folders for name in names if fnmatch(name, pattern)]
    return [(path, os.path.getsize(path)) for path in sorted(found)]


def _coerce(value, kind: str, column: str, file: str):
    """The value as the column's type, if that leaves it unchanged; as text, any value will do."""
    if value is None:
        return None
    if kind == "string":
        return value if isinstance(value, str) else str(value)
    number = {"bigint": int, "int": int, "double": float}[kind]
    if not isinstance(value, (int, float)) or number(value) != value:
        raise ValueError(f"column {column} of {file} holds {value!r}, which is no {kind}; read the column as string")
    return number(value)


def _condition(found: Filter) -> tuple[str, list] | None:
    """SQL that holds for every row that may pass the filter, with its parameters; None if there is none.

    Text tests let values of other types pass, because Spark sees those as text.
    """
    column = _quote(found.attribute[0]) if hasattr(found, "attribute") else ""
    if isinstance(found, IsNull):
        return f"{column} IS NULL", []
    if isinstance(found, IsNotNull):
        return f"{column} IS NOT NULL", []
    values = {EqualTo: lambda: [found.value], In: lambda: list(found.value)}.get(type(found), lambda: [])()
    if values and all(isinstance(v, str) for v in values):
        marks = ", ".join("?" * len(values))
        return f"(typeof({column}) NOT IN ('text', 'null') OR {column} COLLATE BINARY IN ({marks}))", values
    if values and all(type(v) in (int, float) for v in values):
        return f"{column} IN ({', '.join('?' * len(values))})", values
    tests = {
        StringContains: "instr({c}, ?) > 0", StringStartsWith: "substr({c}, 1, length(?)) = ?",
        StringEndsWith: "length({c}) >= length(?) AND substr({c}, length({c}) - length(?) + 1) = ?",
    }
    if type(found) in tests and found.value:
        test = tests[type(found)].format(c=column)
        return f"(typeof({column}) NOT IN ('text', 'null') OR ({test}))", [found.value] * test.count("?")
    return None


@dataclass
class Part(InputPartition):
    """One of ``parts`` equal ranges of a database file's row ids."""

    path: str
    part: int
    parts: int


class SqliteReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.paths, self.pattern = json.loads(options["paths"]), options["pattern"]
        self.requests = json.loads(options["requests"])
        self.file_column = options.get("fileColumn")
        self.part_bytes, self.fetch_rows = int(options["partBytes"]), int(options["fetchRows"])
        self.fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
        self.conditions: list[tuple[str, str, list]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for found in filters:
            if hasattr(found, "attribute") and found.attribute[0] != self.file_column:
                condition = _condition(found)
                if condition:
                    self.conditions.append((found.attribute[0], *condition))
            yield found  # Spark checks every row again

    def partitions(self) -> list[Part]:
        files = database_files(self.paths, self.pattern)
        return [Part(path, k, n) for path, size in files for n in [1 + size // self.part_bytes] for k in range(n)]

    def statements(self, part: Part, rowids: dict[str, tuple[int, int] | None]) -> Iterator[tuple[list[str], str, list]]:
        """Columns, SQL and parameters of every selection that can return rows from this part."""
        for table, columns in self.requests:
            own = [c for c in columns if c != self.file_column]
            where, values = [], []
            for column, test, parameters in self.conditions:
                if column in own:
                    where.append(test)
                    values += parameters
                elif not test.endswith("IS NULL"):
                    break  # the column is NULL in all rows of this selection
            else:
                if rowids[table] is not None:
                    low, high = rowids[table]
                    where.append("rowid BETWEEN ? AND ?")
                    values += [low + (high - low + 1) * part.part // part.parts, low + (high - low + 1) * (part.part + 1) // part.parts - 1]
                selected = ", ".join(map(_quote, own)) or "1"
                yield own, f"SELECT {selected} FROM {_quote(table)}" + (" WHERE " + " AND ".join(where) if where else ""), values

    def _rowids(self, con, table: str) -> tuple[int, int] | None:
        """First and last row id of a table; None if it has no row ids or no rows."""
        import sqlite3

        try:
            low, high = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(table)}").fetchone()
        except sqlite3.OperationalError as error:
            if "no such column: rowid" not in str(error):
                raise
            return None
        return None if low is None else (low, high)

    def read(self, part: Part) -> Iterator:
        import pyarrow as pa

        kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
        name = os.path.basename(part.path)
        with closing(_open_read_only(part.path)) as con:
            tables = {table for table, _ in self.requests}
            rowids = {table: self._rowids(con, table) if part.parts > 1 else None for table in tables}
            if part.part:  # tables that can't be divided are read with the first part
                rowids = {table: found or (0, -1) for table, found in rowids.items()}
            for own, statement, values in self.statements(part, rowids):
                cursor = con.execute(statement, values)
                while rows := cursor.fetchmany(self.fetch_rows):
                    columns = dict(zip(own, zip(*rows)))
                    columns[self.file_column] = [name] * len(rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([_coerce(v, kind, c, name) for v in columns.get(c, [None] * len(rows))], kinds[kind]) for c, kind in self.fields],
                        names=[c for c, _ in self.fields],
                    )


class SqliteFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "sqlite_files"

    def reader(self, schema: StructType) -> SqliteReader:
        return SqliteReader(self.options, schema)


def sqlite_multi_select(
    spark: SparkSession,
    paths: str | list[str],
    requests: list[tuple[str, list[str]]],
    schema: str | StructType,
    file_column: str | None = None,
    pattern: str = "*.db",
    part_bytes: int = 128 << 20,
    fetch_rows: int = 10_000,
) -> DataFrame:
    """Several (table, columns) selections over every database file, as one mixed-shape result.

    Columns are the union of those requested, in their order; where a selection
    lacks one it is NULL. ``schema`` types them (SQLite types values per row);
    ``file_column``, where requested, is filled with the database file's name
    instead of being read. Files above ``part_bytes`` are divided among tasks.
    """
    if isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    by_name = {f.name: f for f in schema.fields}
    columns = list(dict.fromkeys(c for _, own in requests for c in own))
    if file_column in columns and any(file_column not in own for _, own in requests):
        raise ValueError(f"{file_column} must be in all selections or in none")
    spark.conf.set(PUSHDOWN, "true")
    spark.dataSource.register(SqliteFiles)
    options = {
        "paths": json.dumps([paths] if isinstance(paths, str) else list(paths)), "pattern": pattern, "requests": json.dumps(requests),
        "partBytes": str(part_bytes), "fetchRows": str(fetch_rows),
    } | ({"fileColumn": file_column} if file_column else {})
    return spark.read.format(SqliteFiles.name()).schema(StructType([by_name[c] for c in columns])).options(**options).load()


def sqlite_scan(spark: SparkSession, paths: str | list[str], table: str, columns: list[str], schema: str | StructType,
                file_column: str | None = None, pattern: str = "*.db", part_bytes: int = 128 << 20, fetch_rows: int = 10_000) -> DataFrame:
    """``columns`` of ``table``, in that order, from every database file under ``paths``."""
    return sqlite_multi_select(spark, paths, [(table, columns)], schema, file_column, pattern, part_bytes, fetch_rows)
