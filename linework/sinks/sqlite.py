"""Tables written as SQLite database files, with types and constraints that SQLite checks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import closing
from itertools import chain, groupby, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import local_path

#: SQLite types of Spark types. STRICT tables refuse values of any other type.
TYPES = {"string": "TEXT", "bigint": "INTEGER", "int": "INTEGER", "double": "REAL"}


def _quote(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


def write_sqlite_files(df: DataFrame, folder: str, file_column: str, table: str, primary_key: str, rows_at_once: int = 10_000) -> None:
    """Write one database file per value of ``file_column``, each with the other columns as ``table``.

    No column may be NULL: incomplete rows are left out, and a file with no other
    rows gets an empty table. Equal rows are stored once; different rows with
    one primary key are an error. Each file is built under a name of its
    own and then takes the place of a file of the same name, so a retried task
    or a second run never adds rows or leaves half a file.

    ``folder`` must be a local or mounted path that all executors reach.
    A file is written by one task, which streams its rows.
    """
    target = local_path(folder)
    if target is None:
        raise ValueError(f"SQLite files need a local or mounted folder, not {folder}")
    fields = [f for f in df.schema.fields if f.name != file_column]
    names = [f.name for f in fields]
    columns = ", ".join(
        f"{_quote(f.name)} {TYPES[f.dataType.simpleString()]} NOT NULL{' PRIMARY KEY' if f.name == primary_key else ''}" for f in fields
    )
    create = f"CREATE TABLE {_quote(table)} ({columns}) STRICT"
    insert = f"INSERT INTO {_quote(table)} VALUES ({', '.join('?' * len(names))})"

    def write(batches: Iterator) -> Iterator:
        import sqlite3
        import uuid

        import pyarrow as pa

        os.makedirs(target, exist_ok=True)
        rows = chain.from_iterable(zip(*(b.column(c).to_pylist() for c in [file_column, *names])) for b in batches)
        for name, own in groupby(rows, key=lambda row: row[0]):
            if name is None or os.path.basename(name) != name or name in ("", ".", ".."):
                raise ValueError(f"{name!r} is no file name")
            part = os.path.join(target, f".{name}.{uuid.uuid4().hex}.tmp")
            complete = (row[1:] for row in own if None not in row)
            try:
                with closing(sqlite3.connect(part)) as con:
                    con.execute(create)
                    while some := list(islice(complete, rows_at_once)):
                        con.executemany(insert, some)
                    con.commit()
                os.replace(part, os.path.join(target, name))
            finally:
                if os.path.exists(part):
                    os.remove(part)
            yield pa.RecordBatch.from_pydict({"file": [name]})

    ordered = df.select(file_column, *names).distinct().repartition(F.col(file_column)).sortWithinPartitions(file_column, primary_key)
    ordered.mapInArrow(write, "file string").write.format("noop").mode("overwrite").save()
