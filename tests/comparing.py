"""Comparison of query results with DuckDB statements and expected rows."""

import math
from collections import Counter

import duckdb


def duck(folder: str, *tables: str):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


def assert_same_rows(df, expected_rows):
    got, exp = bag(df.collect()), bag(expected_rows)
    assert got == exp, (list((exp - got).items())[:3], list((got - exp).items())[:3])


def assert_close_rows(df, expected_rows):
    """Same rows, with floating-point values equal but for the order in which they were summed."""
    def split(rows):
        parts = [([v for v in r if not isinstance(v, float)], [v for v in r if isinstance(v, float)]) for r in rows]
        return sorted(parts, key=repr)

    got, exp = split(df.collect()), split(expected_rows)
    assert Counter(repr(g[0]) for g in got) == Counter(repr(e[0]) for e in exp)
    for (_, own), (_, other) in zip(got, exp):
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(own, other, strict=True)), (own, other)
