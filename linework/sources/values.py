"""Tables from literal values and integer ranges."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def values_source(spark: SparkSession, rows: Iterable[Any], schema: StructType | str) -> DataFrame:
    """A table from literal scalars, tuples or dicts handed over by the caller.

    Scalars become one-column rows. Meant for small, caller-held data such
    as lookup tables; large data belongs in files.
    """
    rows = list(rows)
    if rows and not isinstance(rows[0], (tuple, list, dict)):
        rows = [(r,) for r in rows]
    return spark.createDataFrame(rows, schema)


def range_source(spark: SparkSession, n: int, out: str = "value") -> DataFrame:
    """The integers 0 to n-1, generated in parallel."""
    return spark.range(n).withColumnRenamed("id", out)
