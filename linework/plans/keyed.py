"""Keyed-record jobs over (record_id, key, value, rec) rows.

Keys are compared exactly (binary string equality): case, surrounding
spaces and Unicode composition all make keys differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.text import code_points
from linework.operators import aggregates


def group_by_key(records: DataFrame) -> DataFrame:
    """(key, values): every value of the key, duplicates and NULLs kept."""
    return aggregates.group_by_key(records, "key", "value", out="values")


def count_per_key(records: DataFrame) -> DataFrame:
    """(key, records): rows per key."""
    return aggregates.count_per_key(records, "key", out="records")


def concat_per_key(records: DataFrame) -> DataFrame:
    """(key, chars): the code points of every value of the key, one level deep."""
    return aggregates.concat_per_key(records, "key", code_points(F.col("value")), out="chars")


def append_per_key(records: DataFrame) -> DataFrame:
    """(key, records): every whole ``rec`` struct of the key, NULLs kept."""
    return aggregates.append_per_key(records, "key", "rec", out="records")


def group_into_batches(records: DataFrame, size: int, rows_per_group: int = 1_000_000) -> DataFrame:
    """(key, batch_id, record_ids): each key's ids in batches of at most ``size``."""
    return aggregates.group_into_batches(
        records, "key", "record_id", size, order=["record_id"], out="record_ids",
        rows_per_group=rows_per_group,
    )


GROUP_BY_KEY_SQL = """
SELECT key, list(value ORDER BY record_id) AS values FROM keyed_records GROUP BY key
"""

COUNT_PER_KEY_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS records FROM keyed_records GROUP BY key
"""
