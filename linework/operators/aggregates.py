"""Grouping and aggregation: sums, counts, lists per key, exact batches, top-k.

All per-key aggregates use Spark's hash aggregation with a partial
(map-side) step, so a hot key is pre-combined in every task before the
shuffle. List aggregates still end with one array per key; that array is
the result itself and must fit in one task's memory -- for keys too large
for that, ``assign_batches`` splits a key into bounded batches instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(df: DataFrame, value: Column) -> Column:
    """Sum of a column; whole numbers are summed as decimals, so only a total beyond the type fails."""
    kind = df.select(value).schema[0].dataType
    if kind.typeName() in ("byte", "short", "integer", "long"):
        return F.sum(value.cast("decimal(19,0)")).cast("long")
    return F.sum(value)


def global_sum(df: DataFrame, value: Column | str, out: str = "total") -> DataFrame:
    """One row holding the sum of a column; the sum of no rows is 0, not NULL."""
    v = _col(value)
    return df.agg(F.coalesce(exact_sum(df, v), F.lit(0)).alias(out))


def sum_per_key(df: DataFrame, key: str | list[str], value: Column | str, out: str = "total") -> DataFrame:
    """Sum of each key's values."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(exact_sum(df, _col(value)).alias(out))


def count_per_key(df: DataFrame, key: str | list[str], out: str = "records") -> DataFrame:
    """Number of rows of each key (rows with NULL values count)."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def _collect_keep_nulls(value: Column) -> Column:
    # collect_list skips NULL inputs; wrapping each value in a struct keeps them.
    return F.transform(F.collect_list(F.struct(value.alias("v"))), lambda s: s["v"])


def group_by_key(df: DataFrame, key: str | list[str], value: Column | str, out: str = "values") -> DataFrame:
    """All values of each key as one list, duplicates and NULLs kept; order is open."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(_collect_keep_nulls(_col(value)).alias(out))


def append_per_key(df: DataFrame, key: str | list[str], record: Column | str, out: str = "records") -> DataFrame:
    """Every whole record of each key as one list.

    ``collect_list`` is a mergeable accumulator: each task builds partial
    lists that the final step concatenates, so no task sees raw rows of
    other tasks. NULL records are kept as NULL entries.
    """
    return group_by_key(df, key, record, out)


def concat_per_key(df: DataFrame, key: str | list[str], elements: Column, out: str = "items") -> DataFrame:
    """Concatenate the element arrays of each key's rows, one level deep.

    ``elements`` maps a row to an array (for example the code points of a
    string). A NULL array contributes nothing; every key gets a row, even
    when its list is empty.
    """
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.flatten(F.collect_list(elements)).alias(out))


def top_k(df: DataFrame, k: int, score: str, key: str | list[str]) -> DataFrame:
    """The k rows with the highest score, ties broken by key ascending.

    Plans as TakeOrderedAndProject: each task keeps its own k best rows and
    only those k per task reach the final merge.
    """
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(F.col(score).desc(), *[F.col(k_).asc() for k_ in keys]).limit(k)


def assign_batches(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    size: int,
    rows_per_group: int = 1_000_000,
    out: str = "batch_id",
) -> DataFrame:
    """Number each key's rows into batches of exactly ``size`` (the last one shorter).

    A key of more than ``rows_per_group`` rows is split into salt groups by a
    hash of the order columns, so a key that holds a third of all rows is
    still numbered by many tasks. Rows are numbered inside each group, and a
    table of the split keys' group sizes gives each group its starting offset
    within the key. Smaller keys are one group and have no row in that table.
    """
    if size < 1:
        raise ValueError("batch size must be at least 1")
    total = df.count()
    if total <= rows_per_group:
        pos = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
        return df.withColumn(out, F.floor(pos / F.lit(size)).cast("bigint"))

    def same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
        return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"_o_{c}"]) for c in names])

    # split keys and their groups number at most 2 * total / rows_per_group
    sized = F.broadcast if 2 * total // rows_per_group <= 100_000 else (lambda table: table)
    large = df.groupBy(*[F.col(c).alias(f"_o_{c}") for c in keys]).agg(F.count(F.lit(1)).alias("_n"))
    large = large.where(F.col("_n") > rows_per_group).withColumn("_salts", F.ceil(F.col("_n") / rows_per_group)).drop("_n")
    salted = df.join(sized(large), same(df, large, keys), "left").withColumn(
        "_salt", F.coalesce(F.pmod(F.xxhash64(*order), F.col("_salts")), F.lit(0))
    ).drop(*[f"_o_{c}" for c in keys])
    group = [*keys, "_salt"]
    numbered = salted.withColumn("_pos", F.row_number().over(Window.partitionBy(*group).orderBy(*order)) - 1)
    sizes = salted.where("_salts IS NOT NULL").groupBy(*[F.col(c).alias(f"_o_{c}") for c in group]).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*[f"_o_{c}" for c in keys]).orderBy("_o__salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.sum("_n").over(before)).drop("_n")
    joined = numbered.join(sized(offsets), same(numbered, offsets, group), "left")
    position = F.coalesce("_offset", F.lit(0)) + F.col("_pos")
    return joined.withColumn(out, F.floor(position / F.lit(size)).cast("bigint")).drop(
        "_salt", "_salts", "_pos", "_offset", *[f"_o_{c}" for c in group]
    )


def group_into_batches(
    df: DataFrame,
    key: str | list[str],
    value: str,
    size: int,
    order: list[str] | None = None,
    out: str = "values",
    rows_per_group: int = 1_000_000,
) -> DataFrame:
    """Split each key's values into lists of at most ``size``: ceil(m/size) batches
    per key, all full except at most one. Batches of a hot key land in many tasks."""
    keys = [key] if isinstance(key, str) else key
    numbered = assign_batches(df, keys, order or [value], size, rows_per_group)
    return numbered.groupBy(*keys, "batch_id").agg(_collect_keep_nulls(F.col(value)).alias(out))


def mean_of_others(alike: list[str | Column], rows: str, total: str) -> Column:
    """For each row of an aggregated table, the mean over the other rows that are ``alike`` it.

    Each row stands for ``rows`` values with the sum ``total``, and every value
    weighs the same. NULL where no other row is alike. One window over the
    aggregated table; the values themselves aren't read again.
    """
    peers = Window.partitionBy(*alike)
    others = F.sum(rows).over(peers) - F.col(rows)
    return F.when(others > 0, (F.sum(total).over(peers) - F.col(total)) / others)
