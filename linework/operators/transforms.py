"""Row-level transforms: map, filter, expand, key, search and route.

Every operator here is a narrow transformation built from Column
expressions, so Catalyst fuses them into one whole-stage-codegen span
and pushes filters and column pruning down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions.text import contains_all

MAIN_TAG = "main"


def map_rows(df: DataFrame, **exprs: Column) -> DataFrame:
    """One output row per input row with the given computed columns added or replaced."""
    return df.withColumns(exprs)


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where the condition is true."""
    return df.where(condition)


#: Rows that one input row gives at once; larger counts are first cut into blocks of this size.
BLOCK = 1_000_000


def repeat_rows(df: DataFrame, count: Column | str, value: Column | str | None = None,
                out: str = "value") -> DataFrame:
    """Emit ``count`` copies of each row's value; a count of 0 or below (or NULL) emits none."""
    count_col = F.col(count) if isinstance(count, str) else count
    value_col = count_col if value is None else (F.col(value) if isinstance(value, str) else value)
    return expand_range(df.withColumn("_copied", value_col), count_col, "_copy").drop("_copy").withColumnRenamed("_copied", out)


def expand_range(df: DataFrame, n: Column | str, out: str = "value") -> DataFrame:
    """Emit 0, 1, ..., n-1 for each row; n of 0 or below (or NULL) emits nothing.

    A row with a large n becomes one row per block of a million numbers, these
    are spread over all tasks, and each then emits its numbers.
    """
    n_col = (F.col(n) if isinstance(n, str) else n).cast("bigint")
    emit = lambda rows, first, end: rows.select("*", F.explode(F.sequence(first, end - 1)).alias(out))
    small = emit(df.where((n_col > 0) & (n_col <= BLOCK)), F.lit(0).cast("bigint"), n_col)
    starts = F.sequence(F.lit(0).cast("bigint"), n_col - 1, F.lit(BLOCK).cast("bigint"))
    blocks = df.where(n_col > BLOCK).select("*", n_col.alias("_n"), F.explode(starts).alias("_first"))
    spread = blocks.repartition(df.sparkSession.sparkContext.defaultParallelism * 4)
    large = emit(spread, F.col("_first"), F.least(F.col("_first") + BLOCK, F.col("_n"))).drop("_n", "_first")
    return small.union(large)


def with_keys(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Pair each row with a computed key column."""
    return df.withColumn(name, key)


def drop_keys(df: DataFrame, name: str = "key") -> DataFrame:
    """Keep only the values."""
    return df.drop(name)


def grep_contains(df: DataFrame, terms: list[str], col: str = "line") -> DataFrame:
    """Keep lines containing every literal term (case-sensitive substrings)."""
    return df.where(contains_all(F.col(col), terms))


def grep_prefix(df: DataFrame, prefix: str, col: str = "line") -> DataFrame:
    """Keep lines whose first characters equal the prefix exactly (no trimming)."""
    return df.where(F.col(col).startswith(prefix))


def filter_field_default(df: DataFrame, field: str, term: str, default: str | None = None) -> DataFrame:
    """Keep rows whose field contains ``term``; a NULL field is replaced by ``default``
    first, so a default that contains the term lets records without the field pass."""
    value = F.col(field) if default is None else F.coalesce(F.col(field), F.lit(default))
    return df.where(value.contains(F.lit(term)))


def route_tags(df: DataFrame, routes: Mapping[str, Column], tag: str = "tag") -> DataFrame:
    """Send each row to every output whose condition holds.

    Routing is not a partition: a row can land in several outputs. Returns
    one DataFrame with a ``tag`` column, so one scan feeds all outputs and a
    single ``partitionBy(tag)`` write produces one file set per output.
    """
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in routes.items()]))
    return df.select(F.explode(tags).alias(tag), "*")


def select_tag(df: DataFrame, name: str, tag: str = "tag") -> DataFrame:
    """One routed output, without the tag column."""
    return df.where(F.col(tag) == F.lit(name)).drop(tag)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from an input are NULL."""
    if not dfs:
        raise ValueError("nothing to union")
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def union_tags(df: DataFrame, names: list[str], tag: str = "tag") -> DataFrame:
    """The union of several routed outputs of one tagged frame (rows kept per tag)."""
    return df.where(F.col(tag).isin(*names)).drop(tag)
