"""Bounded-memory estimates: distinct counts, quantiles and frequent items.

Distinct counts and quantiles use Spark's own sketches (``hll_sketch_agg``
is the Apache DataSketches HyperLogLog, exact-ish in its sparse mode for
small groups and about 1.04/sqrt(2^lgK) relative error beyond;
``percentile_approx`` is a Greenwald-Khanna summary). Both aggregate
partially in every task and merge, so a hot group costs no more than a
small one, and the HLL sketches themselves can be kept and unioned later.

Frequent items come from ``approx_top_k``, a DataSketches summary whose size
follows from the error that is allowed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: list[str], value: Column, out: str,
                    lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct values per group, as a double.

    ``value`` must be a string, integer or binary column; ``lg_config_k``
    sets the sketch size (16: 2^16 slots, about 0.4% relative error).
    """
    sketch = F.hll_sketch_agg(value, lg_config_k)
    return df.groupBy(*group).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def approx_quantiles(df: DataFrame, group: list[str], value: str, quantiles: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; each is a value from the group whose rank is
    within n/accuracy of q*n."""
    qs = list(quantiles.values())
    agg = df.groupBy(*group).agg(F.percentile_approx(value, qs, accuracy).alias("_q"))
    return agg.select(*group, *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def frequent_items(df: DataFrame, column: str, k: int, epsilon: float = 0.001) -> DataFrame:
    """The k items with the highest estimated counts, as (column, estimate).

    One pass over ``df[column]``. An estimate is off by at most epsilon * N
    for N rows, and an item with fewer rows than that may be missing.
    """
    # a sketch with m slots, three quarters of them in use, is off by at most 3.5 * N / m
    tracked = max(k, math.ceil(0.75 * 3.5 / epsilon))
    top = df.agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.explode("top").alias("top")).select(
        F.col("top.item").alias(column), F.col("top.count").cast("double").alias("estimate")
    )
