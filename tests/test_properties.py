"""Property checks: results do not depend on partitioning or salting."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linework.operators.aggregates import group_into_batches
from linework.plans import numbers


@settings(max_examples=6, deadline=None)
@given(
    keys=st.lists(st.sampled_from(["a", "b", "c", "hot"]), min_size=1, max_size=60),
    size=st.integers(min_value=1, max_value=7),
    partitions=st.integers(min_value=1, max_value=5),
    group_rows=st.integers(min_value=1, max_value=20),
)
def test_batches_conserve_rows_and_respect_size(spark, keys, size, partitions, group_rows):
    rows = [(i, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "record_id bigint, key string").repartition(partitions)
    got = group_into_batches(df, "key", "record_id", size, order=["record_id"], rows_per_group=group_rows).collect()
    per_key = defaultdict(list)
    for r in got:
        per_key[r.key].append((r.batch_id, len(r["values"])))
    counts = Counter(keys)
    assert set(per_key) == set(counts)
    for k, batches in per_key.items():
        m = counts[k]
        assert sorted(b for b, _ in batches) == list(range(-(-m // size)))
        assert sum(n for _, n in batches) == m
        assert sum(1 for _, n in batches if n != size) <= 1
    assert sorted(i for r in got for i in r["values"]) == list(range(len(keys)))


@settings(max_examples=6, deadline=None)
@given(values=st.lists(st.integers(min_value=-10**12, max_value=10**12), max_size=40),
       partitions=st.integers(min_value=1, max_value=4))
def test_even_and_odd_together_equal_the_input(spark, values, partitions):
    lines = spark.createDataFrame([("p", i, str(v)) for i, v in enumerate(values)],
                                  "path string, line_no bigint, line string").repartition(partitions)
    routed = numbers.route_numbers(numbers.accepted_numbers(lines))
    parity = Counter(r.value for r in routed.where(F.col("tag").isin("even", "odd")).collect())
    assert parity == Counter(values)
    assert all(v % 10 == 0 for v in (r.value for r in routed.where(F.col("tag") == "main").collect()))
