"""Run user Python over a table: scalar callables, generators, callables with
a per-task resource, and mergeable user aggregates.

These are the slow path by nature (Python runs per row), so every one of
them moves rows in Arrow batches and none of the built-in operators is
written on top of them.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType


@dataclass(frozen=True)
class Tagged:
    """A generator output sent to the named output ``tag``."""

    tag: str
    value: Any


def udf_scalar(fn: Callable[..., Any], return_type: DataType | str, **constants: Any):
    """Wrap a callable (with constant keyword arguments) as an Arrow-batched UDF.

    Use the result as a column (a map) or inside ``where`` (a predicate).
    """

    def call(*args):
        return fn(*args, **constants)

    return F.udf(call, return_type, useArrow=True)


def _arrow_type(dtype: DataType):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dtype)


def udtf_generator(
    df: DataFrame,
    fn: Callable[..., Iterable[Any]],
    inputs: list[str],
    schema: StructType | str,
    tag: str | None = "tag",
    main_tag: str = "main",
    **constants: Any,
) -> DataFrame:
    """Run a generator per row; each yielded item becomes an output row.

    Items are tuples (or single values) matching ``schema``; an item wrapped
    in ``Tagged`` goes to that output, anything else to ``main_tag``. With
    ``tag`` set, the output carries the tag column first.
    """
    import pyarrow as pa

    if isinstance(schema, str):
        schema = DataType.fromDDL(schema)
    names = [f.name for f in schema.fields]
    types = [_arrow_type(f.dataType) for f in schema.fields]
    out_schema = StructType(([] if tag is None else [StructField(tag, StringType())]) + list(schema.fields))

    def run(batches):
        for batch in batches:
            cols = [batch.column(c).to_pylist() for c in inputs]
            tags, rows = [], []
            for args in zip(*cols):
                for item in fn(*args, **constants):
                    t = main_tag
                    if isinstance(item, Tagged):
                        t, item = item.tag, item.value
                    if not isinstance(item, tuple):
                        item = (item,)
                    tags.append(t)
                    rows.append(item)
            arrays = [pa.array([r[i] for r in rows], types[i]) for i in range(len(names))]
            if tag is not None:
                arrays.insert(0, pa.array(tags, pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=([tag] if tag else []) + names)

    return df.select(*inputs).mapInArrow(run, out_schema)


def udf_with_resource(
    df: DataFrame,
    open_resource: Callable[[], Any],
    fn: Callable[..., Any],
    inputs: list[str],
    out: str,
    return_type: DataType | str,
    close_resource: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Apply ``fn(resource, *row)`` to every row, opening the resource once per
    task and closing it when the task ends, also when it fails.

    The output keeps the input columns and adds ``out``.
    """
    import pyarrow as pa

    if isinstance(return_type, str):
        return_type = DataType.fromDDL(return_type)
    out_type = _arrow_type(return_type)
    out_schema = StructType(df.schema.fields + [StructField(out, return_type)])

    def run(batches):
        resource = open_resource()
        try:
            for batch in batches:
                cols = [batch.column(c).to_pylist() for c in inputs]
                values = [fn(resource, *args) for args in zip(*cols)]
                yield pa.RecordBatch.from_arrays(
                    list(batch.columns) + [pa.array(values, out_type)],
                    names=list(batch.schema.names) + [out],
                )
        finally:
            if close_resource is not None:
                close_resource(resource)

    return df.mapInArrow(run, out_schema)


class CombineFn:
    """A user aggregate: create, add, merge and finish partial accumulators."""

    def create_accumulator(self) -> Any:
        raise NotImplementedError

    def add_input(self, accumulator: Any, value: Any) -> Any:
        raise NotImplementedError

    def merge_accumulators(self, accumulators: Iterable[Any]) -> Any:
        raise NotImplementedError

    def extract_output(self, accumulator: Any) -> Any:
        raise NotImplementedError


def udaf_mergeable(
    df: DataFrame,
    key: str,
    value: Column | str,
    combine: CombineFn,
    return_type: DataType | str,
    out: str = "result",
    held_keys: int = 100_000,
) -> DataFrame:
    """Aggregate per key (compared as text) with a user ``CombineFn``, combining
    partially first.

    Every task folds its rows into one accumulator per key (the partial
    step); only the pickled accumulators are shuffled, so a hot key sends
    one accumulator per task, not its rows. A task that holds ``held_keys``
    accumulators sends them on and starts anew. A grouped step merges the
    accumulators of each key and extracts the output.
    """
    import pandas as pd
    import pyarrow as pa

    if isinstance(return_type, str):
        return_type = DataType.fromDDL(return_type)
    value_col = F.col(value) if isinstance(value, str) else value
    slim = df.select(F.col(key).cast("string").alias("_key"), value_col.alias("_value"))

    def partial(batches):
        accs: dict[Any, Any] = {}

        def sent() -> pa.RecordBatch:
            keys, packed = list(accs), [pickle.dumps(a) for a in accs.values()]
            accs.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(packed, pa.binary())], names=["_key", "_acc"])

        for batch in batches:
            for k, v in zip(batch.column("_key").to_pylist(), batch.column("_value").to_pylist()):
                acc = accs.get(k)
                if acc is None and k not in accs:
                    acc = combine.create_accumulator()
                accs[k] = combine.add_input(acc, v)
            if len(accs) >= held_keys:
                yield sent()
        yield sent()

    partials = slim.mapInArrow(partial, "_key string, _acc binary")
    out_struct = StructType([StructField(key, StringType()), StructField(out, return_type)])

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = combine.merge_accumulators([pickle.loads(a) for a in pdf["_acc"]])
        return pd.DataFrame({key: [pdf["_key"].iloc[0]], out: [combine.extract_output(merged)]})

    return partials.groupBy("_key").applyInPandas(finish, out_struct)
