"""linework: line, record and event processing on Spark DataFrames.

The library reads text lines, CSV files, gzip logs, SQLite databases and
message tables; searches, expands, routes, groups, batches and ranks rows;
writes sharded, tagged or fixed-size text outputs; and moves timestamped
events through checkpointed Structured Streaming queries.

Layout:
    functions/  Column -> Column helpers (parsing, import names, numbers)
    operators/  DataFrame -> DataFrame building blocks (routing, grouping,
                batching, ordering scans, sketches, user callbacks)
    sources/    readers for text, gzip logs, CSV, SQLite and file listings
    sinks/      text shards, exact-size batch files, tagged outputs
    plans/      end-to-end batch jobs over the tables
    streaming/  resumable streaming jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Python tasks (Arrow-batched user code, sketches, SQLite reads) run in
    # worker processes that may not have this package installed; pickling
    # its functions by value makes every task self-contained.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
