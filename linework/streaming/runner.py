"""Running streaming queries to completion and keeping keyed results.

``run_until_caught_up`` starts a query with ``trigger(availableNow=True)``:
it processes everything present at start, in as many micro-batches as the
source limits allow, records progress in its checkpoint and stops. Run it
again later and it resumes from the checkpoint, reading only new files.

Keyed results (windows, per-message rows, current conditions) live in a
``KeyedTable``: ``foreachBatch`` writes the changed rows of each micro-batch, and
every few batches all changes are merged into a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linework.session import hadoop_path

BATCH_COLUMN = "batch"


def run_until_caught_up(writer: DataStreamWriter, checkpoint_dir: str, path: str | None = None,
                        timeout_seconds: float | None = None) -> StreamingQuery:
    """Start a writer with an available-now trigger and wait until its input is consumed.

    ``timeout_seconds`` sets a limit; without it the query takes the time it needs.
    """
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    query = writer.start(path) if path is not None else writer.start()
    finished = query.awaitTermination() if timeout_seconds is None else query.awaitTermination(timeout_seconds)
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query did not catch up within {timeout_seconds} s")
    if query.exception() is not None:
        raise query.exception()
    return query


class KeyedTable:
    """A table with one row per key that a stream keeps up to date.

    ``changes/batch=<id>`` holds the changed rows of a micro-batch, overwritten
    when the batch is replayed after a failure. Every ``compact_every`` batches
    the last snapshot and the changes since are merged into
    ``snapshots/batch=<id>``, so a read never goes through the whole history.

    Of the rows of one key the one with the greatest ``newest`` columns counts,
    by default that of the latest batch. What a snapshot has replaced is deleted one snapshot
    later, as far as this object wrote it; other folders stay.
    """

    def __init__(self, folder: str, keys: list[str], newest: list[str] | None = None, compact_every: int = 20):
        self.folder, self.keys, self.newest, self.compact_every = folder.rstrip("/"), keys, newest or [BATCH_COLUMN], compact_every
        self._written: list[tuple[int, str]] = []

    def _batches(self, spark: SparkSession, kind: str) -> list[int]:
        """Ids of the completely written batches of ``changes`` or ``snapshots``."""
        fs, path = hadoop_path(spark, f"{self.folder}/{kind}")
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        whole = [n for n in names if n.startswith(f"{BATCH_COLUMN}=") and fs.exists(hadoop_path(spark, f"{self.folder}/{kind}/{n}/_SUCCESS")[1])]
        return sorted(int(n.split("=")[1]) for n in whole)

    def _store(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{self.folder}/{kind}/{BATCH_COLUMN}={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        self._written.append((batch_id, path))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the changed rows of a micro-batch; a function for ``foreachBatch``."""
        spark = batch.sparkSession
        self._store(batch, "changes", batch_id)
        if (batch_id + 1) % self.compact_every:
            return
        before = [b for b in self._batches(spark, "snapshots") if b < batch_id]
        self._store(self._merged(spark, before), "snapshots", batch_id)
        if before:
            replaced = [(b, path) for b, path in self._written if b < before[-1] or (b == before[-1] and "/changes/" in path)]
            for item in replaced:
                fs, path = hadoop_path(spark, item[1])
                fs.delete(path, True)
                self._written.remove(item)

    def _merged(self, spark: SparkSession, snapshots: list[int]) -> DataFrame:
        last = snapshots[-1:]
        parts = [("snapshots", last), ("changes", [b for b in self._batches(spark, "changes") if not last or b > last[0]])]
        tables = [
            spark.read.option("basePath", f"{self.folder}/{kind}").parquet(*(f"{self.folder}/{kind}/{BATCH_COLUMN}={b}" for b in ids))
            for kind, ids in parts if ids
        ]
        if not tables:
            raise FileNotFoundError(f"{self.folder} holds no batches yet")
        rows = tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])
        values = [c for c in rows.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.struct(*self.newest)).alias("_row"))
        return latest.select(*self.keys, "_row.*")

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key, as of the newest complete micro-batch."""
        return self._merged(spark, self._batches(spark, "snapshots"))
