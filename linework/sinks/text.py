"""Text sinks: named shards, tagged file sets, exact-size batch files, fan-out.

Shards are written by Spark's own committer (task attempts write to a
staging area and only committed files appear), then given their final
``<prefix>-NNNNN-of-MMMMM<suffix>`` names with file-system renames, many at a time.

Exact-size batch files cannot come from Spark's writer (it cuts files per
task, not per row count), so each batch is written by the task that owns
it, under a name derived from its batch id. A retried task rewrites the
same names, so a lost executor cannot leave duplicates behind. Millions of
files in one folder slow every writer down, so neighbouring batches get
folders of their own, each filled by one task.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators.aggregates import assign_batches
from linework.session import hadoop_path, local_path

RENAMES_AT_ONCE = 32
#: Batch files that share a folder at most, and their lines together unless one batch has more.
FOLDER_FILES, FOLDER_LINES = 2_000, 1_000_000


def write_text_shards(df: DataFrame, folder: str, prefix: str = "part", suffix: str = ".txt",
                      num_shards: int | None = None) -> list[str]:
    """Write a one-column string DataFrame as text shards, replacing ``folder``.

    Each row becomes one line (LF-terminated); a NULL row becomes an empty
    line. Shards are named ``<prefix>-NNNNN-of-MMMMM<suffix>``. Returns the
    shard names.
    """
    spark = df.sparkSession
    col = df.columns[0]
    out = df.select(F.coalesce(F.col(col).cast("string"), F.lit("")).alias("value"))
    if num_shards is not None:
        out = out.repartition(num_shards)
    out.write.mode("overwrite").option("lineSep", "\n").text(folder)

    return _name_shards(spark, {folder.rstrip("/"): (prefix, suffix)})[folder.rstrip("/")]


def _name_shards(spark: SparkSession, folders: dict[str, tuple[str, str]]) -> dict[str, list[str]]:
    """Give the part files of each folder its prefix and suffix; returns the new names.

    Renaming changes metadata only, but on a remote store each one is a request, so many run at a time.
    """
    moves, names = [], {}
    for folder, (prefix, suffix) in folders.items():
        fs, base = hadoop_path(spark, folder)
        found = [n for n in (st.getPath().getName() for st in fs.listStatus(base)) if n.startswith("part-")]
        parts = sorted(found, key=lambda n: (int(n.split("-")[1]), n))
        digits = max(5, len(str(len(parts))))
        names[folder] = [f"{prefix}-{i:0{digits}d}-of-{len(parts):0{digits}d}{suffix}" for i in range(len(parts))]
        moves += [(f"{folder}/{old}", f"{folder}/{new}") for old, new in zip(parts, names[folder])]

    def move(paths: tuple[str, str]) -> None:
        fs, source = hadoop_path(spark, paths[0])
        if not fs.rename(source, hadoop_path(spark, paths[1])[1]):
            raise OSError(f"{paths[0]} could not be renamed to {paths[1]}")

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        list(pool.map(move, moves))
    return names


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every file in a folder, split on LF only."""
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def write_tagged_text(df: DataFrame, folder: str, value: str, tag: str = "tag",
                      names: dict[str, tuple[str, str]] | Callable[[str], tuple[str, str]] | None = None,
                      gathered: bool = False) -> None:
    """One text file set per tag in a single pass: ``folder/tag=<name>/part-*``.

    Every task writes the tags that it holds, so a tag with most of the rows
    is written by all tasks. With many tags that makes many small files;
    ``gathered`` first brings each tag's rows together, and Spark spreads a tag
    over several tasks if it is larger than its advisory partition size.

    ``names`` gives tags a prefix and suffix of their own; their files are then
    ``<prefix>-NNNNN-of-MMMMM<suffix>``. As a function it names every tag found in the data.
    """
    rows = df.select(F.col(tag), F.coalesce(F.col(value).cast("string"), F.lit("")).alias("value"))
    if gathered:
        rows = rows.hint("rebalance", F.col(tag))
    rows.write.mode("overwrite").option("lineSep", "\n").partitionBy(tag).text(folder)
    if names is None:
        return
    fs, base = hadoop_path(df.sparkSession, folder.rstrip("/"))
    found = [st.getPath().getName() for st in fs.listStatus(base) if st.getPath().getName().startswith(f"{tag}=")]
    tags = {unquote(name.split("=", 1)[1]): f"{folder.rstrip('/')}/{name}" for name in found}
    named = {tags[t]: names(t) if callable(names) else names[t] for t in tags if callable(names) or t in names}
    _name_shards(df.sparkSession, named)


def multi_sink(df: DataFrame, sinks: list[Callable[[DataFrame], object]],
               level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> None:
    """Feed one computed result to several sinks without computing it twice."""
    df.persist(level)
    try:
        for sink in sinks:
            sink(df)
    finally:
        df.unpersist()


def _batch_writer(folder: str, prefix: str, suffix: str):
    import uuid

    import pyarrow as pa
    import pyarrow.fs as pafs

    def write(batches):
        local = local_path(folder)
        if local is not None:
            fs, base = pafs.LocalFileSystem(), local
        else:
            fs, base = pafs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("folder_id", "batch_id", "line"))))
        names, counts = [], []
        # A private temporary name per attempt: a retried or speculative
        # attempt never writes into another attempt's file.
        attempt, made = uuid.uuid4().hex, None
        # rows come sorted by batch, so one file is open at a time
        for (f, b), own in groupby(rows, key=itemgetter(0, 1)):
            count = 0
            home = f"{prefix}-{f:07d}"
            if home != made:
                fs.create_dir(f"{base}/{home}")
                made = home
            file = f"{prefix}-{b:010d}{suffix}"
            tmp = f"{base}/{home}/.{file}.{attempt}.tmp"
            with fs.open_output_stream(tmp, buffer_size=1 << 16) as out:
                for _, _, line in own:
                    out.write(f"{line or ''}\n".encode("utf-8"))
                    count += 1
            fs.move(tmp, f"{base}/{home}/{file}")
            names.append(f"{home}/{file}")
            counts.append(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, type=pa.string()), pa.array(counts, type=pa.int64())],
            names=["batch_file", "line_count"],
        )

    return write


def write_batched_line_files(df: DataFrame, folder: str, size: int, prefix: str = "batch",
                             suffix: str = ".txt", order: list[str] | None = None,
                             rows_per_group: int = 1_000_000) -> DataFrame:
    """Write the ``line`` column into files of exactly ``size`` lines (one shorter at most).

    Rows get global batch numbers (see ``assign_batches``), are shuffled so
    that neighbouring batches sit in one task, and every task writes its batches
    as ``<prefix>-<folder id>/<prefix>-<batch id><suffix>``. The returned (batch_file, line_count)
    manifest names files relative to ``folder`` and is materialised once, so the files are written exactly once.
    """
    spark = df.sparkSession
    fs, base = hadoop_path(spark, folder)
    if fs.exists(base):
        raise FileExistsError(f"{folder} already exists")
    fs.mkdirs(base)
    order = order or ["line"]
    numbered = assign_batches(df.withColumn("_k", F.lit(0)), ["_k"], order, size, rows_per_group)
    files = max(1, min(FOLDER_FILES, FOLDER_LINES // size))
    batches = numbered.select(F.expr(f"batch_id div {files}").alias("folder_id"), "batch_id", "line")
    batches = batches.repartition("folder_id").sortWithinPartitions("batch_id")
    manifest = batches.mapInArrow(_batch_writer(folder, prefix, suffix), "batch_file string, line_count bigint")
    manifest_dir = folder.rstrip("/") + "/_manifest"
    manifest.write.mode("overwrite").parquet(manifest_dir)
    return spark.read.parquet(manifest_dir)
