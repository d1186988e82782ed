from comparing import assert_same_rows
from linework.streaming import topics


def _stage(spark, sf, folder, parts):
    msgs = spark.read.parquet(f"{sf}/topic_messages.parquet")
    chunks = msgs.randomSplit([1.0] * parts, seed=3)
    return msgs, chunks


def test_pull_resumes_without_loss_or_repeats(spark, sf, tmp_path):
    msgs, chunks = _stage(spark, sf, tmp_path, 4)
    src = tmp_path / "src"
    for i, c in enumerate(chunks[:2]):
        c.write.parquet(str(src / f"part{i}"))
    src_glob = str(src / "*")
    out, cp = str(tmp_path / "sub1"), str(tmp_path / "cp1")
    topics.subscriber_pull(spark, src_glob, out, cp, max_files_per_trigger=1)
    first = spark.read.parquet(out).count()
    for i, c in enumerate(chunks[2:], start=2):
        c.write.parquet(str(src / f"part{i}"))
    topics.subscriber_pull(spark, src_glob, out, cp, max_files_per_trigger=1)
    topics.subscriber_pull(spark, src_glob, out, cp)
    assert first < msgs.count()
    assert_same_rows(spark.read.parquet(out), msgs.collect())
    # A second subscriber with its own checkpoint receives everything too.
    topics.subscriber_pull(spark, src_glob, str(tmp_path / "sub2"), str(tmp_path / "cp2"))
    assert spark.read.parquet(str(tmp_path / "sub2")).count() == msgs.count()


def test_dedup_and_hourly_state_survive_restart(spark, sf, tmp_path):
    from pyspark.sql import functions as F

    msgs, chunks = _stage(spark, sf, tmp_path, 3)
    src = tmp_path / "src"
    chunks[0].write.parquet(str(src / "p0"))
    glob = str(src / "*")
    topics.dedup_messages(spark, glob, str(tmp_path / "d"), str(tmp_path / "dcp"))
    topics.hourly_counts(spark, glob, str(tmp_path / "h"), str(tmp_path / "hcp"))
    chunks[1].write.parquet(str(src / "p1"))
    chunks[2].write.parquet(str(src / "p2"))
    topics.dedup_messages(spark, glob, str(tmp_path / "d"), str(tmp_path / "dcp"), max_files_per_trigger=1)
    topics.hourly_counts(spark, glob, str(tmp_path / "h"), str(tmp_path / "hcp"), max_files_per_trigger=1)
    expected = msgs.groupBy("message_id").agg(
        F.max("topic"), F.max("publish_time"), F.max("ordering_key"), F.max("payload"),
        F.count(F.lit(1)), F.max("delivery_attempt")).collect()
    assert_same_rows(topics.deduplicated_table(spark, str(tmp_path / "d")), expected)
    hourly = msgs.groupBy("topic", F.window("publish_time", "1 hour").start).agg(
        F.count_distinct("message_id"), F.count(F.lit(1))).collect()
    assert_same_rows(topics.hourly_results(spark, str(tmp_path / "h")), hourly)


def test_archive_partitions(spark, sf, tmp_path):
    msgs = spark.read.parquet(f"{sf}/topic_messages.parquet")
    msgs.repartition(3).write.parquet(str(tmp_path / "src"))
    topics.archive_partitioned(spark, str(tmp_path / "src"), str(tmp_path / "a"), str(tmp_path / "cp"))
    topics.archive_partitioned(spark, str(tmp_path / "src"), str(tmp_path / "a"), str(tmp_path / "cp"))
    back = topics.read_archive(spark, str(tmp_path / "a"))
    assert back.count() == msgs.count()
    assert {r.topic for r in back.select("topic").distinct().collect()} == {
        r.topic for r in msgs.select("topic").distinct().collect()}
