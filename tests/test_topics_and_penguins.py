import csv
from collections import defaultdict

from pyspark.sql import functions as F

from comparing import assert_same_rows, duck
from linework.plans import penguins, topics
from linework.sources.csv import csv_fields


def test_late_messages_match_sql(spark, sf):
    msgs = spark.read.parquet(f"{sf}/topic_messages.parquet")
    expected = duck(sf, "topic_messages").sql(topics.TOPIC_LATE_MESSAGES_SQL).fetchall()
    assert_same_rows(topics.late_messages(msgs), expected)


def test_distinct_message_estimates(spark, sf):
    msgs = spark.read.parquet(f"{sf}/topic_messages.parquet")
    exact = {r.topic: r.n for r in msgs.groupBy("topic").agg(F.count_distinct("message_id").alias("n")).collect()}
    got = topics.approx_distinct_messages_per_topic(msgs).collect()
    assert {r.topic for r in got} == set(exact)
    for r in got:
        assert abs(r.messages_estimate - exact[r.topic]) <= 0.02 * exact[r.topic]


def test_road_obs_readings_one_per_message(spark, sf):
    msgs = spark.read.parquet(f"{sf}/topic_messages.parquet")
    readings = topics.road_obs_readings(msgs)
    dead = topics.road_obs_dead_letters(msgs)
    ids = msgs.where(F.col("topic") == "road-obs").select("message_id").distinct().count()
    assert readings.count() + dead.count() == ids
    assert readings.select("message_id").distinct().count() == readings.count()


def test_csv_fields_quoting(spark):
    # Made-up CSV lines: empty fields, quoted commas, doubled quotes, short rows.
    cases = [("a,,b", ["a", "", "b"]), ("", [""]), (',"x, y","q""z"', ["", "x, y", 'q"z']), ("1,2,", ["1", "2", ""])]
    df = spark.createDataFrame([(x,) for x, _ in cases], "line string")
    got = [r.f for r in df.select(csv_fields(F.col("line")).alias("f")).collect()]
    assert got == [e for _, e in cases]


def test_bind_by_header_matches_python_csv(spark, sf):
    lines = spark.read.parquet(f"{sf}/penguin_lines.parquet")
    files = defaultdict(dict)
    for r in lines.collect():
        files[r.path].setdefault(r.line_no, []).append(r.line)
    expected = []
    for path, by_no in files.items():
        names = [n.strip() for n in by_no[1][0].split(",")]
        for no, copies in by_no.items():
            if no == 1:
                continue
            for line in copies:
                f = next(csv.reader([line])) if line else [""]
                row = {n: (f[i] if i < len(f) else None) for i, n in enumerate(names)}
                expected.append((path, no, *[row.get(c) for c in penguins.COLUMNS]))
    assert_same_rows(penguins.load_measurements(lines), expected)


def test_reordered_headers_bind_by_name(spark):
    # Made-up files: the same row under two header orders.
    rows = [("a", 1, "species,body_mass_g"), ("a", 2, "1,0.5"), ("b", 1, "body_mass_g, species,island"),
            ("b", 2, '0.5,1,"Isla ""X"""'), ("b", 3, "0.7")]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    got = {(r.path, r.line_no): (r.species, r.body_mass_g, r.island) for r in penguins.load_measurements(df).collect()}
    assert got == {("a", 2): ("1", "0.5", None), ("b", 2): ("1", "0.5", 'Isla "X"'), ("b", 3): (None, "0.7", None)}


def test_means_typed_and_classifier(spark, sf):
    rows = penguins.load_measurements(spark.read.parquet(f"{sf}/penguin_lines.parquet"))
    means = {r.species: r for r in penguins.species_measure_means(rows).collect()}
    assert set(means) >= {"0", "1", "2"}
    typed = penguins.typed_measurements(rows)
    untyped = penguins.untyped_measurements(rows)
    assert typed.count() + untyped.count() == rows.count()
    predictions, accuracy = penguins.species_classifier(rows, evaluate=True)
    assert accuracy >= 0.9
    assert predictions.select("predicted_species").distinct().count() <= 3


def test_header_inventory_law(spark, sf):
    lines = spark.read.parquet(f"{sf}/penguin_lines.parquet")
    inv = penguins.csv_header_inventory(lines).collect()
    assert sum(r.files for r in inv) == lines.select("path").distinct().count()


def test_accuracy_row(spark, sf):
    rows = penguins.load_measurements(spark.read.parquet(f"{sf}/penguin_lines.parquet"))
    row = penguins.classifier_accuracy(rows).collect()[0]
    assert row.held_out_rows > 0 and row.correct <= row.held_out_rows
    assert row.accuracy >= 0.9


def test_redelivery_report_matches_sql(spark, odd):
    msgs = spark.read.parquet(f"{odd}/topic_messages.parquet")
    expected = duck(odd, "topic_messages").sql(topics.TOPIC_REDELIVERY_REPORT_SQL).fetchall()
    report = topics.redelivery_report(msgs)
    assert_same_rows(report, expected)
    assert sum(r.deliveries for r in report.collect()) == msgs.count()


def test_redelivery_report_example(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1, 10, 0, 0)
    # Made-up deliveries: m1 once, m2 redelivered, m3 delivered twice identically.
    rows = [("m1", "a", t, 1, None, "x"), ("m2", "a", t, 1, None, "y"), ("m2", "a", t, 2, None, "y"),
            ("m3", "a", t, 1, None, "z"), ("m3", "a", t, 1, None, "z")]
    df = spark.createDataFrame(rows, "message_id string, topic string, publish_time timestamp_ntz, "
                                     "delivery_attempt int, ordering_key string, payload string")
    got = topics.redelivery_report(df).collect()
    assert [(r.messages, r.deliveries, r.redelivered_messages, r.duplicate_rows) for r in got] == [(3, 5, 1, 1)]
