"""Table jobs: each takes (spark, tables_dir) and reads its inputs from
``<tables_dir>/<table>.parquet``, runs one library job and returns the
result. Jobs that write outputs put them in fresh folders under the
session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.plans import packages
from linework.session import new_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def package_prefix_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses of every imported package prefix across all source lines."""
    return packages.package_prefix_counts(read_table(spark, tables_dir, "code_lines"))


def import_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The imported name of every import line."""
    return packages.import_statements(read_table(spark, tables_dir, "code_lines"))


def package_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which package imports from which other one, and in how many files."""
    return packages.package_dependencies(read_table(spark, tables_dir, "code_lines"))


def package_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the source tree rests on each package."""
    return packages.package_importance(read_table(spark, tables_dir, "code_lines"))


def packages_needing_help(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages that are imported often and full of lines marked as still to do."""
    return packages.packages_needing_help(read_table(spark, tables_dir, "code_lines"))


def source_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a word index of the source lines and read it back."""
    folder = new_work_dir(spark, "word-index")
    packages.write_word_index(read_table(spark, tables_dir, "code_lines"), folder)
    return packages.read_word_index(spark, folder)


def approx_top_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated five most used package prefixes, one bounded-memory pass."""
    return packages.approx_top_packages(read_table(spark, tables_dir, "code_lines"), k=5, epsilon=0.001)


# ---- number lines -------------------------------------------------------

def route_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route parsed number lines to even/odd/main/all text outputs; rejected lines
    go to a quarantine. Returns (tag, value) as written."""
    from linework.plans import numbers

    return numbers.run_route_numbers(
        read_table(spark, tables_dir, "number_lines"),
        new_work_dir(spark, "route-numbers"), new_work_dir(spark, "route-numbers-rejected"),
    )


def number_route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values and total per routed output."""
    from linework.plans import numbers

    lines = read_table(spark, tables_dir, "number_lines")
    return numbers.number_route_summary(numbers.route_numbers(numbers.accepted_numbers(lines)))


def parse_integer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64-bit integers of the number lines; other lines go to a quarantine."""
    from linework.plans import numbers

    return numbers.run_parse_integer_lines(
        read_table(spark, tables_dir, "number_lines"), new_work_dir(spark, "integer-rejects")
    )


def weighted_even_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3.7 times the sum of x copies of every positive even x."""
    from linework.plans import numbers

    return numbers.weighted_even_sum(numbers.accepted_numbers(read_table(spark, tables_dir, "number_lines")))


def write_text_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the number lines as named shards and read them back."""
    from linework.plans import numbers

    return numbers.run_write_text_shards(
        read_table(spark, tables_dir, "number_lines"), new_work_dir(spark, "text-shards")
    )


def write_batched_line_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the number lines into files of exactly two lines."""
    from linework.plans import numbers

    written = numbers.run_write_batched_line_files(
        read_table(spark, tables_dir, "number_lines"), new_work_dir(spark, "batch-files"), size=2
    )
    return written.withColumn("batch_file", F.substring_index("batch_file", "/", -1))


# ---- keyed records ------------------------------------------------------

def group_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import keyed

    return keyed.group_by_key(read_table(spark, tables_dir, "keyed_records"))


def count_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import keyed

    return keyed.count_per_key(read_table(spark, tables_dir, "keyed_records"))


def concat_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import keyed

    return keyed.concat_per_key(read_table(spark, tables_dir, "keyed_records"))


def append_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import keyed

    return keyed.append_per_key(read_table(spark, tables_dir, "keyed_records"))


def group_into_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's record ids in batches of at most 4."""
    from linework.plans import keyed

    return keyed.group_into_batches(read_table(spark, tables_dir, "keyed_records"), 4)


def drop_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value of every keyed record, without its key."""
    from linework.operators.transforms import drop_keys as values_only

    return values_only(read_table(spark, tables_dir, "keyed_records").select("key", "value"))


def expand_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every almanac row id n expanded to the values 0..n-1."""
    from linework.operators.transforms import expand_range as expand

    ids = read_table(spark, tables_dir, "moon_phases").select("id")
    return expand(ids, "id").select("value")


# ---- sensor logs --------------------------------------------------------

def _sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_lines")


def sensor_log_parse_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings; malformed lines go to a quarantine with a reason."""
    from linework.plans import sensors

    return sensors.run_parse_validate(_sensor_lines(spark, tables_dir), new_work_dir(spark, "sensor-rejects"))


def sensor_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import sensors

    return sensors.line_dedup(sensors.valid_readings(_sensor_lines(spark, tables_dir)))


def sensor_readings_per_sensor_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import sensors

    return sensors.readings_per_sensor_day(sensors.valid_readings(_sensor_lines(spark, tables_dir)))


def sensor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's sessions between silences of more than half an hour."""
    from linework.plans import sensors

    return sensors.sensor_sessions(sensors.valid_readings(_sensor_lines(spark, tables_dir)))


def freeway_speed_vs_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each freeway direction's hourly speed beside its usual speed at that hour."""
    from linework.plans import sensors

    return sensors.speed_vs_usual(sensors.valid_readings(_sensor_lines(spark, tables_dir)))


def sensor_log_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All log lines written as one set of text files per freeway, and read back."""
    from linework.plans import sensors

    return sensors.run_log_split(_sensor_lines(spark, tables_dir), new_work_dir(spark, "log-split"))


def sensor_replay_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import sensors

    return sensors.replay_schedule(_sensor_lines(spark, tables_dir), speed=60.0)


def sensor_replay_due_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import sensors

    return sensors.replay_due_batches(sensors.replay_schedule(_sensor_lines(spark, tables_dir), speed=60.0))


def sensor_out_of_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import sensors

    return sensors.out_of_order_lines(_sensor_lines(spark, tables_dir))


def sensor_file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import sensors

    return sensors.file_quality_report(_sensor_lines(spark, tables_dir))


def approx_distinct_sensors_per_freeway(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import sensors

    return sensors.approx_distinct_sensors_per_freeway(sensors.valid_readings(_sensor_lines(spark, tables_dir)))


def approx_speed_quantiles_per_freeway(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import sensors

    return sensors.approx_speed_quantiles_per_freeway(sensors.valid_readings(_sensor_lines(spark, tables_dir)))


# ---- topic messages -----------------------------------------------------

def topic_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import topics

    return topics.late_messages(read_table(spark, tables_dir, "topic_messages"))


def alert_speed_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each freeway alert with the readings of the hour before it; unreadable alerts are set aside."""
    from linework.plans import sensors, topics

    return topics.run_alert_speed_context(
        read_table(spark, tables_dir, "topic_messages"), sensors.valid_readings(_sensor_lines(spark, tables_dir)),
        new_work_dir(spark, "unread-alerts"),
    )


def approx_distinct_messages_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import topics

    return topics.approx_distinct_messages_per_topic(read_table(spark, tables_dir, "topic_messages"))


def road_obs_payload_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the road-observation topic, bad payloads dead-lettered."""
    from linework.plans import topics

    return topics.run_road_obs_payload_readings(
        read_table(spark, tables_dir, "topic_messages"), new_work_dir(spark, "road-obs-dead-letters")
    )


# ---- measurement files --------------------------------------------------

def _measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import penguins

    return penguins.load_measurements(read_table(spark, tables_dir, "penguin_lines"))


def csv_header_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import penguins

    return penguins.csv_header_inventory(read_table(spark, tables_dir, "penguin_lines"))


def penguin_species_measure_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import penguins

    return penguins.species_measure_means(_measurements(spark, tables_dir))


def penguin_measures_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, labelled measurement rows written as a table; the rest quarantined."""
    from linework.plans import penguins

    return penguins.run_typed_measurements(
        _measurements(spark, tables_dir), new_work_dir(spark, "penguins-typed"),
        new_work_dir(spark, "penguins-rejected"),
    )


def penguin_species_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted species for every measured row (Gaussian naive Bayes)."""
    from linework.plans import penguins

    predictions, _ = penguins.species_classifier(_measurements(spark, tables_dir))
    return predictions


# ---- user callbacks -----------------------------------------------------

def udf_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indentation width of every indented source line (user callable, tab width 4)."""
    from linework.plans import callbacks

    return callbacks.indentation(read_table(spark, tables_dir, "code_lines"), tab_width=4)


def udtf_generator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers, quoted texts and comments of every source line, through a user generator."""
    from linework.plans import callbacks

    return callbacks.source_literals(read_table(spark, tables_dir, "code_lines"))


def udf_with_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical phase names looked up in a per-task SQLite resource."""
    from linework.plans import callbacks

    return callbacks.canonical_phases(read_table(spark, tables_dir, "moon_phases"))


def udaf_mergeable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and max of record ids per key with a mergeable user aggregate."""
    from linework.plans import callbacks

    return callbacks.record_id_stats(read_table(spark, tables_dir, "keyed_records"))


def composite_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse-then-route applied to the number lines as one reusable transform."""
    from linework.plans import callbacks

    return read_table(spark, tables_dir, "number_lines").transform(callbacks.parse_and_route)


def values_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored phase counts joined to a literal table of the four quarter phases."""
    from linework.plans import callbacks

    return callbacks.phase_counts_in_order(spark, read_table(spark, tables_dir, "moon_phases"))


# ---- building blocks on the tables ---------------------------------------

def _numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans import numbers

    return numbers.accepted_numbers(read_table(spark, tables_dir, "number_lines"))


def map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(value, scaled): every parsed number with its value times 3.7."""
    from linework.operators.transforms import map_rows as apply_map

    return apply_map(_numbers(spark, tables_dir).select("value"), scaled=F.col("value") * F.lit(3.7))


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(value): the parsed numbers that are even."""
    from linework.operators.transforms import filter_rows as keep

    return keep(_numbers(spark, tables_dir).select("value"), F.pmod("value", F.lit(2)) == 0)


def repeat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(value): every almanac row id n repeated n times (none for n <= 0)."""
    from linework.operators.transforms import repeat_rows as repeat

    return repeat(read_table(spark, tables_dir, "moon_phases").select("id"), "id").select("value")


def with_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, value): every parsed number keyed by its parity label."""
    from linework.functions.numbers import parity_tag
    from linework.operators.transforms import with_keys as key_by

    return key_by(_numbers(spark, tables_dir).select("value"), parity_tag(F.col("value"))).select("key", "value")


def global_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(total): the sum of all parsed numbers, 0 when there are none."""
    from linework.operators.aggregates import global_sum as total

    return total(_numbers(spark, tables_dir), "value")


def sum_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, total): the sum of the parsed numbers of each number file."""
    from linework.operators.aggregates import sum_per_key as per_key

    return per_key(_numbers(spark, tables_dir), "path", "value")


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(value): the even output and the odd output of the routed numbers, as one bag."""
    from linework.operators.transforms import select_tag, union_all as union
    from linework.plans import numbers

    routed = numbers.route_numbers(_numbers(spark, tables_dir)).where(F.col("tag") != "all")
    return union(select_tag(routed, "even"), select_tag(routed, "odd"))


def keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, line_no, term): one row per source line and listed keyword it contains."""
    from linework.functions.text import keyword_hits as hits

    lines = read_table(spark, tables_dir, "code_lines")
    return lines.select("path", "line_no", F.explode(hits(F.col("line"), ["import", "static"])).alias("term"))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_name, line_no, event_time): the first field of every data line as a time."""
    from linework.functions.events import leading_event_time

    lines = read_table(spark, tables_dir, "sensor_lines").where(F.col("line_no") >= 1)
    return lines.select("file_name", "line_no", leading_event_time(F.col("line")).alias("event_time"))


def format_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line): each package prefix count rendered as a JSON text line."""
    from linework.functions.text import format_record
    from linework.plans import packages as pk

    counts = pk.package_prefix_counts(read_table(spark, tables_dir, "code_lines"))
    return counts.select(format_record("package", "uses").alias("line"))


def penguin_species_classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(held_out_rows, correct, accuracy): the classifier judged on rows held out
    from its training, so its quality is a value that can be checked."""
    from linework.plans import penguins

    return penguins.classifier_accuracy(_measurements(spark, tables_dir))


def topic_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and publish date: messages, deliveries, redelivered messages and duplicate rows."""
    from linework.plans import topics

    return topics.redelivery_report(read_table(spark, tables_dir, "topic_messages"))


# ---- merged logs, forecasts and exported databases ----------------------

def sensor_log_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sensor logs as one log in order of time, with each line's position."""
    from linework.plans import sensors

    return sensors.run_log_merge(
        read_table(spark, tables_dir, "sensor_lines"), new_work_dir(spark, "merged-log"), new_work_dir(spark, "merged-log-unreadable")
    )


def freeway_speed_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed to expect on each freeway direction in every hour of the coming week."""
    from linework.plans import sensors

    return sensors.speed_forecast(sensors.valid_readings(read_table(spark, tables_dir, "sensor_lines")))


def almanac_database_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Almanac rows written as SQLite databases, read back from them."""
    from linework.plans import almanac

    return almanac.run_database_export(
        read_table(spark, tables_dir, "moon_phases"), new_work_dir(spark, "almanac-export"), new_work_dir(spark, "almanac-undated")
    )
