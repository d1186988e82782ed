"""Plan shape checks for the jobs whose plans matter at scale."""

from linework.plans import keyed, packages, penguins, sensors, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_sort_aggregation_over_whole_inputs(spark, sf):
    sensor_lines = spark.read.parquet(f"{sf}/sensor_lines.parquet")
    messages = spark.read.parquet(f"{sf}/topic_messages.parquet")
    for df in [sensors.file_quality_report(sensor_lines), sensors.line_dedup(sensors.valid_readings(sensor_lines)),
               topics.road_obs_readings(messages)]:
        assert "SortAggregate" not in _plan(df)


def test_csv_fields_split_once(spark, sf):
    rows = penguins.load_measurements(spark.read.parquet(f"{sf}/penguin_lines.parquet"))
    assert _plan(penguins.typed_measurements(rows)).count("regexp_extract_all") == 1


def test_sensor_validity_is_one_pattern_per_row(spark, sf):
    lines = spark.read.parquet(f"{sf}/sensor_lines.parquet")
    plan = _plan(sensors.valid_readings(lines))
    filters = [ln for ln in plan.splitlines() if "Filter (" in ln and "FileScan" not in ln]
    assert sum(ln.count("RLIKE") for ln in filters) == 1 and "Python" not in plan


def test_column_jobs_have_no_python_and_prune_columns(spark, sf):
    code = spark.read.parquet(f"{sf}/code_lines.parquet")
    plan = _plan(packages.package_prefix_counts(code))
    assert "Python" not in plan and "ReadSchema: struct<line:string>" in plan
    assert "StringStartsWith(line,import)" in plan
    records = spark.read.parquet(f"{sf}/keyed_records.parquet")
    assert "Python" not in _plan(keyed.group_into_batches(records, 4))


def test_quality_report_joins_on_window_keys(spark, sf):
    lines = spark.read.parquet(f"{sf}/sensor_lines.parquet")
    plan = _plan(sensors.file_quality_report(lines))
    # The per-chunk table is joined on (file_name, _chunk), the window's keys.
    assert "Window" in plan and "_chunk" in plan
