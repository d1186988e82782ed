"""Measurement-file jobs: header inventory, loading by header, typing with a
quarantine, per-species means and a species classifier.

The CSV files carry a species label (0, 1 or 2) and four measures scaled to
0..1; headers name the columns of their own file and may reorder them or
add ``island`` and ``sex``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.numbers import parse_decimal_text
from linework.sources.csv import bind_csv_lines, header_names

MEASURES = ["culmen_length_mm", "culmen_depth_mm", "flipper_length_mm", "body_mass_g"]
COLUMNS = ["species", *MEASURES, "island", "sex"]
SPECIES = ["0", "1", "2"]


def csv_header_inventory(lines: DataFrame) -> DataFrame:
    """(columns, files): each distinct header layout (order matters) and how many
    distinct files use it. Headers are the stored line 1 of each file."""
    headers = lines.where(F.col("line_no") == 1).select("path", header_names(F.col("line")).alias("columns"))
    return headers.groupBy("columns").agg(F.count_distinct("path").alias("files"))


def load_measurements(lines: DataFrame) -> DataFrame:
    """(path, line_no, species, measures..., island, sex), all text, bound by header."""
    return bind_csv_lines(lines, header_line_no=1, columns=COLUMNS)


def _with_numbers(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f"_{m}": parse_decimal_text(F.col(m)) for m in MEASURES})


def species_measure_means(rows: DataFrame) -> DataFrame:
    """Per species label: row count and the mean of each measure over rows
    where it reads as a number (NULL when none do)."""
    labelled = _with_numbers(rows.where(F.col("species").isNotNull() & (F.col("species") != "")))
    return labelled.groupBy("species").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(f"_{m}").alias(f"mean_{m}") for m in MEASURES]
    )


def _measured(rows: DataFrame) -> DataFrame:
    numbered = _with_numbers(rows)
    cond = None
    for m in MEASURES:
        c = F.col(f"_{m}").isNotNull()
        cond = c if cond is None else cond & c
    return numbered.withColumn("_measured", cond)


def typed_measurements(rows: DataFrame) -> DataFrame:
    """Rows with a species of 0, 1 or 2 and four numeric measures, typed."""
    m = _measured(rows)
    kept = m.where(F.col("species").isin(*SPECIES) & F.col("_measured"))
    return kept.select(
        "path", "line_no", F.col("species").cast("int").alias("species"),
        *[F.col(f"_{x}").alias(x) for x in MEASURES],
        F.when(F.col("island") != "", F.col("island")).alias("island"),
        F.when(F.col("sex") != "", F.col("sex")).alias("sex"),
    )


def untyped_measurements(rows: DataFrame) -> DataFrame:
    """Rows that cannot be typed, with the reason."""
    m = _measured(rows)
    reason = (
        F.when(~F.coalesce(F.col("species").isin(*SPECIES), F.lit(False)), F.lit("species not 0, 1 or 2"))
        .when(~F.col("_measured"), F.lit("measure not a number"))
    )
    return m.select("path", "line_no", *COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def run_typed_measurements(rows: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the typed rows as a Parquet table and the rest to a quarantine."""
    untyped_measurements(rows).write.mode("overwrite").parquet(quarantine_dir)
    typed_measurements(rows).write.mode("overwrite").parquet(table_dir)
    return rows.sparkSession.read.parquet(table_dir)


def _labelled_split(rows: DataFrame, seed: int):
    from pyspark.ml.feature import VectorAssembler

    measured = _measured(rows).where(F.col("_measured")).select(
        "path", "line_no", "species", *[F.col(f"_{m}").alias(m) for m in MEASURES]
    )
    assembled = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(measured)
    bucket = F.pmod(F.xxhash64("path", "line_no", F.lit(seed)), F.lit(1000)) / F.lit(1000.0)
    labelled = assembled.where(F.col("species").isin(*SPECIES)).withColumns(
        {"label": F.col("species").cast("double"), "_bucket": bucket}
    )
    return assembled, labelled


def _fit(labelled: DataFrame, holdout_fraction: float):
    from pyspark.ml.classification import NaiveBayes

    return NaiveBayes(modelType="gaussian").fit(labelled.where(F.col("_bucket") >= holdout_fraction))


def classifier_accuracy(rows: DataFrame, holdout_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """One row: held-out labelled rows, how many get their own label, and the share."""
    _, labelled = _labelled_split(rows, seed)
    model = _fit(labelled, holdout_fraction)
    held = model.transform(labelled.where(F.col("_bucket") < holdout_fraction))
    return held.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.coalesce(F.sum((F.col("prediction") == F.col("label")).cast("bigint")), F.lit(0)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("held_out_rows"))


def species_classifier(rows: DataFrame, holdout_fraction: float = 0.2, seed: int = 7,
                       evaluate: bool = False):
    """Train a Gaussian naive Bayes model on labelled measured rows and predict a
    species for every measured row.

    Training is one aggregation pass (per-class means and variances of the
    four measures), so it scales like a group-by. Rows are split into
    training and held-out sets by a hash of (path, line_no), stable across
    runs and partitionings. Returns (predictions, held_out_accuracy);
    predictions are (path, line_no, predicted_species) and the accuracy is
    computed only when ``evaluate`` is set (otherwise None).
    """
    assembled, labelled = _labelled_split(rows, seed)
    model = _fit(labelled, holdout_fraction)
    accuracy = None
    if evaluate:
        accuracy = classifier_accuracy(rows, holdout_fraction, seed).collect()[0]["accuracy"]
    predictions = model.transform(assembled).select(
        "path", "line_no", F.col("prediction").cast("int").cast("string").alias("predicted_species")
    )
    return predictions, accuracy
