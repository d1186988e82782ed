"""Number-line jobs: parse integer lines, route values to tagged outputs,
summarise the outputs and compute the weighted sum of even values.

Input is a DataFrame of lines with ``path``, ``line_no`` and ``line``.
Parsing follows Python ``int`` (see ``linework.functions.numbers``) and is
a pure Column expression, so the whole job is one scan plus, for the
summaries, one partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.numbers import (
    _ASCII_EQUIVALENTS,
    _NON_ASCII_DIGITS,
    integer_reject_reason,
    is_multiple_of,
    parse_integer,
)
from linework.operators.transforms import route_tags
from linework.sinks.text import write_tagged_text

SCALE = 3.7


def parsed_numbers(lines: DataFrame) -> DataFrame:
    """(path, line_no, line, value, reason): value when the line is an integer,
    otherwise the reason it is not."""
    return lines.select(
        "path", "line_no", "line",
        parse_integer(F.col("line")).alias("value"),
        integer_reject_reason(F.col("line")).alias("reason"),
    )


def accepted_numbers(lines: DataFrame) -> DataFrame:
    """(path, line_no, value) for every line that is an integer; repeats kept."""
    return lines.select("path", "line_no", parse_integer(F.col("line")).alias("value")).where(
        F.col("value").isNotNull()
    )


def rejected_numbers(lines: DataFrame) -> DataFrame:
    """(path, line_no, line, reason) for every line that is not an integer."""
    return lines.select(
        "path", "line_no", "line", integer_reject_reason(F.col("line")).alias("reason")
    ).where(F.col("reason").isNotNull())


def route_numbers(numbers: DataFrame, value: str = "value") -> DataFrame:
    """(tag, value): 'even' or 'odd' by parity, 'main' for multiples of ten, and
    'all' for every value. A multiple of ten appears under even, main and all."""
    x = F.col(value)
    routed = route_tags(
        numbers.select(x.alias("value")),
        {
            "even": F.pmod(x, F.lit(2)) == 0,
            "odd": F.pmod(x, F.lit(2)) != 0,
            "main": is_multiple_of(x, 10),
            "all": F.lit(True),
        },
    )
    return routed.select("tag", "value")


def number_route_summary(routed: DataFrame) -> DataFrame:
    """(tag, values, total) per routed output."""
    return routed.groupBy("tag").agg(
        F.count(F.lit(1)).alias("values"), F.sum(F.col("value").cast("decimal(19,0)")).cast("bigint").alias("total")
    )


def weighted_even_sum(numbers: DataFrame, value: str = "value", scale: float = SCALE) -> DataFrame:
    """Keep even values, repeat each x x times (none for x <= 0), scale by ``scale``, sum.

    The repeated copies are never materialised: x copies of scale * x sum
    to scale * x^2, so the job is one scan and one global aggregate. The
    sum of nothing is 0.
    """
    x = F.col(value)
    kept = numbers.where((F.pmod(x, F.lit(2)) == 0) & (x > 0))
    xd = x.cast("double")
    return kept.agg(
        (F.lit(scale) * F.coalesce(F.sum(xd * xd), F.lit(0.0))).alias("total")
    )


def run_route_numbers(lines: DataFrame, output_dir: str, quarantine_dir: str) -> DataFrame:
    """Parse lines, set rejected lines aside and write one text output per tag.

    Outputs: ``output_dir/tag=<even|odd|main|all>/`` text files with one
    value per line, and a Parquet quarantine of (path, line_no, line,
    reason). Returns (tag, value) read back from the written outputs.
    """
    spark = lines.sparkSession
    rejected_numbers(lines).write.mode("overwrite").parquet(quarantine_dir)
    write_tagged_text(route_numbers(accepted_numbers(lines)), output_dir, "value")
    back = spark.read.option("lineSep", "\n").text(output_dir)
    return back.select(F.col("tag").cast("string"), F.col("value").cast("bigint").alias("value"))


def run_parse_integer_lines(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Accepted (path, line_no, value) rows; rejected lines go to a Parquet quarantine."""
    rejected_numbers(lines).write.mode("overwrite").parquet(quarantine_dir)
    return accepted_numbers(lines)


def run_write_text_shards(lines: DataFrame, folder: str, prefix: str = "lines",
                          suffix: str = ".txt") -> DataFrame:
    """Write the lines as named text shards and return the lines read back."""
    from linework.sinks.text import read_text_folder, write_text_shards

    write_text_shards(lines.select("line"), folder, prefix=prefix, suffix=suffix)
    return read_text_folder(lines.sparkSession, folder)


def run_write_batched_line_files(lines: DataFrame, folder: str, size: int = 2,
                                 prefix: str = "batch", suffix: str = ".txt") -> DataFrame:
    """Write lines into files of exactly ``size`` lines; returns (batch_file, line_count)."""
    from linework.sinks.text import write_batched_line_files

    return write_batched_line_files(lines.select("path", "line_no", "line"), folder, size,
                                    prefix=prefix, suffix=suffix, order=["path", "line_no"])


# DuckDB statements used by the tests as independent checks over a
# ``number_lines`` view. They restate Python's int() rules: strip Unicode
# white space, optional sign, digits of any script with single underscores,
# 64-bit range. Non-ASCII digits are mapped with the same rule-built table.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_PARSED_NUMBERS_CTE = f"""
stripped AS (
  SELECT path, line_no, line,
         regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS s
  FROM number_lines
), parsed_numbers AS (
  SELECT path, line_no, line,
         CASE WHEN regexp_full_match(s, '[+-]?\\p{{Nd}}+(_\\p{{Nd}}+)*')
              THEN TRY_CAST(translate(replace(s, '_', ''), '{_NON_ASCII_DIGITS}', '{_ASCII_EQUIVALENTS}') AS BIGINT)
         END AS value
  FROM stripped
)"""

ROUTE_NUMBERS_SQL = f"""
WITH {_PARSED_NUMBERS_CTE},
v AS (SELECT value FROM parsed_numbers WHERE value IS NOT NULL)
SELECT CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS tag, value FROM v
UNION ALL SELECT 'main', value FROM v WHERE value % 10 = 0
UNION ALL SELECT 'all', value FROM v
"""

NUMBER_ROUTE_SUMMARY_SQL = f"""
SELECT tag, CAST(count(*) AS BIGINT) AS "values", CAST(sum(value) AS BIGINT) AS total
FROM ({ROUTE_NUMBERS_SQL}) GROUP BY tag
"""

PARSE_INTEGER_LINES_SQL = f"""
WITH {_PARSED_NUMBERS_CTE}
SELECT path, line_no, value FROM parsed_numbers WHERE value IS NOT NULL
"""

WEIGHTED_EVEN_SUM_SQL = f"""
WITH {_PARSED_NUMBERS_CTE}
SELECT 3.7 * coalesce(sum(CAST(value AS DOUBLE) * CAST(value AS DOUBLE)), 0.0) AS total
FROM parsed_numbers WHERE value IS NOT NULL AND value % 2 = 0 AND value > 0
"""

MAP_ROWS_SQL = f"""
WITH {_PARSED_NUMBERS_CTE}
SELECT value, CAST(value AS DOUBLE) * 3.7 AS scaled FROM parsed_numbers WHERE value IS NOT NULL
"""

FILTER_ROWS_SQL = f"""
WITH {_PARSED_NUMBERS_CTE}
SELECT value FROM parsed_numbers WHERE value IS NOT NULL AND value % 2 = 0
"""

WITH_KEYS_SQL = f"""
WITH {_PARSED_NUMBERS_CTE}
SELECT CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS key, value
FROM parsed_numbers WHERE value IS NOT NULL
"""

GLOBAL_SUM_SQL = f"""
WITH {_PARSED_NUMBERS_CTE}
SELECT CAST(coalesce(sum(value), 0) AS BIGINT) AS total FROM parsed_numbers
"""

SUM_PER_KEY_SQL = f"""
WITH {_PARSED_NUMBERS_CTE}
SELECT path, CAST(sum(value) AS BIGINT) AS total FROM parsed_numbers WHERE value IS NOT NULL GROUP BY path
"""

UNION_ALL_SQL = f"""
WITH {_PARSED_NUMBERS_CTE}
SELECT value FROM parsed_numbers WHERE value IS NOT NULL AND value % 2 = 0
UNION ALL
SELECT value FROM parsed_numbers WHERE value IS NOT NULL AND value % 2 <> 0
"""
