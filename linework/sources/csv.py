"""CSV files whose headers differ: bind each file's fields by its own header.

Spark's CSV reader binds fields by position against one schema, so a file
whose header lists the columns in another order would be misread. Here
each data line is parsed with ``from_csv`` into positional text fields and
then every output column takes the field at the position its name has in
that file's header. Columns are the union of all header names; a name
missing from a file is NULL, an empty field is the empty string, surplus
fields are dropped and missing trailing fields are NULL. Values stay text.

Two entry points:

* ``read_csv_files`` reads files line by line, so a large file is read by several
  tasks. Without a column list the headers are read once more first, to
  collect the union of their names.
* ``bind_csv_lines`` takes a table of (path, line_no, line) rows and joins
  every line to its file's header row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.text import strip_trailing_cr
from linework.sources.text import numbered_lines, relative_path

# One CSV field, starting at the start of the line or right after a comma:
# either a quoted field (a doubled quote inside is one quote) or any run of
# non-commas. The lookbehind keeps an empty first field from being lost.
_FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def header_names(header: Column) -> Column:
    """Comma-separated header names with surrounding spaces removed."""
    return F.transform(F.split(header, ",", -1), lambda x: F.trim(x))


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as text, RFC 4180 quoting removed.

    Spark's ``from_csv`` turns an empty field into NULL; this keeps it as
    the empty string. An empty line has one empty field.
    """
    tokens = F.regexp_extract_all(line, F.lit(_FIELD_PATTERN), 1)
    return F.transform(
        tokens,
        lambda t: F.when(
            t.startswith('"') & t.endswith('"') & (F.length(t) >= 2),
            F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(t),
    )


def _union_names(headers: DataFrame) -> list[str]:
    # The distinct header names, in order of first position: a handful of
    # values whatever the number of files or rows.
    names = headers.select(F.posexplode("names").alias("pos", "name"))
    stats = names.groupBy("name").agg(F.min("pos").alias("first_pos")).orderBy("first_pos", "name")
    return [r["name"] for r in stats.collect()]


def _bind(data: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    # The fields are produced by a one-element generator: its output is a
    # plain column to the operators above, so the split runs once per line
    # instead of once per output column and filter that refers to it.
    staged = data.select("*", F.explode(F.array(csv_fields(F.col("line")))).alias("_fields"))
    out = [F.col(c) for c in keep]
    for name in columns:
        pos = F.array_position(F.col("names"), F.lit(name))
        out.append(F.when(pos > 0, F.get(F.col("_fields"), (pos - 1).cast("int"))).alias(name))
    return staged.select(*out)


def bind_csv_lines(lines: DataFrame, header_line_no: int = 1,
                   columns: list[str] | None = None) -> DataFrame:
    """Rows of CSV text held as (path, line_no, line), named by each path's header.

    Returns path, line_no and one string column per header name (or per
    entry of ``columns``).
    """
    headers = (
        lines.where(F.col("line_no") == header_line_no)
        .select("path", header_names(strip_trailing_cr(F.col("line"))).alias("names"))
        .distinct()
    )
    names = columns or _union_names(headers)
    data = lines.where(F.col("line_no") > header_line_no).select(
        "path", "line_no", strip_trailing_cr(F.col("line")).alias("line")
    )
    joined = data.join(headers, "path", "inner")
    return _bind(joined, names, ["path", "line_no"])


def read_csv_files(spark: SparkSession, roots: str | list[str], columns: list[str] | None = None,
                   recursive: bool = True) -> DataFrame:
    """Read CSV files under ``roots``, binding each file's fields by its own header.

    ``path`` is the file's path relative to the root it was found under and
    ``line_no`` counts from 1 (the header).
    """
    root_list = [roots] if isinstance(roots, str) else list(roots)
    bound = bind_csv_lines(numbered_lines(spark, root_list, recursive, first_line_no=1), 1, columns)
    return bound.withColumn("path", relative_path(F.col("path"), root_list))
