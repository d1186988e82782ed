"""Source-code jobs: import statements, package prefix counts and rankings,
keyword line counts and line search.

Input is a DataFrame of source lines with columns ``path``, ``line_no``
and ``line`` (as read by ``linework.sources.text``). Everything here is a
Column expression plus one hash aggregation, so the plans are
``Scan -> Filter -> Project -> Generate -> partial agg -> shuffle -> agg``
with no Python in the data path.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.imports import enclosing_names, import_name, package_prefixes, without_static
from linework.functions.text import format_record, keyword_hits
from linework.operators.aggregates import top_k
from linework.operators.graphs import page_rank
from linework.operators.sketches import frequent_items
from linework.operators.transforms import grep_contains, grep_prefix
from linework.sinks.text import multi_sink, write_text_shards
from linework.sources.text import text_scan


def import_statements(lines: DataFrame, keyword: str = "import") -> DataFrame:
    """(path, line_no, name) for every line that imports a name; repeats kept."""
    named = lines.select("path", "line_no", import_name(F.col("line"), keyword).alias("name"))
    return named.where(F.col("name").isNotNull())


def package_uses(lines: DataFrame, keyword: str = "import") -> DataFrame:
    """One ``package`` row per (line row, prefix) occurrence."""
    names = lines.where(F.col("line").startswith(keyword)).select(
        import_name(F.col("line"), keyword).alias("name")
    )
    return names.select(F.explode(package_prefixes(F.col("name"))).alias("package"))


def package_prefix_counts(lines: DataFrame, keyword: str = "import") -> DataFrame:
    """(package, uses) for every prefix, without a cut."""
    return package_uses(lines, keyword).groupBy("package").agg(F.count(F.lit(1)).alias("uses"))


def popular_packages(lines: DataFrame, keyword: str = "import", k: int = 5) -> DataFrame:
    """The k most used package prefixes (ties broken by name)."""
    return top_k(package_prefix_counts(lines, keyword), k, "uses", "package")


def approx_top_packages(lines: DataFrame, keyword: str = "import", k: int = 5,
                        epsilon: float = 0.001) -> DataFrame:
    """Estimated k most used prefixes in one bounded-memory pass.

    Each task summarises its prefixes in a sketch of bounded size, and only
    the sketches are shuffled. Every estimate lies within epsilon * N of the
    true count, N being the total number of uses.
    """
    return frequent_items(package_uses(lines, keyword), "package", k, epsilon).select(
        "package", F.col("estimate").alias("uses_estimate")
    )


def file_packages(lines: DataFrame) -> DataFrame:
    """(path, package): the first non-empty name of a ``package`` line, for files that have one."""
    named = import_statements(lines, "package").where(F.col("name") != "")
    return named.groupBy("path").agg(F.min_by("name", "line_no").alias("package"))


def package_dependencies(lines: DataFrame) -> DataFrame:
    """(package, depends_on, files): the dependency graph of the source tree.

    An import belongs to the longest package that equals it or is followed in it
    by a dot. Every distinct import is cut at its dots once, and the parts
    meet the packages by equality. Imports of the file's own package, or of none, have no
    link; ``files`` counts distinct files.
    """
    packages = file_packages(lines)
    imports = import_statements(lines).select("path", without_static(F.col("name")).alias("name")).distinct()
    parts = imports.select("name").distinct().select("name", F.explode(enclosing_names(F.col("name"))).alias("depends_on"))
    known = parts.join(packages.select(F.col("package").alias("depends_on")).distinct(), "depends_on")
    targets = known.groupBy("name").agg(F.max_by("depends_on", F.length("depends_on")).alias("depends_on"))
    links = imports.join(targets, "name").join(packages, "path").where(F.col("package") != F.col("depends_on"))
    return links.select("package", "depends_on", "path").distinct().groupBy("package", "depends_on").agg(F.count(F.lit(1)).alias("files"))


def package_importance(lines: DataFrame, damping: float = 0.85) -> DataFrame:
    """(package, importance): how much of the source tree rests on each package, directly or through others.

    PageRank over the links of ``package_dependencies``, each weighing the same.
    """
    packages = file_packages(lines).select("package").distinct()
    return page_rank(packages, package_dependencies(lines).select("package", "depends_on"), damping).toDF("package", "importance")


def packages_needing_help(lines: DataFrame, markers: tuple[str, ...] = ("TODO", "FIXME")) -> DataFrame:
    """(package, uses, help_lines, score) of the package prefixes that are imported and hold marked lines.

    A line with any of the ``markers`` counts for every prefix of its file's
    package. ``score`` is uses times help_lines. Lines are counted per file before they meet the packages.
    """
    marked = lines.where(reduce(or_, (F.col("line").contains(m) for m in markers)))
    per_file = marked.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    prefixes = per_file.join(file_packages(lines), "path").select(F.explode(package_prefixes(F.col("package"))).alias("package"), "n")
    needed = prefixes.groupBy("package").agg(F.sum("n").alias("help_lines"))
    return package_prefix_counts(lines).join(needed, "package").select(
        "package", "uses", "help_lines", (F.col("uses") * F.col("help_lines")).alias("score")
    )


def word_lines(lines: DataFrame) -> DataFrame:
    """(word, path, line_nos): the lines of each file that hold a word, ascending.

    A word is a longest run of letters, combining marks, decimal digits and underscores.
    """
    words = F.array_distinct(F.regexp_extract_all("line", F.lit(r"[\p{L}\p{M}\p{Nd}_]+"), 0))
    found = lines.select("path", "line_no", F.explode(words).alias("word"))
    return found.groupBy("word", "path").agg(F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def _word_group(word: Column, groups: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(groups)).cast("int")


def write_word_index(lines: DataFrame, folder: str, groups: int = 64) -> None:
    """Write a word index of all source files that ``look_up_word`` can search.

    The index is a Parquet table with one folder for each of ``groups`` groups of words,
    sorted by word. A search opens one folder and there skips the row groups
    without its word. Ranges of words and paths are dealt to tasks by size, so a
    word that most files hold is written by several.
    """
    index = word_lines(lines).withColumn("word_group", _word_group(F.col("word"), groups))
    order = ["word_group", "word", "path"]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("word_group").parquet(folder)


def read_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """(word, path, line_nos) of a whole index."""
    return spark.read.schema("word string, path string, line_nos array<bigint>, word_group int").parquet(folder).drop("word_group")


def look_up_word(spark: SparkSession, folder: str, word: str, groups: int = 64) -> DataFrame:
    """(path, line_nos) of the files that hold a word; ``groups`` as the index was written."""
    index = spark.read.schema("word string, path string, line_nos array<bigint>, word_group int").parquet(folder)
    group = spark.range(1).select(_word_group(F.lit(word), groups)).first()[0]
    return index.where((F.col("word_group") == group) & (F.col("word") == word)).select("path", "line_nos")


def keyword_line_counts(lines: DataFrame, terms: list[str]) -> DataFrame:
    """(term, lines): how many line rows contain each term, for terms with hits."""
    hits = lines.select(F.explode(keyword_hits(F.col("line"), terms)).alias("term"))
    return hits.groupBy("term").agg(F.count(F.lit(1)).alias("lines"))


def run_popular_packages(spark: SparkSession, inputs: str | list[str], output_dir: str,
                         keyword: str = "import", k: int = 5) -> DataFrame:
    """Read every source file under ``inputs``, rank prefixes and write the ranking.

    The ranking is written as JSON text lines into ``output_dir`` and the
    written result is returned as (package, uses).
    """
    lines = text_scan(spark, inputs, recursive=True)
    ranked = popular_packages(lines, keyword, k)
    write_text_shards(ranked.select(format_record("package", "uses").alias("line")).coalesce(1),
                      output_dir, prefix="ranking", suffix=".txt")
    return spark.read.schema("package string, uses bigint").json(output_dir)


def run_keyword_line_counts(spark: SparkSession, inputs: str | list[str], terms: list[str],
                            output_dir: str, table_dir: str) -> DataFrame:
    """Count keyword lines of every source file and deliver the counts twice:
    as text lines in ``output_dir`` and as a Parquet table in ``table_dir``.
    The counts are computed once and shared by both sinks."""
    lines = text_scan(spark, inputs, recursive=True)
    counts = keyword_line_counts(lines, terms)
    multi_sink(
        counts,
        [
            lambda df: write_text_shards(df.select(format_record("term", "lines").alias("line")),
                                         output_dir, prefix="counts", suffix=".txt"),
            lambda df: df.write.mode("overwrite").parquet(table_dir),
        ],
    )
    return spark.read.parquet(table_dir)


def run_grep(spark: SparkSession, inputs: str | list[str], output_dir: str,
             terms: list[str] | None = None, prefix: str | None = None,
             shard_prefix: str = "matches", shard_suffix: str = ".txt") -> DataFrame:
    """Copy every line under ``inputs`` that contains all ``terms`` (or starts with
    ``prefix``) into text shards in ``output_dir``, unchanged; returns the lines written."""
    lines = text_scan(spark, inputs, recursive=True, keep_cr=True)
    if terms:
        lines = grep_contains(lines, terms)
    if prefix is not None:
        lines = grep_prefix(lines, prefix)
    write_text_shards(lines.select("line"), output_dir, prefix=shard_prefix, suffix=shard_suffix)
    return spark.read.option("lineSep", "\n").text(output_dir).select(F.col("value").alias("line"))


# DuckDB statement of the prefix counts over a ``code_lines`` view, used by
# the tests as an independent check. White space is the Unicode set that
# str.strip() removes.
PACKAGE_PREFIX_COUNTS_SQL = r"""
WITH named AS (
  SELECT regexp_replace(
           substr(line, 7, strpos(substr(line, 7), ';') - 1),
           '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS name
  FROM code_lines
  WHERE starts_with(line, 'import') AND strpos(substr(line, 7), ';') > 1
), parts AS (
  SELECT name, string_split(name, '.') AS p FROM named
), prefixes AS (
  SELECT CASE WHEN starts_with(name, '.') THEN name
              ELSE array_to_string(p[1:i], '.') END AS package
  FROM parts, LATERAL (SELECT unnest(CASE WHEN starts_with(name, '.') THEN [1]
                                          ELSE range(1, len(p) + 1) END) AS i)
)
SELECT package, CAST(count(*) AS BIGINT) AS uses FROM prefixes GROUP BY package
"""

# Import names per line, the same rules as above.
IMPORT_STATEMENTS_SQL = r"""
SELECT path, line_no,
       regexp_replace(
         substr(line, 7, strpos(substr(line, 7), ';') - 1),
         '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
         '', 'g') AS name
FROM code_lines
WHERE starts_with(line, 'import') AND strpos(substr(line, 7), ';') > 1
"""

KEYWORD_HITS_SQL = """
SELECT path, line_no, 'import' AS term FROM code_lines WHERE contains(line, 'import')
UNION ALL
SELECT path, line_no, 'static' AS term FROM code_lines WHERE contains(line, 'static')
"""

PACKAGE_DEPENDENCIES_SQL = """
WITH names AS (
  SELECT path, line_no, keyword, regexp_replace(regexp_replace(raw, '^\\s+', ''), '\\s+$', '') AS name
  FROM (SELECT path, line_no, keyword, split_part(substr(line, len(keyword) + 1), ';', 1) AS raw
        FROM code_lines, (VALUES ('import'), ('package')) k(keyword)
        WHERE starts_with(line, keyword) AND contains(substr(line, len(keyword) + 1), ';'))
  WHERE raw <> ''
), owners AS (
  SELECT path, arg_min(name, line_no) AS package FROM names WHERE keyword = 'package' AND name <> '' GROUP BY path
), imports AS (
  SELECT DISTINCT path, regexp_replace(name, '^static\\s+', '') AS name FROM names WHERE keyword = 'import'
), targets AS (
  SELECT name, arg_max(package, len(package)) AS depends_on
  FROM (SELECT DISTINCT name FROM imports), (SELECT DISTINCT package FROM owners)
  WHERE name = package OR starts_with(name, package || '.')
  GROUP BY name
)
SELECT package, depends_on, count(DISTINCT path) AS files
FROM imports JOIN targets USING (name) JOIN owners USING (path)
WHERE package <> depends_on GROUP BY ALL
"""

PACKAGES_NEEDING_HELP_SQL = f"""
WITH uses AS ({PACKAGE_PREFIX_COUNTS_SQL}), owners AS (
  SELECT path, arg_min(name, line_no) AS name
  FROM (SELECT path, line_no, trim(split_part(substr(line, 8), ';', 1), E' \\t\\r') AS name FROM code_lines
        WHERE starts_with(line, 'package') AND contains(line, ';'))
  WHERE name <> '' GROUP BY path
), marked AS (
  SELECT name, string_split(name, '.') AS p FROM code_lines JOIN owners USING (path)
  WHERE contains(line, 'TODO') OR contains(line, 'FIXME')
), help AS (
  SELECT array_to_string(p[1:i], '.') AS package, count(*) AS help_lines
  FROM marked, LATERAL (SELECT unnest(range(1, len(p) + 1)) AS i) GROUP BY 1
)
SELECT package, uses, help_lines, uses * help_lines AS score FROM uses JOIN help USING (package)
"""

SOURCE_WORD_INDEX_SQL = r"""
SELECT word, path, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT path, line_no, unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}_]+')) AS word FROM code_lines)
GROUP BY word, path
"""
