import pytest

from comparing import assert_same_rows, duck
from linework.plans import packages


# Import lines and the prefixes they give (made-up source lines).
CASES = [
    ("import a.b.C;", ["a", "a.b", "a.b.C"]),
    ("import static a.B.c;", ["static a", "static a.B", "static a.B.c"]),
    ("import a.*;", ["a", "a.*"]),
    ("import a; import b;", ["a"]),
    ("important.x;", ["ant", "ant.x"]),
    ("import .a.b;", [".a.b"]),
    ("import a..b;", ["a", "a.", "a..b"]),
    ("import a.;", ["a", "a."]),
    ("import ;", [""]),
    ("import;", []),
    ("import a.b", []),
    (" import a;", []),
    ("import\tjava.util.List;", ["java", "java.util", "java.util.List"]),
]


def test_prefix_edge_cases(spark):
    rows = [(f"f{i}", i, line) for i, (line, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    got = packages.package_uses(lines).collect()
    expected = [p for _, ps in CASES for p in ps]
    assert sorted(r.package for r in got) == sorted(expected)


def test_prefix_counts_match_sql(spark, sf):
    lines = spark.read.parquet(f"{sf}/code_lines.parquet")
    expected = duck(sf, "code_lines").sql(packages.PACKAGE_PREFIX_COUNTS_SQL).fetchall()
    assert_same_rows(packages.package_prefix_counts(lines), expected)


def test_import_statements_match_sql(spark, odd):
    lines = spark.read.parquet(f"{odd}/code_lines.parquet")
    expected = duck(odd, "code_lines").sql(packages.IMPORT_STATEMENTS_SQL).fetchall()
    assert_same_rows(packages.import_statements(lines), expected)


def test_top_k_is_the_head_of_the_counts(spark, sf):
    lines = spark.read.parquet(f"{sf}/code_lines.parquet")
    counts = sorted((r.uses for r in packages.package_prefix_counts(lines).collect()), reverse=True)
    top = packages.popular_packages(lines, k=5).collect()
    assert len(top) == 5
    assert min(r.uses for r in top) >= counts[5]


def test_approx_top_packages_within_bounds(spark, sf):
    lines = spark.read.parquet(f"{sf}/code_lines.parquet")
    exact = {r.package: r.uses for r in packages.package_prefix_counts(lines).collect()}
    n = sum(exact.values())
    kth = sorted(exact.values(), reverse=True)[4]
    got = packages.approx_top_packages(lines.repartition(5), k=5, epsilon=0.001).collect()
    assert len(got) == 5
    for r in got:
        assert exact[r.package] >= kth - 0.001 * n
        assert abs(r.uses_estimate - exact[r.package]) <= 0.001 * n


@pytest.mark.parametrize("eps", [0.5, 0.1])
def test_frequent_items_error_bound_under_heavy_pruning(spark, eps):
    from linework.operators.sketches import frequent_items

    # Made-up stream: a few heavy items and many singletons.
    values = ["a"] * 50 + ["b"] * 30 + [f"x{i}" for i in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(4)
    got = {r.v: r.estimate for r in frequent_items(df, "v", 2, eps).collect()}
    n = len(values)
    assert set(got) <= {"a", "b"} or eps >= 0.5
    for item, est in got.items():
        true = values.count(item)
        assert true - eps * n <= est <= true


def test_approx_top_packages_plan_has_no_python(spark, sf):
    lines = spark.read.parquet(f"{sf}/code_lines.parquet")
    plan = packages.approx_top_packages(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_keyword_line_counts_brute_force(spark, sf):
    lines = spark.read.parquet(f"{sf}/code_lines.parquet")
    terms = ["import", "static", "no-such-term"]
    rows = [r.line for r in lines.select("line").collect()]
    expected = [(t, sum(1 for x in rows if t in x)) for t in terms]
    expected = [e for e in expected if e[1] > 0]
    assert_same_rows(packages.keyword_line_counts(lines, terms), expected)


def test_counting_plan_has_no_python(spark, sf):
    lines = spark.read.parquet(f"{sf}/code_lines.parquet")
    plan = packages.popular_packages(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "TakeOrderedAndProject" in plan
