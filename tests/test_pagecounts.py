import datetime as dt

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import pagecounts as pc
from tessera.sources.pagecount_source import parse_dump_line
from tests import brute_pagecounts as brute
from tests.compare import assert_same_rows, spark_frame


def test_decode_rules(spark):
    raw = ["Main_Page", "%E6%B5%B7", "a+b", "%ZZ%E6%B5%B7", "%E6%B5", "%FF", "abc%", "%2B", "\ufffd%EF%BF%BD", "x%e6%b5%b7"]
    df = spark.createDataFrame([(r,) for r in raw], "t string")
    got = [r[0] for r in df.select(pc.percent_decode("t")).collect()]
    assert got == [brute.decode_title(r) for r in raw]


def test_line_rules(spark):
    lines = [
        "en Main_Page 10 200",
        "en Main_Page 10 200\r",
        "en Main_Page 10 200\r\r",
        "en Main_Page 10",
        "en Main_Page - 200",
        "en\tMain_Page 10 200",
        "en  Main_Page 10 200",
        "",
        "en Main_Page 1x 200",
        "en Main_Page 10 200 ",
    ]
    df = spark.createDataFrame([("pagecounts-20240301-010000.gz", i, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = [r["valid"] for r in pc.parse_lines(df).orderBy("line_no").collect()]
    assert got == [brute.parse(l) is not None for l in lines]


def test_hourly_counts_match_brute_force(spark, odd, sf01):
    for d in (odd, sf01):
        got = spark_frame(pc.hourly_counts(spark, d).select(*pc.HOURLY_COLUMNS))
        assert_same_rows(got, brute.hourly_counts(d))


def test_ingest_writes_partitioned_compressed_store(spark, odd):
    import glob
    import os

    from tessera.session import local_path, scratch_path

    lines = spark.read.parquet(f"{odd}/pagecount_lines.parquet")
    out = scratch_path(spark, "test-ingest")
    result = pc.ingest_pagecounts(spark, lines, out, codec="zstd")
    got = spark_frame(pc.read_hourly(spark, result.hourly_path))
    assert_same_rows(got, brute.hourly_counts(odd))
    counts = result.counts
    raw = pd.read_parquet(f"{odd}/pagecount_lines.parquet")
    distinct = raw.drop_duplicates(["file_name", "line_no"])
    valid = sum(brute.parse(x) is not None for x in distinct["line"])
    assert counts == {"read": len(raw), "repeated": len(raw) - len(distinct), "valid": valid, "quarantined": len(distinct) - valid}
    files = glob.glob(os.path.join(local_path(result.hourly_path), "date=*", "project=*", "*.parquet"))
    assert files and all(".zstd." in f for f in files)
    q = spark.read.parquet(result.quarantine_path)
    assert q.count() == counts["quarantined"] and q.columns == ["file_name", "line_no", "line"]


def test_day_read_prunes_and_dynamic_overwrite(spark, odd):
    import datetime

    from tessera.session import scratch_path

    lines = spark.read.parquet(f"{odd}/pagecount_lines.parquet")
    result = pc.ingest_pagecounts(spark, lines, scratch_path(spark, "test-days"))
    day = datetime.date(2024, 3, 2)
    one = pc.read_day(spark, result.hourly_path, day)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "= 2024-03-02" in plan
    expect = brute.hourly_counts(odd)
    expect = expect[expect["hour"].dt.date == day]
    assert_same_rows(spark_frame(one), expect)
    before = spark.read.parquet(result.hourly_path).filter(F.col("date") != F.lit(day)).count()
    doubled = one.withColumn("views", F.col("views") * 2)
    pc.rewrite_day(doubled.cache(), result.hourly_path)
    after = spark.read.parquet(result.hourly_path)
    assert after.filter(F.col("date") != F.lit(day)).count() == before
    assert after.filter(F.col("date") == F.lit(day)).agg(F.sum("views")).first()[0] == 2 * int(expect["views"].sum())


REPORTS = {
    "page_daily_views": """
        SELECT CAST(hour AS DATE) AS day, project, page, CAST(sum(views) AS BIGINT) AS views,
               CAST(sum(bytes) AS BIGINT) AS bytes, CAST(count(*) AS INTEGER) AS hours FROM hourly GROUP BY ALL""",
    "top_pages_per_day": """
        WITH d AS (SELECT CAST(hour AS DATE) AS day, project, page, sum(views) AS views FROM hourly GROUP BY ALL),
        r AS (SELECT *, row_number() OVER (PARTITION BY day, project ORDER BY views DESC, page) AS rank FROM d)
        SELECT day, project, CAST(rank AS INTEGER) AS rank, page, views FROM r WHERE rank <= 10""",
    "project_daily_rollup": """
        WITH d AS (SELECT h.project, p.family, CAST(h.hour AS DATE) AS day, h.views, h.bytes
                   FROM hourly h LEFT JOIN wiki_projects p ON p.project = h.project)
        SELECT CAST(3 - grouping(family) - grouping(project) - grouping(day) AS INTEGER) AS level, family, project, day,
               CAST(sum(views) AS BIGINT) AS views, CAST(sum(bytes) AS BIGINT) AS bytes
        FROM d GROUP BY ROLLUP (family, project, day)""",
    "page_trending": """
        WITH d AS (SELECT CAST(hour AS DATE) AS day, project, page, sum(views) AS views FROM hourly GROUP BY ALL),
        t AS (SELECT a.day, a.project, a.page, a.views, coalesce(b.views, 0) AS prev_views, a.views - coalesce(b.views, 0) AS rise
              FROM d a LEFT JOIN d b ON b.project = a.project AND b.page = a.page AND b.day = a.day - 1
              WHERE a.day > (SELECT min(day) FROM d)),
        r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC, project, page) AS rank FROM t)
        SELECT day, CAST(rank AS INTEGER) AS rank, project, page, views, prev_views, rise FROM r WHERE rank <= 20""",
    "page_running_views": """
        WITH d AS (SELECT CAST(hour AS DATE) AS day, project, page, sum(views) AS views FROM hourly GROUP BY ALL)
        SELECT project, page, day, views,
               sum(views) OVER (PARTITION BY project, page ORDER BY day ROWS UNBOUNDED PRECEDING) AS running_views,
               sum(views) OVER (PARTITION BY project, page ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS week_views
        FROM d""",
    "project_hour_grid": """
        WITH hrs AS (SELECT unnest(generate_series((SELECT min(hour) FROM hourly), (SELECT max(hour) FROM hourly), INTERVAL 1 HOUR)) AS hour),
        agg AS (SELECT project, hour, sum(views) AS views, count(*) AS rows FROM hourly GROUP BY ALL)
        SELECT p.project, g.hour, CAST(coalesce(a.views, 0) AS BIGINT) AS views, CAST(coalesce(a.rows, 0) AS BIGINT) AS rows
        FROM wiki_projects p CROSS JOIN hrs g LEFT JOIN agg a ON a.project = p.project AND a.hour = g.hour""",
    "pagecount_unknown_projects": """
        SELECT project, count(*) AS rows, sum(views) AS views FROM hourly
        WHERE project NOT IN (SELECT project FROM wiki_projects) GROUP BY project""",
    "page_hour_profile": """
        WITH h AS (SELECT project, CAST(hour(hour) AS INTEGER) AS hour_of_day, sum(views) AS views FROM hourly GROUP BY ALL HAVING sum(views) > 0)
        SELECT project, hour_of_day, views, views / sum(views) OVER (PARTITION BY project) AS share FROM h""",
    "page_hour_anomalies": """
        WITH m AS (SELECT hour, project, page, views, median(views) OVER (PARTITION BY project, page ORDER BY hour
                   RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS median_views FROM hourly)
        SELECT * FROM m WHERE views > 3 * median_views""",
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_reports_match_sql_over_brute_hourly_counts(spark, request, which, name):
    d = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("hourly", brute.hourly_counts(d))
    con.execute(f"CREATE VIEW wiki_projects AS SELECT * FROM read_parquet('{d}/wiki_projects.parquet')")
    expect = con.execute(REPORTS[name]).df()
    got = spark_frame(getattr(pc, name)(spark, d))
    assert len(got) > 0
    assert_same_rows(got, expect)


@pytest.mark.parametrize("which", ["odd", "sf01"])
def test_totals_titles_and_distinct_pages(spark, request, which):
    import pandas as pd

    d = request.getfixturevalue(which)
    raw = pd.read_parquet(f"{d}/pagecount_lines.parquet")
    distinct = raw.drop_duplicates(["file_name", "line_no"])
    parsed = [brute.parse(x) for x in distinct["line"]]
    valid = [p for p in parsed if p is not None]
    hours = [brute.file_hour(n) for n in raw["file_name"]]
    total = pc.pagecount_totals(spark, d).first().asDict()
    assert total == {
        "lines": len(raw),
        "distinct_lines": len(distinct),
        "valid_lines": len(valid),
        "invalid_lines": len(distinct) - len(valid),
        "views": sum(p[2] for p in valid),
        "bytes": sum(p[3] for p in valid),
        "files": raw["file_name"].nunique(),
        "first_hour": min(hours),
        "last_hour": max(hours),
    }
    titles = {r["raw"]: (r["page"], r["display"], r["namespace"]) for r in pc.page_title_decode(spark, d).collect()}
    namespaces = {"Special", "File", "Category", "Talk", "User", "Template"}
    expect = {}
    for p in valid:
        page = brute.decode_title(p[1])
        head = page.split(":", 1)[0] if ":" in page else ""
        expect[p[1]] = (page, page.replace("_", " "), head if head in namespaces else "")
    assert titles == expect
    hourly = brute.hourly_counts(d)
    hourly["day"] = hourly["hour"].dt.date
    exact = hourly.groupby(["project", "day"])["page"].nunique().to_dict()
    got = {(r["project"], r["day"]): (r["pages_approx"], r["pages_exact"]) for r in pc.distinct_pages_approx(spark, d).collect()}
    assert {k: v[1] for k, v in got.items()} == exact
    assert all(abs(a - e) <= 0.1 * e for a, e in got.values())


def test_language_shares_equal_sums_over_hourly_counts(spark, odd):
    hourly = brute.hourly_counts(odd)
    projects = pd.read_parquet(f"{odd}/wiki_projects.parquet").set_index("project")["language"].to_dict()
    hourly["day"] = pd.to_datetime(hourly["hour"]).dt.date
    hourly["language"] = [projects.get(p) or "" for p in hourly["project"]]
    want = hourly.groupby(["day", "language"])["views"].sum()
    totals = hourly.groupby("day")["views"].sum()
    got = pc.project_language_share(spark, odd).collect()
    assert len(got) == len(want)
    for row in got:
        assert row["views"] == want[row["day"], row["language"] or ""]
        assert abs(row["share"] - row["views"] / totals[row["day"]]) < 1e-12


def test_hours_above_the_usual_week(spark):
    hours = {0: 10, 1: 20, 2: 61, 168: 31, 169: 400, 400: 1000}
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), "en", "A", v, 0) for h, v in hours.items()]
    hourly = spark.createDataFrame(rows, "hour timestamp, project string, page string, views long, bytes long")
    got = {r["views"]: r["median_views"] for r in pc.above_usual(hourly).collect()}
    # Hour 169 looks back to hours 1, 2 and 168; nothing lies in the week before hour 400.
    assert got == {61: 15.0, 400: 31.0}
    assert pc.above_usual(hourly, 10.0).count() == 1


def test_numbers_beyond_64_bits_are_no_valid_counts(spark):
    largest = (1 << 63) - 1
    lines = [f"en A {largest} 1", f"en A {largest + 1} 1", "en A 1 99999999999999999999", f"en A {'0' * 30}7 1"]
    rows = [("pagecounts-20240301-000000.gz", i, line) for i, line in enumerate(lines)]
    parsed = pc.parse_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert [r["views"] for r in parsed.orderBy("line_no").collect()] == [largest, None, None, 7]
    assert [p and p[2] for p in map(parse_dump_line, lines)] == [largest, None, None, 7]
