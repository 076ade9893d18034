"""Hourly page-count dumps: validation, typed hourly counts and the reports on them.

Raw dump lines look like ``project title views bytes``; each file names its
hour (``pagecounts-YYYYMMDD-HHMMSS.gz``). A line is valid when, after one
trailing carriage return is removed, it splits on single spaces into exactly
four non-empty fields and the last two are decimal digits that fit into 64
bits. Titles are
percent-decoded as UTF-8 (kept as written when that fails), so spellings of
the same page that differ only in encoding add up.

*Hourly counts* (one row per hour, project and page) feed every report here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import percent_decode
from tessera.operators.joins import lookup_join
from tessera.operators.ranking import top_n
from tessera.session import scratch_path
from tessera.tables import read_table

LINE_KEY = ("file_name", "line_no")
HOURLY_COLUMNS = ("hour", "project", "page", "views", "bytes")


def file_hour(file_name: str | Column = "file_name") -> Column:
    """UTC hour named by a dump file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    stamp = F.regexp_extract(c, r"pagecounts-(\d{8}-\d{6})", 1)
    return F.to_timestamp(F.nullif(stamp, F.lit("")), "yyyyMMdd-HHmmss")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split dump lines into fields and flag the valid ones.

    Output: the input columns plus hour, valid, project, title, views, bytes
    (the typed fields are null on invalid lines).
    """
    line = F.col("line")
    body = F.when(line.endswith("\r"), F.expr("substring(line, 1, char_length(line) - 1)")).otherwise(line)
    parts = F.split(body, " ", -1)
    digits = r"^[0-9]+\z"
    views, size = (F.get(parts, F.lit(i)).try_cast("bigint") for i in (2, 3))
    valid = (
        (F.size(parts) == 4)
        & (F.length(parts[0]) > 0)
        & (F.length(parts[1]) > 0)
        & parts[2].rlike(digits)
        & parts[3].rlike(digits)
        & views.isNotNull()
        & size.isNotNull()
    )
    valid = F.coalesce(valid, F.lit(False))
    return lines.select(
        *lines.columns,
        file_hour().alias("hour"),
        valid.alias("valid"),
        F.when(valid, parts[0]).alias("project"),
        F.when(valid, parts[1]).alias("title"),
        F.when(valid, views).alias("views"),
        F.when(valid, size).alias("bytes"),
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with equal (file_name, line_no) are copies of one line; keep one."""
    return lines.dropDuplicates(list(LINE_KEY))


def hourly_counts_of(parsed: DataFrame) -> DataFrame:
    """Sum views and bytes per (hour, project, decoded page) over valid lines."""
    valid = parsed.filter(F.col("valid")).select(
        "hour", "project", percent_decode("title").alias("page"), "views", "bytes"
    )
    return valid.groupBy("hour", "project", "page").agg(
        F.sum("views").alias("views"), F.sum("bytes").alias("bytes")
    )


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts computed straight from the raw lines of ``data_dir``."""
    lines = read_table(spark, data_dir, "pagecount_lines", "file_name", "line_no", "line")
    return hourly_counts_of(parse_lines(distinct_lines(lines)))


@dataclass
class IngestResult:
    hourly_path: str
    quarantine_path: str
    counts: dict


def ingest_pagecounts(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    codec: str = "zstd",
) -> IngestResult:
    """Validate raw lines and write the hourly-counts table and the quarantine.

    * Invalid lines go to ``<out>/quarantine`` with file_name, line_no and text.
    * Hourly counts go to ``<out>/hourly``, partitioned by ``date`` and
      ``project`` and compressed with ``codec``. A rebalance on (date, project)
      lets adaptive execution split a big project-day over several tasks and
      merge small ones, so files are neither huge nor scattered.
    * Line counts (read, repeated, valid, quarantined) are gathered as observed
      metrics of the same passes that write the data.
    """
    read_obs = Observation("read")
    observed = lines.observe(read_obs, F.count(F.lit(1)).alias("read"))
    parsed = parse_lines(distinct_lines(observed))
    line_obs = Observation("lines")
    parsed = parsed.observe(
        line_obs,
        F.count(F.lit(1)).alias("distinct"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("quarantined"),
    )
    # Both writes read these columns; the raw text is held for invalid lines only.
    source = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in ("file_name", "line_no", "line")]
    parsed = parsed.select("hour", "valid", "project", "title", "views", "bytes", *source).persist()
    quarantine_path = f"{out_dir}/quarantine"
    (
        parsed.filter(~F.col("valid"))
        .select("file_name", "line_no", "line")
        .write.mode("overwrite")
        .option("compression", codec)
        .parquet(quarantine_path)
    )
    hourly = hourly_counts_of(parsed).withColumn("date", F.to_date("hour"))
    hourly_path = f"{out_dir}/hourly"
    (
        hourly.hint("rebalance", "date", "project")
        .write.mode("overwrite")
        .option("compression", codec)
        .partitionBy("date", "project")
        .parquet(hourly_path)
    )
    parsed.unpersist()
    read = read_obs.get["read"]
    stats = line_obs.get
    counts = {
        "read": read,
        "repeated": read - stats["distinct"],
        "valid": stats["valid"],
        "quarantined": stats["quarantined"],
    }
    return IngestResult(hourly_path, quarantine_path, counts)


def read_hourly(spark: SparkSession, hourly_path: str) -> DataFrame:
    return spark.read.parquet(hourly_path).select(*HOURLY_COLUMNS)


def pagecount_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dump ingest into the scratch area and return the written hourly counts."""
    lines = read_table(spark, data_dir, "pagecount_lines", "file_name", "line_no", "line")
    result = ingest_pagecounts(spark, lines, scratch_path(spark, "pagecount-ingest"))
    return read_hourly(spark, result.hourly_path)


def read_day(spark: SparkSession, hourly_path: str, day, project: str | None = None) -> DataFrame:
    """Hourly counts of one UTC day (and project) from the partitioned store.

    The filters are on partition columns, so only that day's folders are listed
    and scanned (``PartitionFilters`` in the plan).
    """
    df = spark.read.parquet(hourly_path).filter(F.col("date") == F.lit(day).cast("date"))
    if project is not None:
        df = df.filter(F.col("project") == F.lit(project))
    return df.select(*HOURLY_COLUMNS)


def rewrite_day(hourly: DataFrame, hourly_path: str, codec: str = "zstd") -> None:
    """Replace only the day folders present in ``hourly`` (dynamic partition overwrite)."""
    (
        hourly.withColumn("date", F.to_date("hour"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", codec)
        .partitionBy("date", "project")
        .parquet(hourly_path)
    )


def pagecount_day_partition_read(spark: SparkSession, data_dir: str, day=None, project=None) -> DataFrame:
    """Ingest the dumps, then read back one day (default: the earliest) from the partitioned store."""
    lines = read_table(spark, data_dir, "pagecount_lines", "file_name", "line_no", "line")
    result = ingest_pagecounts(spark, lines, scratch_path(spark, "pagecount-days"))
    if day is None:
        day = spark.read.parquet(result.hourly_path).select(F.min("date")).first()[0]
    return read_day(spark, result.hourly_path, day, project)


def daily_views_of(hourly: DataFrame) -> DataFrame:
    """Views, bytes and hours with data per (day, project, page)."""
    return hourly.groupBy(F.to_date("hour").alias("day"), "project", "page").agg(
        F.sum("views").alias("views"),
        F.sum("bytes").alias("bytes"),
        F.count(F.lit(1)).cast("int").alias("hours"),
    )


def page_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views and bytes per project and page."""
    return daily_views_of(hourly_counts(spark, data_dir))


def top_pages_per_day(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed pages of each project on each day."""
    daily = daily_views_of(hourly_counts(spark, data_dir))
    ranked = top_n(daily, ["day", "project"], [F.col("views").desc(), F.col("page").asc()], n)
    return ranked.select("day", "project", "rank", "page", "views")


def project_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and bytes at four levels: (family, project, day), (family, project), family, total."""
    hourly = hourly_counts(spark, data_dir)
    projects = read_table(spark, data_dir, "wiki_projects", "project", "family")
    per_day = hourly.groupBy("project", F.to_date("hour").alias("day")).agg(
        F.sum("views").alias("views"), F.sum("bytes").alias("bytes")
    )
    tagged = lookup_join(per_day, projects, "project", "left")
    rolled = tagged.rollup("family", "project", "day").agg(
        (F.lit(3) - F.grouping("family") - F.grouping("project") - F.grouping("day")).cast("int").alias("level"),
        F.sum("views").alias("views"),
        F.sum("bytes").alias("bytes"),
    )
    return rolled.select("level", "family", "project", "day", "views", "bytes")


def hour_span(spark: SparkSession, data_dir: str) -> Column:
    """First and last hour with a valid line, as a scalar subquery.

    Copies of a line name the same hour, so the lines need no dedup.
    """
    lines = read_table(spark, data_dir, "pagecount_lines", "file_name", "line")
    return parse_lines(lines).filter(F.col("valid")).select(F.struct(F.min("hour").alias("first"), F.max("hour").alias("last"))).scalar()


def page_trending(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per day, the ``n`` pages whose views rose most against the day before."""
    daily = daily_views_of(hourly_counts(spark, data_dir)).select("day", "project", "page", "views")
    # A page has one row per day, so its window stays small.
    by_page = Window.partitionBy("project", "page").orderBy("day")
    day_before = F.when(F.lag("day").over(by_page) == F.date_sub("day", 1), F.lag("views").over(by_page))
    compared = daily.withColumn("prev_views", F.coalesce(day_before, F.lit(0)))
    later = compared.filter(F.col("day") > F.to_date(hour_span(spark, data_dir)["first"]))
    rise = later.withColumn("rise", F.col("views") - F.col("prev_views"))
    ranked = top_n(rise, ["day"], [F.col("rise").desc(), F.col("project").asc(), F.col("page").asc()], n)
    return ranked.select("day", "rank", "project", "page", "views", "prev_views", "rise")


def page_running_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative views of each page through each day, and its seven-day moving sum."""
    daily = daily_views_of(hourly_counts(spark, data_dir))
    by_page = Window.partitionBy("project", "page").orderBy(F.unix_date("day"))
    running = by_page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = by_page.rangeBetween(-6, 0)
    return daily.select(
        "project",
        "page",
        "day",
        "views",
        F.sum("views").over(running).alias("running_views"),
        F.sum("views").over(week).alias("week_views"),
    )


def project_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known project at every hour between the first and last hour, zeros filled in."""
    hourly = hourly_counts(spark, data_dir)
    projects = read_table(spark, data_dir, "wiki_projects", "project")
    per_hour = hourly.groupBy("project", "hour").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("rows")
    )
    span = hour_span(spark, data_dir)
    grid = projects.select(
        "project", F.explode(F.sequence(span["first"], span["last"], F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    joined = grid.join(per_hour, ["project", "hour"], "left")
    return joined.select(
        "project",
        "hour",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def pagecount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health summary of the dump lines."""
    lines = read_table(spark, data_dir, "pagecount_lines", "file_name", "line_no", "line")
    copies = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"), F.first("line").alias("line"))
    parsed = parse_lines(copies)
    return parsed.agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_lines"),
        F.sum("views").alias("views"),
        F.sum("bytes").alias("bytes"),
        F.count_distinct("file_name").alias("files"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )


def pagecount_unknown_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project codes in the dumps that are not in the project lookup."""
    hourly = hourly_counts(spark, data_dir)
    projects = read_table(spark, data_dir, "wiki_projects", "project")
    unknown = lookup_join(hourly, projects, "project", "left_anti")
    return unknown.groupBy("project").agg(F.count(F.lit(1)).alias("rows"), F.sum("views").alias("views"))


def page_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project's share of views by UTC hour of day."""
    hourly = hourly_counts(spark, data_dir)
    per_hour = hourly.groupBy("project", F.hour("hour").alias("hour_of_day")).agg(F.sum("views").alias("views"))
    per_hour = per_hour.filter(F.col("views") > 0)
    total = F.sum("views").over(Window.partitionBy("project"))
    return per_hour.select(
        "project",
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "views",
        (F.col("views") / total).alias("share"),
    )


def distinct_pages_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate (HyperLogLog++) and exact distinct pages per project and day."""
    hourly = hourly_counts(spark, data_dir)
    return hourly.groupBy("project", F.to_date("hour").alias("day")).agg(
        F.approx_count_distinct("page", rsd).alias("pages_approx"),
        F.count_distinct("page").alias("pages_exact"),
    )


# Namespaces recognised in page titles, matched case-sensitively before the first colon.
NAMESPACES = ("Special", "File", "Category", "Talk", "User", "Template")


def page_title_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw title of a valid line with its page, display form and namespace."""
    lines = read_table(spark, data_dir, "pagecount_lines", "file_name", "line_no", "line")
    titles = parse_lines(lines.select("file_name", "line")).filter(F.col("valid")).select(F.col("title").alias("raw")).distinct()
    page = percent_decode("raw")
    head = F.substring_index(page, ":", 1)
    namespace = F.when(F.instr(page, ":") > 0, F.when(head.isin(*NAMESPACES), head)).otherwise(None)
    return titles.select(
        "raw",
        page.alias("page"),
        F.replace(page, F.lit("_"), F.lit(" ")).alias("display"),
        F.coalesce(namespace, F.lit("")).alias("namespace"),
    )


def project_language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's views and its share of all views, per day.

    Mobile and sister projects count for their language. Projects without a
    language and unknown project codes form one group with a null language.
    """
    projects = read_table(spark, data_dir, "wiki_projects", "project", "language")
    per_project = hourly_counts(spark, data_dir).groupBy(F.to_date("hour").alias("day"), "project").agg(F.sum("views").alias("views"))
    spoken = lookup_join(per_project, projects, "project", "left")
    per_language = spoken.groupBy("day", "language").agg(F.sum("views").alias("views"))
    # The window sees one row per day and language.
    total = F.sum("views").over(Window.partitionBy("day"))
    share = F.when(total > 0, F.col("views") / total)
    return per_language.select("day", "language", "views", share.alias("share"))


def above_usual(hourly: DataFrame, factor: float = 3.0, hours: int = 168) -> DataFrame:
    """Hourly counts above ``factor`` times the page's median over the ``hours`` hours before.

    Only hours with a row count towards the median; rows without any earlier
    row in that span are left out. A page has at most one row per hour, so its
    window stays small however busy the page is.
    """
    hour_number = F.floor(F.unix_seconds("hour") / 3600)
    before = Window.partitionBy("project", "page").orderBy(hour_number).rangeBetween(-hours, -1)
    usual = F.percentile("views", F.lit(0.5)).over(before)
    judged = hourly.select("hour", "project", "page", "views", usual.alias("median_views"))
    return judged.filter(F.col("views") > F.lit(factor) * F.col("median_views"))


def page_hour_anomalies(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Hours in which a page drew far more views than in its median hour of the week before."""
    return above_usual(hourly_counts(spark, data_dir), factor)
