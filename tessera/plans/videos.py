"""Video crawl jobs: latest snapshots, related-video graph, category and uploader reports.

``video_crawls`` holds one row per video and crawl date (identical repeats
possible). The *latest snapshot* of a video is its row with the latest crawl
date; most reports start from it. Picking it is a ``max_by`` aggregation,
which combines on the map side, so a video crawled four times sends at most
one row per task into the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import band_join
from tessera.operators.quantiles import weighted_median
from tessera.operators.ranking import top_n
from tessera.tables import read_table

CRAWL_COLUMNS = (
    "video_id",
    "crawl_date",
    "uploader",
    "age_days",
    "category",
    "length_sec",
    "views",
    "rate",
    "ratings",
    "comments",
    "related",
)


def latest_snapshots_of(crawls: DataFrame) -> DataFrame:
    """One row per video: all columns of its row with the latest crawl date."""
    rest = [c for c in crawls.columns if c != "video_id"]
    latest = F.max_by(F.struct(*rest), F.col("crawl_date")).alias("_s")
    return crawls.groupBy("video_id").agg(latest).select("video_id", *[F.col(f"_s.{c}").alias(c) for c in rest])


def latest_snapshots(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    cols = columns or CRAWL_COLUMNS
    needed = list(dict.fromkeys(["video_id", "crawl_date", *cols]))
    crawls = read_table(spark, data_dir, "video_crawls", *needed)
    return latest_snapshots_of(crawls).select(*cols)


def edges_of(latest: DataFrame) -> DataFrame:
    """One row per element of each latest related list: video_id, pos (1-based), related_id."""
    exploded = latest.select("video_id", F.posexplode("related").alias("p", "related_id"))
    return exploded.select("video_id", (F.col("p") + 1).cast("int").alias("pos"), "related_id")


def video_related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each video's latest related-video list into edge rows."""
    return edges_of(latest_snapshots(spark, data_dir, "video_id", "related"))


LATEST_SNAPSHOTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY crawl_date DESC) AS rn FROM video_crawls)
WHERE rn = 1
"""


VIDEO_RELATED_EDGES_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOTS_SQL})
SELECT video_id, CAST(unnest(generate_series(1, len(related))) AS INTEGER) AS pos, unnest(related) AS related_id
FROM latest WHERE len(related) > 0
"""


def related_video_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video named in a latest related list: referrers, whether crawled, its latest views."""
    latest = latest_snapshots(spark, data_dir, "video_id", "views", "related")
    edges = edges_of(latest)
    referrers = edges.groupBy("related_id").agg(F.count_distinct("video_id").alias("referrers"))
    # Every crawled video has a latest snapshot, so "crawled" is a match there.
    crawled = latest.select(F.col("video_id").alias("related_id"), F.col("views").alias("latest_views"))
    joined = referrers.join(crawled, "related_id", "left")
    return joined.select(
        "related_id",
        "referrers",
        F.col("latest_views").isNotNull().alias("crawled"),
        "latest_views",
    )


RELATED_VIDEO_COVERAGE_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOTS_SQL}),
edges AS ({VIDEO_RELATED_EDGES_SQL})
SELECT e.related_id, count(DISTINCT e.video_id) AS referrers,
       bool_or(l.video_id IS NOT NULL) AS crawled, max(l.views) AS latest_views
FROM edges e LEFT JOIN latest l ON l.video_id = e.related_id
GROUP BY e.related_id
"""


def mutual_related_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of different videos whose latest lists name each other."""
    edges = video_related_edges(spark, data_dir)
    directed = edges.filter(F.col("video_id") != F.col("related_id")).select(
        F.col("video_id").alias("src"), F.col("related_id").alias("dst")
    ).distinct()
    # Keep each directed edge under its unordered key; a pair is mutual when both directions exist.
    keyed = directed.select(
        F.least("src", "dst").alias("video_a"),
        F.greatest("src", "dst").alias("video_b"),
    )
    return keyed.groupBy("video_a", "video_b").agg(F.count(F.lit(1)).alias("_n")).filter("_n = 2").drop("_n")


MUTUAL_RELATED_PAIRS_SQL = f"""
WITH e AS (SELECT DISTINCT video_id AS src, related_id AS dst FROM ({VIDEO_RELATED_EDGES_SQL}) x
           WHERE video_id <> related_id)
SELECT a.src AS video_a, a.dst AS video_b
FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""


def _category_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_snapshots(spark, data_dir, "video_id", "category", "views", "rate", "ratings", "length_sec")


def category_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category of the latest snapshots: videos, total views, mean rate and mean length."""
    latest = _category_groups(spark, data_dir)
    rated = (F.col("ratings") > 0) & F.col("rate").isNotNull()
    return latest.groupBy("category").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("views").alias("total_views"),
        F.avg(F.when(rated, F.col("rate"))).alias("mean_rate"),
        F.avg("length_sec").alias("mean_length"),
    )


CATEGORY_VIEW_STATS_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOTS_SQL})
SELECT category, count(*) AS videos, CAST(sum(views) AS BIGINT) AS total_views,
       avg(CASE WHEN ratings > 0 AND rate IS NOT NULL THEN rate END) AS mean_rate,
       avg(length_sec) AS mean_length
FROM latest GROUP BY category
"""


def category_views_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of latest views per category.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a
    category with millions of videos never gathers its values in one place;
    an accuracy of 10000 bounds the rank error by n / 10000.
    """
    latest = _category_groups(spark, data_dir)
    return latest.groupBy("category").agg(
        F.count(F.lit(1)).alias("videos"),
        F.percentile_approx("views", 0.5, accuracy).alias("p50"),
        F.percentile_approx("views", 0.9, accuracy).alias("p90"),
    )


def uploader_weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploader: videos, ratings, views and the ratings-weighted mean rate."""
    latest = latest_snapshots(spark, data_dir, "video_id", "uploader", "views", "rate", "ratings").filter(
        F.col("uploader").isNotNull()
    )
    with_rate = F.col("rate").isNotNull()
    weight = F.sum(F.when(with_rate, F.col("ratings")))
    return latest.groupBy("uploader").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("ratings").cast("bigint").alias("ratings"),
        F.sum("views").alias("views"),
        F.when(
            F.coalesce(weight, F.lit(0)) != 0,
            F.sum(F.when(with_rate, F.col("rate") * F.col("ratings"))) / weight,
        ).alias("weighted_rate"),
    )


UPLOADER_WEIGHTED_RATE_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOTS_SQL})
SELECT uploader, count(*) AS videos, CAST(sum(ratings) AS BIGINT) AS ratings, CAST(sum(views) AS BIGINT) AS views,
       CASE WHEN coalesce(sum(ratings) FILTER (WHERE rate IS NOT NULL), 0) <> 0
            THEN sum(rate * ratings) FILTER (WHERE rate IS NOT NULL) / sum(ratings) FILTER (WHERE rate IS NOT NULL)
       END AS weighted_rate
FROM latest WHERE uploader IS NOT NULL GROUP BY uploader
"""


def video_growth_between_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views gained between consecutive crawls of each video, in total and per day."""
    crawls = read_table(spark, data_dir, "video_crawls", "video_id", "crawl_date", "views").dropDuplicates(
        ["video_id", "crawl_date"]
    )
    w = Window.partitionBy("video_id").orderBy("crawl_date")
    prev = crawls.select(
        "video_id",
        "crawl_date",
        "views",
        F.lag("crawl_date").over(w).alias("prev_crawl"),
        F.lag("views").over(w).alias("prev_views"),
    ).filter(F.col("prev_crawl").isNotNull())
    delta = F.col("views") - F.col("prev_views")
    return prev.select(
        "video_id",
        "crawl_date",
        "prev_crawl",
        delta.alias("views_delta"),
        (delta / F.datediff("crawl_date", "prev_crawl")).alias("per_day"),
    )


VIDEO_GROWTH_SQL = """
WITH c AS (SELECT DISTINCT video_id, crawl_date, views FROM video_crawls),
l AS (SELECT *, lag(crawl_date) OVER w AS prev_crawl, lag(views) OVER w AS prev_views
      FROM c WINDOW w AS (PARTITION BY video_id ORDER BY crawl_date))
SELECT video_id, crawl_date, prev_crawl, views - prev_views AS views_delta,
       (views - prev_views) / date_diff('day', prev_crawl, crawl_date) AS per_day
FROM l WHERE prev_crawl IS NOT NULL
"""

# Default length bands in seconds: [low, high), the last one open-ended.
LENGTH_BANDS = (
    ("short", 0, 60),
    ("medium", 60, 300),
    ("long", 300, 1200),
    ("very_long", 1200, None),
)


def video_length_bands(spark: SparkSession, data_dir: str, bands=LENGTH_BANDS) -> DataFrame:
    """Videos and views per length band; every band is reported, empty ones with zeros."""
    band_df = spark.createDataFrame(list(bands), "band string, low int, high int")
    latest = latest_snapshots(spark, data_dir, "video_id", "length_sec", "views").filter(
        F.col("length_sec").isNotNull()
    )
    matched = band_join(latest, band_df, "length_sec", "low", "high")
    per_band = matched.groupBy("band").agg(F.count(F.lit(1)).alias("videos"), F.sum("views").alias("views"))
    every = band_df.select("band").join(per_band, "band", "left")
    return every.select(
        "band",
        F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
    )


VIDEO_LENGTH_BANDS_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOTS_SQL}),
bands(band, low, high) AS (VALUES ('short', 0, 60), ('medium', 60, 300), ('long', 300, 1200), ('very_long', 1200, NULL))
SELECT b.band, count(l.video_id) AS videos, CAST(coalesce(sum(l.views), 0) AS BIGINT) AS views
FROM bands b LEFT JOIN latest l ON l.length_sec >= b.low AND (b.high IS NULL OR l.length_sec < b.high)
GROUP BY b.band
"""


def video_related_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video: size, distinct entries, self-reference and first entry of its latest related list."""
    latest = latest_snapshots(spark, data_dir, "video_id", "related")
    rel = F.col("related")
    return latest.select(
        "video_id",
        F.when(rel.isNotNull(), F.size(rel)).cast("int").alias("list_size"),
        F.when(rel.isNotNull(), F.size(F.array_distinct(rel))).cast("int").alias("distinct_related"),
        F.when(rel.isNotNull(), F.coalesce(F.array_contains(rel, F.col("video_id")), F.lit(False))).alias("has_self"),
        F.try_element_at(rel, F.lit(1)).alias("first_related"),
    )


VIDEO_RELATED_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOTS_SQL})
SELECT video_id, CAST(len(related) AS INTEGER) AS list_size,
       CAST(len(list_distinct(related)) AS INTEGER) AS distinct_related,
       CASE WHEN related IS NOT NULL THEN coalesce(list_contains(related, video_id), false) END AS has_self,
       related[1] AS first_related
FROM latest
"""


def video_engagement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per latest video: comments per thousand views, ratings share, rounded rate, view magnitude."""
    latest = latest_snapshots(spark, data_dir, "video_id", "views", "rate", "ratings", "comments")
    has_views = F.col("views") != 0
    # The shortest decimal text of a double, rounded half away from zero as a decimal.
    rate_1dp = F.round(F.col("rate").cast("string").cast("decimal(38,18)"), 1).cast("double")
    return latest.select(
        "video_id",
        F.when(has_views, F.lit(1000.0) * F.col("comments") / F.col("views")).alias("comments_per_k"),
        F.when(has_views, F.col("ratings") / F.col("views")).alias("rating_share"),
        F.when(F.col("rate").isNotNull() & (F.col("ratings") != 0), rate_1dp).alias("rate_1dp"),
        F.when(has_views, F.log10(F.col("views"))).alias("views_log10"),
    )


def uploader_top_videos(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each uploader's ``n`` most viewed videos at their latest crawl."""
    latest = latest_snapshots(spark, data_dir, "video_id", "uploader", "views", "category").filter(
        F.col("uploader").isNotNull()
    )
    ranked = top_n(latest, ["uploader"], [F.col("views").desc(), F.col("video_id").asc()], n)
    return ranked.select("uploader", "rank", "video_id", "views", "category")


UPLOADER_TOP_VIDEOS_SQL = f"""
WITH latest AS ({LATEST_SNAPSHOTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY uploader ORDER BY views DESC, video_id) AS rank
      FROM latest WHERE uploader IS NOT NULL)
SELECT uploader, CAST(rank AS INTEGER) AS rank, video_id, views, category FROM r WHERE rank <= 3
"""


def uploader_growth_leaders(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per crawl, the ``k`` uploaders whose videos gained most views since each video's previous crawl.

    A video's first crawl does not count, so newly found videos are no growth.
    """
    crawls = read_table(spark, data_dir, "video_crawls", "video_id", "crawl_date", "uploader", "views")
    before = F.lag("views").over(Window.partitionBy("video_id").orderBy("crawl_date"))
    known = crawls.dropDuplicates(["video_id", "crawl_date"]).withColumn("before", before)
    summed = (
        known.filter(F.col("before").isNotNull() & F.col("uploader").isNotNull())
        .groupBy("crawl_date", "uploader")
        .agg(F.sum("views").alias("views"), F.sum("before").alias("prev_views"))
        .withColumn("growth", F.col("views") - F.col("prev_views"))
        .filter("growth > 0")
    )
    ranked = top_n(summed, ["crawl_date"], [F.col("growth").desc(), F.col("uploader").asc()], k)
    return ranked.select("crawl_date", "rank", "uploader", "views", "prev_views", "growth")


UPLOADER_GROWTH_LEADERS_SQL = """
WITH c AS (SELECT DISTINCT video_id, crawl_date, uploader, views FROM video_crawls),
l AS (SELECT *, lag(views) OVER (PARTITION BY video_id ORDER BY crawl_date) AS before FROM c),
u AS (SELECT crawl_date, uploader, CAST(sum(views) AS BIGINT) AS views, CAST(sum(before) AS BIGINT) AS prev_views
  FROM l WHERE before IS NOT NULL AND uploader IS NOT NULL GROUP BY ALL HAVING sum(views) > sum(before)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY crawl_date ORDER BY views - prev_views DESC, uploader) AS INTEGER) AS rank FROM u)
SELECT crawl_date, rank, uploader, views, prev_views, views - prev_views AS growth FROM r WHERE rank <= 20
"""


def category_weighted_median_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact median rate of each category, every video weighted by its number of ratings."""
    latest = latest_snapshots(spark, data_dir, "category", "ratings", "rate")
    rated = latest.filter("ratings > 0 and rate is not null and not isnan(rate)")
    medians = weighted_median(rated.withColumn("ratings", F.col("ratings").cast("bigint")), "category", "rate", "ratings")
    return medians.select("category", F.col("rows").alias("videos"), "ratings", F.col("median").alias("median_rate"))


CATEGORY_WEIGHTED_MEDIAN_RATE_SQL = f"""
WITH rated AS (
  SELECT category, ratings, rate FROM ({LATEST_SNAPSHOTS_SQL}) WHERE ratings > 0 AND rate IS NOT NULL AND NOT isnan(rate)),
summed AS (
  SELECT *, sum(ratings) OVER (PARTITION BY category ORDER BY rate) AS upto, sum(ratings) OVER (PARTITION BY category) AS total,
    count(*) OVER (PARTITION BY category) AS videos
  FROM rated)
SELECT category, videos, CAST(total AS BIGINT) AS ratings, min(rate) AS median_rate
FROM summed WHERE 2 * upto >= total GROUP BY 1, 2, 3
"""
