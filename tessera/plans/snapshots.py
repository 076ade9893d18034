"""Merging video crawls into a stored table of current videos (update or insert).

The stored table holds one row per video: every column of its latest crawl,
its first crawl date and the set of crawl dates seen. Merging a crawl is a
full outer join of the stored rows with the crawl's rows on ``video_id``:
known videos take the crawl's columns when the crawl is not older than what
is stored (nulls included), new videos are inserted. Merges are written as
numbered versions; merge ``n`` reads version ``n - 1``, so re-running a merge
rewrites the same version from the same input, and re-merging a crawl that is
already in the table changes nothing because the crawl-date set absorbs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.videos import CRAWL_COLUMNS
from tessera.session import path_exists, scratch_path
from tessera.tables import read_table

VALUES = [c for c in CRAWL_COLUMNS if c != "video_id"]
TABLE_COLUMNS = [*CRAWL_COLUMNS, "first_crawl", "crawls"]


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/v={version:06d}"


def _prepare(crawl: DataFrame) -> DataFrame:
    """One row per video of a crawl batch (identical repeats collapse), with its date set."""
    latest = F.max_by(F.struct(*VALUES), F.col("crawl_date")).alias("_s")
    grouped = crawl.groupBy("video_id").agg(
        latest, F.min("crawl_date").alias("first_crawl"), F.collect_set("crawl_date").alias("crawl_dates")
    )
    return grouped.select("video_id", *[F.col(f"_s.{c}").alias(c) for c in VALUES], "first_crawl", "crawl_dates")


def merge_crawl(spark: SparkSession, table_dir: str, crawl: DataFrame, version: int) -> str:
    """Merge ``crawl`` into version ``version - 1`` of the table, writing version ``version``."""
    incoming = _prepare(crawl).alias("n")
    previous = version_path(table_dir, version - 1)
    if version == 0 or not path_exists(spark, previous):
        merged = incoming.select("*")
    else:
        stored = spark.read.parquet(previous).alias("o")
        joined = stored.join(incoming, "video_id", "full")
        take_new = F.col("o.crawl_date").isNull() | (
            F.col("n.crawl_date").isNotNull() & (F.col("n.crawl_date") >= F.col("o.crawl_date"))
        )
        merged = joined.select(
            "video_id",
            *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in VALUES],
            F.least("o.first_crawl", "n.first_crawl").alias("first_crawl"),
            F.array_sort(
                F.array_union(
                    F.coalesce("o.crawl_dates", F.array().cast("array<date>")),
                    F.coalesce("n.crawl_dates", F.array().cast("array<date>")),
                )
            ).alias("crawl_dates"),
        )
    target = version_path(table_dir, version)
    merged.write.mode("overwrite").parquet(target)
    return target


def current_videos(spark: SparkSession, version_dir: str) -> DataFrame:
    stored = spark.read.parquet(version_dir)
    return stored.select(*CRAWL_COLUMNS, "first_crawl", F.size("crawl_dates").cast("int").alias("crawls"))


def merge_all_crawls(spark: SparkSession, crawls: DataFrame, table_dir: str) -> str:
    """Merge every crawl date of ``crawls`` in date order; return the final version folder.

    The list of crawl dates is a handful of values, collected to drive the merges.
    """
    dates = sorted(r[0] for r in crawls.select("crawl_date").distinct().collect())
    last = None
    for version, day in enumerate(dates):
        last = merge_crawl(spark, table_dir, crawls.filter(F.col("crawl_date") == F.lit(day)), version)
    return last


def video_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the crawls of ``data_dir`` one date at a time into a stored current-video table."""
    crawls = read_table(spark, data_dir, "video_crawls")
    final = merge_all_crawls(spark, crawls, scratch_path(spark, "video-snapshots"))
    return current_videos(spark, final)
