import glob
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import snapshots, videos
from tessera.session import local_path, scratch_path
from tessera.sources import formats
from tests.compare import assert_same_rows, spark_frame


def same_table(spark, got, name, d):
    src = spark.read.parquet(f"{d}/{name}.parquet")
    assert got.columns == src.columns
    assert [f.dataType for f in got.schema.fields] == [f.dataType for f in src.schema.fields]
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_csv_keeps_blank_null_and_odd_text(spark):
    # Made-up comments that stress quoting, blanks and line breaks.
    rows = [(1, None), (2, ""), (3, "   "), (4, "\u3000"), (5, 'say "hi", ok!'), (6, "two\nlines"), (7, "back\\slash\\"), (8, " edge ")]
    df = spark.createDataFrame(rows, "id bigint, comment string")
    path = scratch_path(spark, "test-csv")
    formats.csv_write(df, path)
    back = formats.csv_read(spark, path, df.schema)
    assert back.malformed == 0
    assert sorted(back.rows.collect()) == sorted(df.collect())


def test_csv_reports_malformed_lines(spark):
    path = scratch_path(spark, "test-csv-bad")
    os.makedirs(local_path(path))
    with open(os.path.join(local_path(path), "x.csv"), "w") as f:
        f.write('id,name,age\n1,Ada,36\n2,Bo,x\n3,"C, D",\n4,Eve\n')
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("age", T.IntegerType())])
    back = formats.csv_read(spark, path, schema)
    assert back.malformed == 2
    assert sorted(tuple(r) for r in back.rows.collect()) == [(1, "Ada", 36), (3, "C, D", None)]


def test_parquet_overwrite_and_append(spark, odd):
    ratings = spark.read.parquet(f"{odd}/movie_ratings.parquet")
    path = scratch_path(spark, "test-modes")
    n = ratings.count()
    assert formats.parquet_io(spark, path, ratings).count() == n
    assert formats.parquet_io(spark, path, ratings, "overwrite").count() == n
    assert formats.parquet_io(spark, path, ratings, "append").count() == 2 * n


def test_snapshot_upsert(spark, odd):
    got = snapshots.video_snapshot_upsert(spark, odd)
    crawls = spark.read.parquet(f"{odd}/video_crawls.parquet")
    latest = videos.latest_snapshots_of(crawls)
    agg = crawls.groupBy("video_id").agg(F.min("crawl_date").alias("first_crawl"), F.count_distinct("crawl_date").cast("int").alias("crawls"))
    expect = latest.join(agg, "video_id").select(*got.columns)
    assert_same_rows(spark_frame(got), spark_frame(expect))
    # Re-merging a crawl already merged changes nothing; merging everything at once gives the same table.
    table = scratch_path(spark, "test-snap")
    last = snapshots.merge_all_crawls(spark, crawls, table)
    merged = crawls.select("crawl_date").distinct().count()
    again = snapshots.merge_crawl(spark, table, crawls.filter(F.col("crawl_date") == F.lit("2024-02-15").cast("date")), merged)
    assert_same_rows(spark_frame(snapshots.current_videos(spark, again)), spark_frame(snapshots.current_videos(spark, last)))
    once = snapshots.merge_crawl(spark, scratch_path(spark, "test-snap-once"), crawls, 0)
    assert_same_rows(spark_frame(snapshots.current_videos(spark, once)), spark_frame(got))
