"""Streaming upsert of arriving ratings into the table of current ratings.

Each micro-batch is first reduced to one entry per (user_id, movie_id) (the
latest by rated_at, then rating_id) and then merged into the stored table:
the batch's keys are looked up in the current table, the newer of the stored
and the arriving entry wins, and the winners replace the stored rows of those
keys. The table is versioned: merge ``n`` writes version ``n`` holding only
the keys whose entry changed, and the table is every key's row in its newest
version. A merge therefore writes only what changed, a replayed batch
rewrites the same version from the same input, and the result does not
depend on batch boundaries (the max over (rated_at, rating_id) is
associative).

Compaction writes the whole table as one new base below ``_base`` and then
removes the versions that it replaces. A base counts from the moment its write
is committed, so a compaction that breaks off changes nothing. Merging a batch
again after a compaction is harmless: its entries are in the base already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.joins import lookup_join
from tessera.plans.ratings import CURRENT_COLUMNS, current_ratings_of
from tessera.session import folder_names, path_exists, remove_folder, scratch_path, use_utc
from tessera.streaming.common import batch_folder, run_to_end
from tessera.tables import table_stream

RATING_SCHEMA = T.StructType(
    [
        T.StructField("rating_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("comment", T.StringType()),
        T.StructField("useful_votes", T.IntegerType()),
    ]
)

KEY = ["user_id", "movie_id"]


VALUE_COLUMNS = [c for c in CURRENT_COLUMNS if c not in KEY]
TABLE_SCHEMA = T.StructType([RATING_SCHEMA[c] for c in (*KEY, *VALUE_COLUMNS)])
VERSION_SCHEMA = T.StructType([*TABLE_SCHEMA, T.StructField("batch", T.LongType())])


def base_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/_base/upto={batch_id:09d}"


def newest_base(spark: SparkSession, table_dir: str) -> int | None:
    """The last batch that the newest complete base holds, or None without a base."""
    complete = [name for name in folder_names(spark, f"{table_dir}/_base") if path_exists(spark, f"{table_dir}/_base/{name}/_SUCCESS")]
    return max((int(name.split("=")[1]) for name in complete), default=None)


def stored_table(
    spark: SparkSession, table_dir: str, before_batch: int | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """The current table: every key's row in the newest version that wrote it.

    With ``before_batch``, only versions written by earlier batches count, so
    a replayed merge sees exactly the input it saw the first time. With
    ``keys``, only those keys are resolved: the versions are semi-joined with
    the (size-checked, usually broadcast) key set before the per-key
    aggregation, so a merge shuffles the rows it needs, not the whole table.
    """
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], RATING_SCHEMA).select(*CURRENT_COLUMNS)
    # The schema is given, since a compacted table may hold no versions.
    versions = spark.read.schema(VERSION_SCHEMA).parquet(table_dir)
    base = newest_base(spark, table_dir)
    if base is not None:
        stored = spark.read.schema(TABLE_SCHEMA).parquet(base_folder(table_dir, base)).withColumn("batch", F.lit(base).cast("long"))
        versions = versions.filter(F.col("batch") > F.lit(base))
    if before_batch is not None:
        versions = versions.filter(F.col("batch") < F.lit(before_batch))
    if base is not None:
        versions = versions.unionByName(stored)
    if keys is not None:
        versions = lookup_join(versions, keys, KEY, "left_semi")
    latest = F.max_by(F.struct(*VALUE_COLUMNS), F.col("batch")).alias("_r")
    merged = versions.groupBy(*KEY).agg(latest)
    return merged.select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in VALUE_COLUMNS])


def _newer(a: str, b: str) -> F.Column:
    return F.struct(F.col(f"{a}.rated_at"), F.col(f"{a}.rating_id")) >= F.struct(
        F.col(f"{b}.rated_at"), F.col(f"{b}.rating_id")
    )


def compact(spark: SparkSession, table_dir: str, batch_id: int, written: list[str]) -> None:
    """Store the table up to ``batch_id`` as one base and remove what it replaces.

    ``written`` lists the folders that this run wrote; only those are removed.
    Versions left by earlier runs are no longer read.
    """
    base = base_folder(table_dir, batch_id)
    if newest_base(spark, table_dir) != batch_id:
        stored_table(spark, table_dir).write.mode("overwrite").parquet(base)
    for folder in written:
        if folder != base:
            remove_folder(spark, folder)
    written[:] = [base]


def merge_batch(table_dir: str, compact_every: int | None = None):
    """``foreachBatch`` function merging one micro-batch of ratings into the stored table.

    With ``compact_every``, the table is compacted after that many merges, so
    a merge reads one base and fewer than that many versions.
    """
    written: list[str] = []
    merges = 0

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cached = current_ratings_of(batch.select(*RATING_SCHEMA.fieldNames())).persist()
        old = stored_table(spark, table_dir, before_batch=batch_id, keys=cached.select(*KEY)).alias("old")
        arriving = cached.alias("new")
        joined = arriving.join(old, KEY, "left")
        keep_new = F.col("old.rating_id").isNull() | _newer("new", "old")
        winners = joined.filter(keep_new).select(*KEY, *[F.col(f"new.{c}").alias(c) for c in VALUE_COLUMNS])
        winners.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id))
        cached.unpersist()
        nonlocal merges
        merges += 1
        written.append(batch_folder(table_dir, batch_id))
        if compact_every and merges % compact_every == 0:
            compact(spark, table_dir, batch_id, written)

    return merge


def start_upsert(
    ratings: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True, compact_every: int | None = None
) -> StreamingQuery:
    writer = ratings.writeStream.foreachBatch(merge_batch(table_dir, compact_every)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return stored_table(spark, table_dir).select(*CURRENT_COLUMNS)


def rating_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ratings of ``data_dir`` into the current-ratings table and return it."""
    use_utc(spark)
    out_dir = scratch_path(spark, "rating-upsert")
    ratings = table_stream(spark, data_dir, "movie_ratings", RATING_SCHEMA)
    run_to_end(start_upsert(ratings, f"{out_dir}/table", f"{out_dir}/_checkpoint"))
    return current_table(spark, f"{out_dir}/table")
