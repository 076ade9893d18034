"""Per-client activity kept across micro-batches and restarts.

The checkpointed state store holds one small record per client and project:
request and edit counts, the first request's time and the latest request.
These are built-in aggregates, so each task combines a client's requests
before the shuffle and no client's rows ever gather in one place. In
``update`` mode every micro-batch emits the records that changed; a client's
current state is rolled up from the latest record of each of its projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.common import latest_per_key, read_batches, write_each_batch


def project_states(requests: DataFrame) -> DataFrame:
    """Running counts, first activity and latest request (ties: larger req_id) per client and project."""
    return requests.groupBy("client_id", "project").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("event_time").alias("first_event"),
        F.max(F.struct("event_time", "req_id", "page")).alias("latest"),
        F.count(F.when(F.col("action") == "edit", 1)).alias("edits"),
    )


def start_client_state(requests: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        project_states(requests)
        .writeStream.outputMode("update")
        .foreachBatch(write_each_batch(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per client: counts, first and last activity, the latest page and the number of projects."""
    per_project = latest_per_key(read_batches(spark, out_dir), ["client_id", "project"])
    per_client = per_project.groupBy("client_id").agg(
        F.sum("requests").alias("requests"),
        F.min("first_event").alias("first_event"),
        F.max(F.struct("latest.event_time", "latest.req_id", "project", "latest.page")).alias("last"),
        F.count(F.lit(1)).cast("int").alias("projects"),
        F.sum("edits").alias("edits"),
    )
    return per_client.select(
        "client_id",
        "requests",
        "first_event",
        F.col("last.event_time").alias("last_event"),
        F.col("last.project").alias("last_project"),
        F.col("last.page").alias("last_page"),
        "projects",
        "edits",
    )
