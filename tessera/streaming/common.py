"""Shared pieces of the streaming jobs: file streams and per-batch outputs.

Sinks written through ``foreachBatch`` put every micro-batch into its own
``batch=<id>`` folder in overwrite mode. Spark re-runs a micro-batch that did
not commit, and the rerun replaces exactly its own folder, so output is
written once per batch without a transactional table format. Readers resolve
the latest state from those folders.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def portable() -> None:
    """Pickle this package by value into Python workers, so executors need no install of it."""
    cloudpickle.register_pickle_by_value(sys.modules["tessera"])


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    glob: str = "*.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """A Parquet file stream with an explicit schema, optionally capped at ``max_files`` per batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def batch_folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch={batch_id:09d}"


def write_each_batch(out_dir: str, codec: str = "zstd"):
    """A ``foreachBatch`` function writing every micro-batch into its own folder, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", codec).parquet(batch_folder(out_dir, batch_id))

    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish."""
    query.awaitTermination()


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows written by ``write_each_batch``, with their ``batch`` number."""
    return spark.read.parquet(out_dir)


def latest_per_key(rows: DataFrame, keys: list[str], order: str = "batch") -> DataFrame:
    """For update-mode outputs: each key's row from the latest batch that emitted it."""
    others = [c for c in rows.columns if c not in keys and c != order]
    latest = F.max_by(F.struct(*others), F.col(order)).alias("_r")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
