"""All requests stored by client and time, so that one client is read without scanning the rest.

The store is range-partitioned on (client_id, event_time, req_id): each file
is in that order and no two files overlap, and a busy client fills several
files. Beside the rows lies a small table with one row per file: its number in
the order of ranges, and the clients it can hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import lookup_join
from tessera.plans import views
from tessera.session import scratch_path

HISTORY_ORDER = ("client_id", "event_time", "req_id")
HISTORY_COLUMNS = ("req_id", "client_id", "event_time", "project", "page", "action", "bytes", "agent")


def write_history(spark: SparkSession, requests: DataFrame, store: str) -> None:
    """Write ``requests`` in order to the new folder ``store``, and the list of its files."""
    ordered = requests.repartitionByRange(*HISTORY_ORDER).sortWithinPartitions(*HISTORY_ORDER)
    ordered.write.parquet(f"{store}/rows")
    rows = spark.read.schema(requests.schema).parquet(f"{store}/rows")
    files = rows.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.min(F.struct(*HISTORY_ORDER)).alias("first"), F.max("client_id").alias("last_client")
    )
    # One row per file.
    file_no = (F.row_number().over(Window.orderBy("first")) - 1).alias("file_no")
    listed = files.select("file_name", file_no, F.col("first.client_id").alias("first_client"), "last_client")
    listed.write.parquet(f"{store}/files")


def read_history(spark: SparkSession, store: str, client_id: int | None = None) -> DataFrame:
    """Stored requests with their file number and place in the file; with ``client_id``, of that client only.

    One client's rows are read from the files whose range holds the client.
    """
    files = spark.read.parquet(f"{store}/files")
    rows = spark.read.parquet(f"{store}/rows")
    if client_id is not None:
        names = [r["file_name"] for r in files.filter(F.lit(client_id).between(F.col("first_client"), F.col("last_client"))).collect()]
        held = spark.read.schema(rows.schema).parquet(*[f"{store}/rows/{n}" for n in names]) if names else rows.limit(0)
        rows = held.filter(F.col("client_id") == client_id)
    placed = rows.select("*", F.col("_metadata.file_name").alias("file_name"), (F.col("_metadata.row_index") + 1).alias("pos"))
    return lookup_join(placed, files.select("file_name", "file_no"), "file_name", "inner").select(*rows.columns, "file_no", "pos")


def client_history_store(spark: SparkSession, data_dir: str, client_id: int | None = None) -> DataFrame:
    """Every request as read back from the ordered store, or one client's."""
    store = scratch_path(spark, "client-history")
    write_history(spark, views.requests(spark, data_dir, *HISTORY_COLUMNS), store)
    return read_history(spark, store, client_id)
