"""Loading the source tables of a data folder.

A data folder holds one Parquet data set per table (``<dir>/<name>.parquet``).
Reads name their columns where a job needs only some of them, so that the
scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.session import is_folder, use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; with ``columns``, only those."""
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a file stream, at most ``max_files`` files per batch.

    A table may be a folder of part files, which is streamed as it is, or one
    file. A file stream reads folders only, so a single file is picked out of
    ``data_dir`` by its name.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
