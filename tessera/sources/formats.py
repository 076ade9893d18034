"""File formats: lossless round trips, codecs, compaction and typed records.

Every writer here states the options a faithful round trip needs, because the
defaults are not lossless:

* CSV: nulls and empty strings must stay apart, surrounding spaces must
  survive (writers trim them by default), quotes are doubled, texts may span
  lines, and timestamps carry microseconds. Lines that fail to parse on read
  stay visible in a corrupt-record column and are counted.
* JSON: an explicit schema on read, so a null list and an empty list stay
  different and dates stay dates.
* Avro: the short format name when the module is registered, else its class.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import types
import typing
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"

# A null is written as an unquoted empty field and an empty string as "" (the
# writer's defaults). On read, the parser hands an unquoted empty field over as
# the null marker and a quoted one as "", so the marker must be a text that
# never occurs, otherwise "" would also turn into null.
NULL_MARKER = "\u0000null\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def parquet_io(spark: SparkSession, path: str, df: DataFrame | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` (when given) as Parquet at ``path``, then read the folder back."""
    if df is not None:
        df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def orc_io(spark: SparkSession, path: str, df: DataFrame | None = None, mode: str = "overwrite") -> DataFrame:
    if df is not None:
        df.write.mode(mode).orc(path)
    return spark.read.orc(path)


def _avro_call(action):
    """Run ``action(format_name)`` with the first Avro source name this installation accepts."""
    last = None
    for name in AVRO_FORMATS:
        try:
            return action(name)
        except Exception as err:
            if "DATA_SOURCE_NOT_FOUND" not in str(err) and "Failed to find data source" not in str(err):
                raise
            last = err
    raise RuntimeError("no Avro data source on the classpath") from last


def avro_io(spark: SparkSession, path: str, df: DataFrame | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` (when given) as Avro at ``path``, then read it back with the written schema."""
    if df is not None:
        _avro_call(lambda name: df.write.mode(mode).format(name).save(path))
    read = _avro_call(lambda name: spark.read.format(name).load(path))
    if df is not None:
        read = read.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return read


@dataclass
class CsvRead:
    rows: DataFrame
    malformed: int


def csv_write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> CsvRead:
    """Read CSV with an explicit schema; malformed lines are kept in a corrupt column and counted.

    The corrupt column is only filled for lines whose every column is parsed,
    so the count reads all columns, in a scan of its own.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    reader = spark.read.schema(with_corrupt).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    raw = reader.option("nullValue", NULL_MARKER).option("emptyValue", "").csv(path)
    whole = F.when(F.col(CORRUPT).isNotNull(), F.xxhash64(*schema.fieldNames()))
    malformed = raw.agg(F.count(whole)).first()[0]
    return CsvRead(raw.filter(F.col(CORRUPT).isNull()).drop(CORRUPT), malformed)


def json_io(spark: SparkSession, path: str, df: DataFrame | None = None, schema: T.StructType | None = None, mode: str = "overwrite") -> DataFrame:
    """JSON lines with nested values; nulls are omitted on write and come back as nulls."""
    if df is not None:
        df.write.mode(mode).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
        schema = schema or df.schema
    reader = spark.read.option("timestampFormat", TIMESTAMP_FORMAT)
    return (reader.schema(schema) if schema is not None else reader).json(path)


def write_compressed(df: DataFrame, path: str, fmt: str = "parquet", codec: str = "zstd", mode: str = "overwrite") -> None:
    """Rewrite a dataset in ``fmt`` with compression ``codec`` (``none`` for uncompressed)."""
    df.write.mode(mode).format(fmt).option("compression", codec).save(path)


def stored_bytes(stored: DataFrame) -> int:
    """Size of the files that a stored table is read from."""
    files = stored.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size")).first()[0] or 0


def compact_table(
    spark: SparkSession,
    table: str,
    new_location: str,
    files: int | None = None,
    max_rows: int = 1_000_000,
    file_bytes: int = 256 << 20,
) -> None:
    """Rewrite a catalog table into evenly sized files of at most ``max_rows`` rows.

    Without ``files``, their number follows from the table's size, at about
    ``file_bytes`` each.

    The data is written to a fresh location and the table is then pointed at
    it in one catalog operation, so readers see either the old files or the
    new ones, never both.
    """
    current = spark.table(table)
    files = files or max(1, -(-stored_bytes(current) // file_bytes))
    current.repartition(files).write.option("maxRecordsPerFile", max_rows).parquet(new_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)


# --- typed records ---------------------------------------------------------

_PY_TYPES = {
    str: T.StringType(),
    int: T.LongType(),
    float: T.DoubleType(),
    bool: T.BooleanType(),
    dt.date: T.DateType(),
    dt.datetime: T.TimestampType(),
    bytes: T.BinaryType(),
}


def _spark_type(annotation) -> tuple[T.DataType, bool]:
    """Spark type of a field annotation and whether it admits None."""
    origin = typing.get_origin(annotation)
    args = typing.get_args(annotation)
    if origin in (typing.Union, types.UnionType) and type(None) in args:
        inner = [a for a in args if a is not type(None)][0]
        return _spark_type(inner)[0], True
    if origin is list:
        return T.ArrayType(_spark_type(args[0])[0]), False
    if annotation in _PY_TYPES:
        return _PY_TYPES[annotation], False
    raise TypeError(f"no Spark type for {annotation!r}")


def schema_of_record(record_class) -> T.StructType:
    """StructType of a dataclass, fields in declaration order (not sorted by name)."""
    hints = typing.get_type_hints(record_class)
    fields = []
    for f in dataclasses.fields(record_class):
        dtype, optional = _spark_type(hints[f.name])
        fields.append(T.StructField(f.name, dtype, optional))
    return T.StructType(fields)


def schema_from_fields(fields: list[tuple[str, str, bool]]) -> T.StructType:
    """StructType built at run time from (name, DDL type, nullable) triples."""
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), nullable) for n, t, nullable in fields])


@dataclass
class Typed:
    rows: DataFrame
    rejects: DataFrame


def type_records(df: DataFrame, schema: T.StructType) -> Typed:
    """Cast ``df`` to ``schema``; rows with a null in a non-nullable field go to ``rejects``."""
    cast = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    required = [f.name for f in schema.fields if not f.nullable]
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    return Typed(cast.filter(complete), cast.filter(~complete))
