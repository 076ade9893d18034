"""Erase members and everything they wrote from stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import folder_names, remove_folder, scratch_path
from tessera.tables import read_table

#: The tables that hold what members wrote, and the column that names the member.
MEMBER_TABLES = {"raters": "user_id", "movie_ratings": "user_id", "note_lines": "author_id"}


@dataclass(frozen=True)
class MemberTable:
    """A catalog table whose partitions (``file_part``) hold one file each, with neighbouring members in the same file.

    All its files lie below ``root``, which belongs to this table alone.
    """

    name: str
    member: str
    root: str


def store_member_table(rows: DataFrame, member: str, name: str, files: int = 4, rows_per_file: int = 1_000_000) -> MemberTable:
    """Store ``rows`` by member, in ``files`` files or more for large tables.

    The rows of a very active member are split over several files of even size.
    """
    spark = rows.sparkSession
    root = scratch_path(spark, name)
    parts = max(files, -(-rows.count() // rows_per_file))
    laid = rows.repartitionByRange(parts, F.col(member), F.xxhash64(*rows.columns)).withColumn("file_part", F.spark_partition_id())
    laid.write.partitionBy("file_part").option("path", f"{root}/first").format("parquet").saveAsTable(name)
    return MemberTable(name, member, root)


def _written_by(member: str, user_ids: Sequence[int]) -> Column:
    return F.coalesce(F.col(member).isin(list(user_ids)), F.lit(False))


def _relocate(spark: SparkSession, table: MemberTable, part: int, folder: str | None) -> None:
    """Let the catalog read a part from ``folder``, or no longer at all; readers see the old part or the new one."""
    partition = f"ALTER TABLE {table.name} {{}} PARTITION (file_part = {part})"
    spark.sql(partition.format("DROP IF EXISTS") if folder is None else f"{partition.format('')} SET LOCATION '{folder}'")


def _remove_replaced(spark: SparkSession, table: MemberTable) -> None:
    """Remove the part folders below the table's root that the catalog no longer reads, those of a broken-off run included."""
    read = {tuple(file.split("/")[-3:-1]) for file in spark.table(table.name).inputFiles()}
    for version in folder_names(spark, table.root):
        for part in folder_names(spark, f"{table.root}/{version}"):
            if part.startswith("file_part=") and (version, part) not in read:
                remove_folder(spark, f"{table.root}/{version}/{part}")


def erase_members(spark: SparkSession, table: MemberTable, user_ids: Sequence[int]) -> None:
    """Remove all rows of the members from storage, rewriting only the files that hold such rows.

    New files are complete before the first old one is given up, and each part
    changes in one catalog operation. If a run breaks off, every part is
    complete, old or new; the next run finds the old ones by their rows and
    clears away what nobody reads.
    """
    stored, gone = spark.table(table.name), _written_by(table.member, user_ids)
    parts = [r[0] for r in stored.filter(gone).select("file_part").distinct().collect()]
    if parts:
        version = uuid.uuid4().hex
        kept = stored.filter(F.col("file_part").isin(parts) & ~gone).repartition(len(parts), "file_part")
        kept.write.partitionBy("file_part").parquet(f"{table.root}/{version}")
        written = set(folder_names(spark, f"{table.root}/{version}"))
        for part in parts:
            folder = f"file_part={part}"
            _relocate(spark, table, part, f"{table.root}/{version}/{folder}" if folder in written else None)
        spark.catalog.refreshTable(table.name)
    _remove_replaced(spark, table)
    if not spark.table(table.name).filter(gone).isEmpty():
        raise RuntimeError(f"{table.name} still holds rows of erased members")


def member_erasure(spark: SparkSession, data_dir: str, user_ids: Sequence[int] = (1000, 1001, 1002)) -> DataFrame:
    """Erase members from stored copies of the community's tables; one row per table accounts for its rows."""
    report = []
    for source, member in MEMBER_TABLES.items():
        table = store_member_table(read_table(spark, data_dir, source), member, f"{source}_{uuid.uuid4().hex[:12]}")
        before = spark.table(table.name).count()
        erase_members(spark, table, user_ids)
        after, members = spark.table(table.name).agg(F.count(F.lit(1)), F.count_distinct(member)).first()
        report.append((source, before, before - after, after, members))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long, rows_after long, members_after long")


MEMBER_ERASURE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE {member} IN (1000, 1001, 1002)) AS rows_removed,
       count(*) FILTER (WHERE {member} IS NULL OR {member} NOT IN (1000, 1001, 1002)) AS rows_after,
       count(DISTINCT {member}) FILTER (WHERE {member} NOT IN (1000, 1001, 1002)) AS members_after FROM {table}"""
    for table, member in MEMBER_TABLES.items()
)
