"""A user-defined partitioned source for hourly page-count dump files.

Each input partition is a group of whole files (gzip files cannot be split),
assigned round-robin in name order, so every line is read by exactly one
task whatever the number of partitions. The reader parses each line with the
dump rules of ``tessera.plans.pagecounts`` (four space-separated fields, the
last two decimal digits within 64 bits, one trailing carriage return ignored) and yields
typed rows for valid lines only.

Register with ``spark.dataSource.register(PagecountDumpSource)`` and read with
``spark.read.format("pagecount_dump").option("path", folder)``.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

DUMP_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("hour", TimestampType()),
        StructField("project", StringType()),
        StructField("title", StringType()),
        StructField("views", LongType()),
        StructField("bytes", LongType()),
    ]
)

FILE_HOUR = re.compile(r"pagecounts-(\d{8}-\d{6})")
DIGITS = re.compile(r"[0-9]+")
#: The largest number of a ``LongType`` column.
LARGEST = (1 << 63) - 1


def parse_dump_line(line: str):
    """(project, title, views, bytes) of a valid dump line, else None."""
    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split(" ")
    if len(parts) != 4 or not parts[0] or not parts[1]:
        return None
    if not (DIGITS.fullmatch(parts[2]) and DIGITS.fullmatch(parts[3])):
        return None
    views, size = (int(x) if len(x.lstrip("0")) < 20 else LARGEST + 1 for x in parts[2:])
    return (parts[0], parts[1], views, size) if max(views, size) <= LARGEST else None


def file_hour(name: str) -> dt.datetime | None:
    m = FILE_HOUR.search(name)
    if not m:
        return None
    return dt.datetime.strptime(m.group(1), "%Y%m%d-%H%M%S").replace(tzinfo=dt.timezone.utc)


class FileGroup(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(paths)
        self.paths = paths


class PagecountDumpReader(DataSourceReader):
    def __init__(self, schema, options):
        self.path = options["path"]
        self.partitions_wanted = int(options.get("partitions", "0"))

    def _files(self) -> list[str]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(self.path) if "://" in self.path else (fs.LocalFileSystem(), self.path)
        infos = filesystem.get_file_info(fs.FileSelector(root, recursive=False))
        names = sorted(i.path for i in infos if i.type == fs.FileType.File and FILE_HOUR.search(i.base_name))
        prefix = self.path.split("://")[0] + "://" if "://" in self.path else ""
        return [prefix + n if prefix and not n.startswith(prefix) else n for n in names]

    def partitions(self):
        files = self._files()
        count = self.partitions_wanted or len(files) or 1
        count = max(1, min(count, len(files))) if files else 1
        groups = [files[i::count] for i in range(count)]
        return [FileGroup(g) for g in groups]

    def read(self, partition: FileGroup):
        from pyarrow import fs

        for path in partition.paths:
            filesystem, inner = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
            name = inner.rsplit("/", 1)[-1]
            hour = file_hour(name)
            with filesystem.open_input_stream(inner) as raw:
                data = raw.read()
            text = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
            for line in text.decode("utf-8", errors="surrogateescape").split("\n"):
                parsed = parse_dump_line(line)
                if parsed is not None:
                    yield (name, hour, *parsed)


class PagecountDumpSource(DataSource):
    """Hourly page-count dump files: one row per valid line, with the hour its file names."""

    @classmethod
    def name(cls) -> str:
        return "pagecount_dump"

    def schema(self):
        return DUMP_SCHEMA

    def reader(self, schema):
        return PagecountDumpReader(schema, self.options)
