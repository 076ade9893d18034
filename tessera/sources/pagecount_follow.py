"""A user-defined streaming source that follows page-count dump files while they are written.

Files arrive in the order of their names and may still grow. A batch covers a
range of bytes of each file, and a line belongs to the range that holds its
line feed. So a line is read once, whole and in one batch only, however the file grew,
and after a restart the stored offsets lead to the same lines. Files are plain text.

Register with ``spark.dataSource.register(PagecountFollowSource)`` and read with
``spark.readStream.format("pagecount_follow").option("path", folder)``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tessera.sources.pagecount_source import DUMP_SCHEMA, FILE_HOUR, file_hour, parse_dump_line
from tessera.streaming.common import portable, write_each_batch

FOLLOW_SCHEMA = StructType([DUMP_SCHEMA["file_name"], StructField("line_pos", LongType()), *DUMP_SCHEMA.fields[1:]])
#: Bytes read at a time.
CHUNK = 8 << 20


class FileRange(InputPartition):
    def __init__(self, name: str, start: int, end: int):
        super().__init__(name)
        self.name, self.start, self.end = name, start, end


def lines_in_range(chunks: Iterator[bytes], start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Number (from 1) and text of the lines whose line feed lies in bytes ``start`` to ``end`` of a file read from its beginning."""
    at, number, held = 0, 1, b""
    for chunk in chunks:
        before, own = chunk[: max(0, start - at)], chunk[max(0, start - at) : max(0, end - at)]
        at += len(chunk)
        if before:
            number += before.count(b"\n")
            cut = before.rfind(b"\n") + 1
            held = before[cut:] if cut else held + before
        *lines, held = (held + own).split(b"\n")
        for line in lines:
            yield number, line
            number += 1
        if at >= end:
            return


class PagecountFollowReader(DataSourceStreamReader):
    """Offsets are the sizes of the files.

    With the option ``open_files``, only so many of the newest files may still
    grow. Offsets then stay small: they name these, and the last file before them.
    """

    def __init__(self, options):
        self.path = options["path"]
        self.open_files = int(options.get("open_files", "0"))

    def _folder(self):
        from pyarrow import fs

        return fs.FileSystem.from_uri(self.path) if "://" in self.path else (fs.LocalFileSystem(), self.path.removeprefix("file:"))

    def _sizes(self) -> dict[str, int]:
        from pyarrow import fs

        filesystem, root = self._folder()
        found = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
        return {i.base_name: i.size for i in sorted(found, key=lambda i: i.base_name) if i.is_file and FILE_HOUR.match(i.base_name)}

    def initialOffset(self) -> dict:
        return {"through": "", "open": {}}

    def latestOffset(self) -> dict:
        sizes = self._sizes()
        settled = list(sizes)[: -self.open_files] if self.open_files else []
        return {"through": settled[-1] if settled else "", "open": {n: s for n, s in sizes.items() if n not in set(settled)}}

    def partitions(self, start: dict, end: dict) -> list[FileRange]:
        ranges = []
        for name, size in self._sizes().items():
            if name <= start["through"]:
                continue
            begin = start["open"].get(name, 0)
            stop = size if name <= end["through"] else end["open"].get(name, 0)
            if begin < stop:
                ranges.append(FileRange(name, begin, stop))
        return ranges

    def read(self, partition: FileRange) -> Iterator[tuple]:
        filesystem, root = self._folder()
        hour = file_hour(partition.name)
        with filesystem.open_input_stream(f"{root}/{partition.name}", compression=None) as file:
            chunks = iter(lambda: file.read(CHUNK), b"")
            for number, line in lines_in_range(chunks, partition.start, partition.end):
                parsed = parse_dump_line(line.decode("utf-8", errors="surrogateescape"))
                if parsed:
                    yield (partition.name, number, hour, *parsed)


class PagecountFollowSource(DataSource):
    """Growing page-count dump files as a stream: one row per valid line, with its place in its file."""

    @classmethod
    def name(cls) -> str:
        return "pagecount_follow"

    def schema(self) -> StructType:
        return FOLLOW_SCHEMA

    def streamReader(self, schema: StructType) -> PagecountFollowReader:
        return PagecountFollowReader(self.options)


def start_follow(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the lines of the dump files in ``folder`` to ``out_dir`` as they arrive."""
    portable()
    spark.dataSource.register(PagecountFollowSource)
    lines: DataFrame = spark.readStream.format("pagecount_follow").option("path", folder).load()
    writer = lines.writeStream.foreachBatch(write_each_batch(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
