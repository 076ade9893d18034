"""A user-defined sink that writes per partition and commits or aborts the whole job.

Every task attempt writes its partition as one Parquet file under
``<path>/_attempts/<job>/`` and reports the file in its commit message. When
all tasks succeed, ``commit`` moves exactly the reported files into
``<path>`` and writes ``_SUCCESS``; a retried task's abandoned attempt was
never reported, so it is never published and no row appears twice. If any
task fails, ``abort`` removes the attempt files of this job, which this job
itself created, and readers of ``<path>`` find none of its rows.

Register with ``spark.dataSource.register(AtomicParquetSink)`` and write with
``df.write.format("atomic_parquet").mode("append").save(path)``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


def _fs(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


@dataclass
class AttemptFile(WriterCommitMessage):
    path: str
    rows: int


class AtomicParquetWriter(DataSourceArrowWriter):
    def __init__(self, options, overwrite: bool):
        if overwrite:
            raise ValueError("atomic_parquet only appends; write to a new folder instead of overwriting")
        self.path = options["path"].rstrip("/")
        self.fail_partition = int(options.get("fail_partition", "-1"))
        self.job = options.get("job_id") or uuid.uuid4().hex

    def write(self, iterator):
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        filesystem, root = _fs(self.path)
        folder = f"{root}/_attempts/{self.job}"
        filesystem.create_dir(folder, recursive=True)
        target = f"{folder}/part-{part:05d}-{attempt}-{uuid.uuid4().hex[:8]}.parquet"
        rows = 0
        writer = None
        try:
            for batch in iterator:
                if writer is None:
                    writer = pq.ParquetWriter(filesystem.open_output_stream(target), batch.schema, compression="zstd")
                writer.write_batch(batch)
                rows += batch.num_rows
                if part == self.fail_partition:
                    raise RuntimeError(f"injected failure in partition {part}")
            if writer is None:
                return AttemptFile("", 0)
        finally:
            if writer is not None:
                writer.close()
        return AttemptFile(target, rows)

    def commit(self, messages):
        filesystem, root = _fs(self.path)
        for m in messages:
            if m is not None and m.path:
                filesystem.move(m.path, f"{root}/{m.path.rsplit('/', 1)[-1]}")
        filesystem.delete_dir_contents(f"{root}/_attempts/{self.job}", missing_dir_ok=True)
        filesystem.delete_dir(f"{root}/_attempts/{self.job}")
        with filesystem.open_output_stream(f"{root}/_SUCCESS") as out:
            out.write(b"")

    def abort(self, messages):
        filesystem, root = _fs(self.path)
        folder = f"{root}/_attempts/{self.job}"
        filesystem.delete_dir_contents(folder, missing_dir_ok=True)
        if filesystem.get_file_info(folder).type != 0:
            filesystem.delete_dir(folder)


class AtomicParquetSink(DataSource):
    """Parquet files published only when the whole write job succeeds."""

    @classmethod
    def name(cls) -> str:
        return "atomic_parquet"

    def writer(self, schema, overwrite: bool):
        return AtomicParquetWriter(self.options, overwrite)
