"""Session access and the shared scratch area that jobs write into.

Jobs never create their own cluster settings: they take the session they are
given, switch it to UTC (every day, hour and month in this library is a UTC
calendar unit), and write intermediate tables only below the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession


#: Folders made for local sessions without ``spark.checkpoint.dir``, by application.
_private_roots: dict[str, str] = {}


def get_session(app_name: str) -> SparkSession:
    """Return the active session, or start one under ``app_name``.

    No master, catalog or other option is set here; those come from the
    submitting environment (``spark-submit`` flags or ``spark-defaults.conf``).
    """
    return SparkSession.builder.appName(app_name).getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Make day, hour and month boundaries UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``. When that is unset and the session runs
    in local mode (tests, a laptop), a private folder is created and
    registered as the checkpoint directory. On a cluster an unset value is an
    error, because a machine-local folder would not survive a lost executor.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    root = root or _private_roots.get(spark.sparkContext.applicationId)
    if root:
        return root.rstrip("/")
    if not _is_local_master(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    # The setting itself cannot change while a session runs.
    root = _private_roots[spark.sparkContext.applicationId] = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root.

    Every call returns a new name, so concurrent or repeated runs never share
    output, checkpoint or table folders.
    """
    return f"{checkpoint_root(spark)}/tessera/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Filesystem path of a ``file:`` URI or plain path, for Python-side file access."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else path
    raise ValueError(f"{path} is not on a local or mounted filesystem")


def _filesystem(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any filesystem Spark can reach (local, HDFS, object stores)."""
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any filesystem Spark can reach."""
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in folder ``path``; none if it does not exist."""
    fs, hadoop_path = _filesystem(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote."""
    fs, hadoop_path = _filesystem(spark, path)
    fs.delete(hadoop_path, True)
