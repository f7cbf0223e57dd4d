"""Hadoop FileSystem helpers that support local, HDFS and object store paths."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    name: str
    is_folder: bool
    modified: datetime


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and the fully qualified Hadoop Path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, such as ``hdfs://name-node/lake``."""
    return resolve_hadoop_path(spark, path)[1].toString()


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a result of ``qualify_path``.

    Python workers use PyArrow because they have no access to the Hadoop API.
    """
    scheme, _, scheme_specific_part = qualified_path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), scheme_specific_part
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{scheme_specific_part}"
    )


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme or host."""
    return resolve_hadoop_path(spark, path)[1].toUri().getPath()


def list_entries(spark: SparkSession, path: str) -> list[DirectoryEntry]:
    """List the direct children of ``path`` sorted by name, or return [] if it does not exist.

    Like Spark, this skips names that start with a dot or an underscore.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = [
        DirectoryEntry(
            status.getPath().getName(),
            status.isDirectory(),
            datetime.fromtimestamp(status.getModificationTime() / 1000, UTC),
        )
        for status in fs.listStatus(hadoop_path)
    ]
    return sorted(entry for entry in entries if not entry.name.startswith((".", "_")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()
