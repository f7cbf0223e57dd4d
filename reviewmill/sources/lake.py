"""Versioned Parquet tables with atomic commits, for clusters without a table format such as Delta.

Each write goes to a new numbered subfolder and becomes visible only once its commit marker exists.
Readers therefore see either the old state or the new one, and an interrupted write has no effect.
Each table supports one writer at a time. Data from previous runs is never deleted here:
``superseded`` lists the versions that a retention job may remove.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reviewmill.errors import MissingInputError
from reviewmill.operators.joins import union_all
from reviewmill.operators.staging import create_small_table
from reviewmill.sources import filesystem

FULL, CHANGES = "full", "changes"
VERSION_NAME_PATTERN = re.compile(rf"(\d{{10}})-({FULL}|{CHANGES})")
COMMIT_MARKER = "_COMMITTED"

# Compact once there are MAX_CHANGE_SETS change sets, or once their total size reaches both the
# size of the full version and MIN_COMPACTION_BYTES.
MAX_CHANGE_SETS = 100
MIN_COMPACTION_BYTES = 256 * 1024 * 1024

# (application ID, qualified path) of each version committed by this process.
_written_versions: set[tuple[str, str]] = set()


class VersionedFolder:
    """A sequence of full versions, each optionally followed by change sets."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def commit(self, version_type: str = FULL) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the block succeeds."""
        version_names = self._names()
        next_version = (
            int(VERSION_NAME_PATTERN.fullmatch(version_names[-1])[1]) + 1
            if version_names
            else 1
        )
        folder = f"{self.path}/{next_version:010d}-{version_type}"
        yield folder
        filesystem.touch(self.spark, f"{folder}/{COMMIT_MARKER}")
        _written_versions.add(self._identity(folder))

    def live(self) -> list[str]:
        """Return the latest full version and later change sets, or [] before the first commit."""
        folders = []
        for name in reversed(self._names()):
            if filesystem.exists(self.spark, f"{self.path}/{name}/{COMMIT_MARKER}"):
                folders.insert(0, f"{self.path}/{name}")
                if name.endswith(FULL):
                    break
        return folders

    def require_live(self) -> list[str]:
        if folders := self.live():
            return folders
        raise MissingInputError(
            f"No complete data at {self.path}; run the step that writes it"
        )

    def current(self) -> str:
        """Return the folder of the latest full version."""
        return self.require_live()[0]

    def superseded(self) -> list[str]:
        """Return the folders older than the current version, which new readers will not open."""
        current_folder = self.current()
        return [
            folder
            for name in self._names()
            if (folder := f"{self.path}/{name}") < current_folder
        ]

    def committed(self) -> list[str]:
        """Return all committed versions, oldest first."""
        folders = [f"{self.path}/{name}" for name in self._names()]
        return [
            folder
            for folder in folders
            if filesystem.exists(self.spark, f"{folder}/{COMMIT_MARKER}")
        ]

    def remove_if_own(self, folder: str) -> None:
        """Delete a version only if the current application run wrote it."""
        if (version_key := self._identity(folder)) in _written_versions:
            fs, hadoop_path = filesystem.resolve_hadoop_path(self.spark, folder)
            fs.delete(hadoop_path, True)
            _written_versions.remove(version_key)

    def _identity(self, folder: str) -> tuple[str, str]:
        return self.spark.sparkContext.applicationId, filesystem.qualify_path(
            self.spark, folder
        )

    def _names(self) -> list[str]:
        entries = filesystem.list_entries(self.spark, self.path)
        return [
            entry.name
            for entry in entries
            if VERSION_NAME_PATTERN.fullmatch(entry.name)
        ]


class MergeTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size, not table size.

    Batches are appended as change sets and merged at read time until ``compact`` rewrites the
    table. ``merge_fn(base_df, changes_df)`` receives all batches at once, so it must not depend on
    their order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self._schema = schema
        self._merge = merge_fn
        self._partition_by = list(partition_by)

    def read(self) -> DataFrame:
        base_folder, *change_folders = self.versions.require_live()
        return (
            self._merge(self.scan(base_folder), self.scan(*change_folders))
            if change_folders
            else self.scan(base_folder)
        )

    def scan(self, *folders: str) -> DataFrame:
        """Read and union the given version folders without merging their rows."""
        return union_all(
            self.spark.read.schema(self._schema).parquet(folder) for folder in folders
        )

    def replace(self, df: DataFrame) -> None:
        with self.versions.commit() as folder:
            df.write.parquet(folder, partitionBy=self._partition_by)

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch, creating the table if it does not exist."""
        if not self.versions.live():
            self.replace(
                self._merge(create_small_table(self.spark, [], self._schema), batch_df)
            )
            return
        with self.versions.commit(CHANGES) as folder:
            batch_df.write.parquet(folder, partitionBy=self._partition_by)
        live_versions = self.versions.live()
        base_size, *change_sizes = [
            filesystem.size_in_bytes(self.spark, version) for version in live_versions
        ]
        if len(change_sizes) >= MAX_CHANGE_SETS or sum(change_sizes) >= max(
            base_size, MIN_COMPACTION_BYTES
        ):
            self.compact()

    def compact(self) -> str:
        """Compact the table into a single plain Parquet folder and return its path.

        Creates an empty table if none exists.
        """
        live_versions = self.versions.live()
        if len(live_versions) != 1:
            self.replace(
                self.read()
                if live_versions
                else create_small_table(self.spark, [], self._schema)
            )
        return self.versions.current()
