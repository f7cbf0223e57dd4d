"""Dated snapshots of a table, stored as ``<folder>/<table>/<version>/load_date=<day>``."""

import logging
import re
from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from reviewmill.errors import MissingInputError
from reviewmill.operators.staging import create_small_table
from reviewmill.sources import filesystem
from reviewmill.sources.lake import VersionedFolder
from reviewmill.sources.tables import read_table

log = logging.getLogger(__name__)

LOAD_DATE_PARTITION_PATTERN = re.compile(r"load_date=(\d{4}-\d\d-\d\d)")
MODEL_READY_TABLE = "ml_features"
RETENTION_SCHEMA = """
    table_name string, load_date date, retention_action string, rows_before bigint,
    rows_after bigint, snapshots_present int, path string
"""


class Snapshot(NamedTuple):
    load_date: date
    version: str

    @property
    def folder(self) -> str:
        return f"{self.version}/load_date={self.load_date}"


class ExportSummary(NamedTuple):
    """Snapshot, row and column counts for a table after an export."""

    load_date: date
    snapshots_present: int
    row_count: int
    column_count: int
    rows_replaced: int


EXPORT_SCHEMA = (
    "load_date date, snapshots_present int, row_count bigint, column_count int, "
    "rows_replaced bigint"
)


class SnapshotStore:
    """Manages the snapshots of one table without affecting other tables in the same folder."""

    def __init__(self, spark: SparkSession, folder: str, table: str):
        self.spark = spark
        self.table = table
        self.versions = VersionedFolder(spark, f"{folder}/{table}")

    def stored(self) -> list[Snapshot]:
        """List committed snapshots by load date, then write order, without reading any data."""
        return sorted(
            Snapshot(date.fromisoformat(match[1]), version)
            for version in self.versions.committed()
            for entry in filesystem.list_entries(self.spark, version)
            if (match := LOAD_DATE_PARTITION_PATTERN.fullmatch(entry.name))
        )

    def dates(self) -> list[date]:
        return sorted({snapshot.load_date for snapshot in self.stored()})

    def latest(self) -> Snapshot:
        """Return the snapshot with the latest load date, regardless of write order."""
        if not (snapshots := self.stored()):
            raise MissingInputError(
                f"No snapshot of {self.table} at {self.versions.path}"
            )
        return snapshots[-1]

    def read(self, snapshot: Snapshot) -> DataFrame:
        return self.spark.read.parquet(snapshot.folder)

    def read_latest(self) -> DataFrame:
        """Read only the latest snapshot and add its date as the ``load_date`` column."""
        latest = self.latest()
        return self.read(latest).withColumn("load_date", lit(latest.load_date))

    def add(self, df: DataFrame, load_date: date) -> Snapshot:
        """Write a new snapshot, keeping the existing ones."""
        with self.versions.commit() as version:
            snapshot = Snapshot(load_date, version)
            df.write.parquet(snapshot.folder)
        return snapshot

    def export(self, df: DataFrame, load_date: date) -> ExportSummary:
        """Write a snapshot that replaces those dated on or before ``load_date``.

        A snapshot with a later date remains the latest. Replaced snapshots are deleted if this run
        wrote them; otherwise they are superseded but stay in storage.
        """
        new_snapshot = self.add(df, load_date)
        older_snapshots = [
            snapshot for snapshot in self.stored() if snapshot < new_snapshot
        ]
        rows_replaced = self.read(older_snapshots[-1]).count() if older_snapshots else 0
        for snapshot in older_snapshots:
            self.versions.remove_if_own(snapshot.version)
        written_df = self.read(new_snapshot)
        snapshot_count = len(self.stored())
        summary = ExportSummary(
            load_date,
            snapshot_count,
            written_df.count(),
            len(written_df.columns),
            rows_replaced,
        )
        log.info("Exported %s: %s", self.table, summary)
        return summary

    def restore(self, history_df: DataFrame) -> None:
        """Add one snapshot for each ``load_date`` in ``history_df``."""
        for load_date, df in split_by_load_date(history_df):
            self.add(df, load_date)


def apply_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retain the latest snapshot of each table in ``folder`` and report the action per snapshot.

    Older snapshots are ``removed`` if this run wrote them. The library never deletes data from
    previous runs, so those are reported as ``superseded``, with a ``path`` that is safe to delete.
    """
    records = []
    for table in (
        entry.name
        for entry in filesystem.list_entries(spark, folder)
        if entry.is_folder
    ):
        store = SnapshotStore(spark, folder, table)
        counts_before = {
            snapshot: store.read(snapshot).count() for snapshot in store.stored()
        }
        for snapshot in list(counts_before)[:-1]:
            store.versions.remove_if_own(snapshot.version)
        counts_after = {
            snapshot: store.read(snapshot).count() for snapshot in store.stored()
        }
        for snapshot, row_count in counts_before.items():
            expiry_action = "superseded" if snapshot in counts_after else "removed"
            action = "kept" if snapshot == max(counts_before) else expiry_action
            metrics = row_count, counts_after.get(snapshot, 0), len(counts_after)
            records.append(
                (table, snapshot.load_date, action, *metrics, snapshot.version)
            )
    return create_small_table(spark, records, RETENTION_SCHEMA)


def split_by_load_date(history_df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each load date and its rows, oldest first, dropping the ``load_date`` column."""
    for (load_date,) in sorted(history_df.select("load_date").distinct().collect()):
        yield load_date, history_df.filter(col("load_date") == load_date).drop(
            "load_date"
        )


def read_latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest feature snapshot from a gold folder, or else from ``feature_snapshots``."""
    if (store := SnapshotStore(spark, folder, MODEL_READY_TABLE)).stored():
        return store.read_latest()
    return filter_latest_snapshot(read_table(spark, folder, "feature_snapshots"))


def filter_latest_snapshot(history_df: DataFrame) -> DataFrame:
    """Filter to the latest ``load_date``, using a literal date to allow predicate pushdown."""
    latest_row = history_df.select("load_date").orderBy(desc("load_date")).first()
    if latest_row is None:
        raise MissingInputError("The table holds no snapshot")
    return history_df.filter(col("load_date") == latest_row.load_date)
