"""Materialise DataFrames to shared scratch storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmill.settings import BROADCAST_ROWS
from reviewmill.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Both are on-disk Parquet sizes; the data is several times larger in memory.
BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024
FITTING_TASK_BYTES = 256 * 1024 * 1024
# By default, Parquet writes at least 100 rows per page regardless of row size.
LARGE_ROW_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}

_scratch_dirs: dict[tuple[str, str | None], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class StagedTable(NamedTuple):
    """A scratch table and its size in bytes. Counting its rows reads only the Parquet footers."""

    rows: DataFrame
    size: int

    def is_small(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        max_rows = BROADCAST_ROWS.of(self.rows.sparkSession)
        return self.size <= BROADCAST_THRESHOLD_BYTES and self.rows.count() <= max_rows


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory, which is deleted on exit."""
    return f"{_scope.get() or _get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the block on exit, to limit disk usage in long jobs."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory if the session does not already have one."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_scratch_dir(spark))


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as a scratch table and read it back.

    This truncates the lineage like a checkpoint. It also enables column pruning in later scans
    and gives the planner accurate size statistics for choosing a join strategy.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "stage"))


def stage_large_rows(rows: DataFrame) -> DataFrame:
    """Stage large rows of compressed binary data so that a task buffers only a few at a time."""
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, "stage"), **LARGE_ROW_OPTIONS
    )


def stage_with_size(rows: DataFrame) -> StagedTable:
    """Stage ``rows`` and return the table with the total size of its files."""
    path = new_scratch_path(rows.sparkSession, "stage")
    return StagedTable(
        _write_and_read(rows, path), filesystem.size_in_bytes(rows.sparkSession, path)
    )


def stage_for_fitting(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` and coalesce them into a few partitions of bounded size.

    Intended for training passes in which each task emits a model-sized partial aggregate.
    """
    staged = stage_with_size(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return staged.rows.coalesce(max(cores, ceil(staged.size / FITTING_TASK_BYTES)))


def materialise_lookup(rows: DataFrame) -> DataFrame:
    """Materialise the lookup side of a join and broadcast it if it is small enough."""
    staged = stage_with_size(rows)
    return broadcast(staged.rows) if staged.is_small() else staged.rows


def create_small_table(
    spark: SparkSession, records: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or report rows, that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def _write_and_read(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, freeing the now unneeded shuffle files."""
    spark = rows.sparkSession
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup temporarily, unless the user or another thread has configured it."""
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def _get_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _scratch_dirs:
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_dir = (
            f"{checkpoint_dir or tempfile.gettempdir()}/reviewmill-{uuid.uuid4().hex}"
        )
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, scratch_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _scratch_dirs[cache_key] = scratch_dir
    return _scratch_dirs[cache_key]
