"""Read and write Parquet tables stored as ``<folder>/<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from reviewmill.errors import MissingInputError
from reviewmill.sources import filesystem

KIB, MIB = 2**10, 2**20
# Input below MIN_TASK_BYTES is not worth the task overhead, and Spark does not split files smaller
# than MIN_SPLIT_BYTES.
MIN_TASK_BYTES = 128 * KIB
MIN_SPLIT_BYTES = 4 * MIB
MAX_ROW_GROUP_BYTES = 256 * MIB


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    path = _table_path(folder, table_name)
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"Table {table_name} not found at {path}")
    return spark.read.parquet(path)


def read_balanced(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with enough partitions to parallelise expensive per-row work across all cores.

    Spark cannot split a Parquet row group, so a table is repartitioned if it has so few row groups
    that most cores would be idle. Otherwise it is read without a shuffle.
    """
    df = read_table(spark, folder, table_name)
    size_bytes = filesystem.size_in_bytes(spark, _table_path(folder, table_name))
    target_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    if size_bytes >= target_partitions * MAX_ROW_GROUP_BYTES:
        return df
    nonempty_partitions = (
        len(df.inputFiles())
        if size_bytes < MIN_SPLIT_BYTES
        else _count_nonempty_partitions(df)
    )
    return (
        df.repartition(target_partitions)
        if 2 * nonempty_partitions < target_partitions
        else df
    )


def write_table(df: DataFrame, folder: str, table_name: str) -> None:
    df.write.parquet(_table_path(folder, table_name))


def _count_nonempty_partitions(df: DataFrame) -> int:
    """Count non-empty partitions. No data columns are selected, so only file footers are read."""
    return df.select(spark_partition_id()).distinct().count()


def _table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"
