"""Consecutive row numbers without sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from reviewmill.operators.joins import join_lookup
from reviewmill.operators.staging import materialise_lookup, stage
from reviewmill.settings import SHUFFLE_PARTITIONS


def asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return the sort order used throughout the library: ascending, with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def sum_preceding(
    weight_col: Column | str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return the window sum of ``weight_col`` over preceding rows. Group size must be bounded."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*asc_nulls_last(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight_col).over(window), lit(0))


def range_partition(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition ID as ``output_col``.

    An explicit partition count stops adaptive query execution from coalescing the partitions.
    Spark resamples the range boundaries on each evaluation, so stage the result before reusing it.
    """
    num_partitions = SHUFFLE_PARTITIONS.of(df.sparkSession)
    sort_cols = asc_nulls_last(order_by)
    partitioned_df = df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return partitioned_df.withColumn(output_col, spark_partition_id())


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within groups of any size. ``order_by`` must have no ties."""
    partitioned_df = range_partition(df, [*keys, *order_by], "_range")
    return number_sorted_runs(
        partitioned_df, [*keys, "_range"], **{output_col: keys}
    ).drop("_range")


def number_sorted_runs(
    df: DataFrame, run_keys: Sequence[str], **numberings: Sequence[str]
) -> DataFrame:
    """Add row numbers to pre-sorted data, where a run is consecutive rows within one partition.

    ``run_keys`` identify and order the runs. Each keyword argument adds a 1-based row number column
    that restarts for each value of the given run keys. Only one row per run is shuffled: a row's
    number is its position within its run plus the total length of the preceding runs.
    """
    staged_df = stage(df.withColumn("_place", monotonically_increasing_id()))
    runs_df = staged_df.groupBy(*run_keys).agg(
        F.min("_place").alias("_start"), count("*").alias("_rows")
    )
    offsets = [
        (sum_preceding("_rows", keys, run_keys) + 1 - col("_start")).alias(name)
        for name, keys in numberings.items()
    ]
    return (
        join_lookup(
            staged_df, materialise_lookup(runs_df.select(*run_keys, *offsets)), run_keys
        )
        .withColumns({name: col("_place") + col(name) for name in numberings})
        .drop("_place")
    )
