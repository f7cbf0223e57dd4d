"""Exact per-group aggregates, ranks and quantiles that handle heavily skewed keys.

A window function is the cheapest way to compute per-group values for each row, but it processes
the whole group in one task. ``apply_by_group_size`` therefore measures group sizes first. Regular
groups use window functions; hot groups use equivalent operations built from partial aggregation,
range partitioning and joins, which distribute a group across the cluster. Callers write each
computation once, against the ``Groups`` protocol.
"""

from collections.abc import Callable, Mapping, Sequence
from math import inf
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    median,
    percent_rank,
    percentile,
    row_number,
    when,
    xxhash64,
)

from reviewmill.operators import numbering
from reviewmill.operators.joins import join_lookup
from reviewmill.operators.quantiles import exact_quantiles
from reviewmill.operators.staging import materialise_lookup, stage, stage_with_size
from reviewmill.operators.tasks import in_bounded_tasks
from reviewmill.settings import BROADCAST_ROWS, HOT_GROUP_ROWS, SHUFFLE_PARTITIONS

# Up to this size, processing a group in one task is faster than splitting it.
SMALL_GROUP_ROWS = 20_000

Keys = Sequence[str]


class Groups(Protocol):
    """Operations within the groups defined by ``keys``. Null keys form their own group."""

    def reuse(self, df: DataFrame) -> DataFrame:
        """Mark ``df`` as too expensive to recompute for the next operation."""

    def spread(self, df: DataFrame, keys: Keys, num_partitions: int) -> DataFrame:
        """Repartition ``df`` for work that is more expensive than its shuffle size suggests."""

    def lookup_for(self, df: DataFrame, lookup_df: DataFrame, keys: Keys) -> DataFrame:
        """Prepare ``lookup_df``, which has one row per key, for a join with ``df``."""

    def with_totals(self, df: DataFrame, keys: Keys, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""

    def with_row_number(
        self, df: DataFrame, keys: Keys, order_by: Keys, output_col: str
    ) -> DataFrame:
        """Add a 1-based row number by ``order_by``, which must have no ties. Nulls sort last."""

    def with_sum_before(
        self,
        df: DataFrame,
        keys: Keys,
        order_by: Keys,
        weight_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add the sum of ``weight_col`` over preceding rows. ``order_by`` must have no ties."""

    def with_percent_rank(
        self, df: DataFrame, keys: Keys, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the percent rank of ``value_col`` within the group; 0 for single-row groups."""

    def with_range_count(
        self, df: DataFrame, keys: Keys, day_col: str, radius: int, output_col: str
    ) -> DataFrame:
        """Add the count of rows within ``radius`` of the row's ``day_col``; nulls match nulls."""

    def with_median(
        self, df: DataFrame, keys: Keys, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the exact median of the group's non-null values."""

    def quantiles(
        self,
        df: DataFrame,
        keys: Keys,
        value_col: str,
        probabilities: Mapping[str, float],
    ) -> DataFrame:
        """Return exact, linearly interpolated quantiles for each group with non-null values."""


class SkewProfile(NamedTuple):
    """A table's hot group hashes (if any), whether it has regular groups, and its total weight."""

    hot_groups: DataFrame | None
    has_ordinary: bool
    weight: float


def profile_skew(
    df: DataFrame, keys: Keys, weight: Column | None = None, max_weight: float = inf
) -> SkewProfile:
    """Find hot groups, which exceed the average shuffle partition size or ``HOT_GROUP_ROWS``.

    ``weight`` gives each row's relative cost, for when some rows are more expensive than others.
    A group whose total weight exceeds ``max_weight`` is always hot.
    """
    spark, size = df.sparkSession, col("size")
    threshold = min(HOT_GROUP_ROWS.of(spark), max_weight)
    size_agg = count("*") if weight is None else F.sum(weight)
    counts_df = df.groupBy(_group_hash(keys)).agg(size_agg.alias("size"))
    # Collapse all small groups into a single row with a null hash.
    large_group_hash = when(
        size > min(threshold, SMALL_GROUP_ROWS), col("_group")
    ).alias("_group")
    sizes_df = stage(counts_df.groupBy(large_group_hash).agg(F.sum(size).alias("size")))
    group_size = when(col("_group").isNotNull(), size).otherwise(0)
    total_weight, min_size, max_size = sizes_df.agg(
        F.sum(size), F.min(group_size), F.max(group_size)
    ).first()
    if not total_weight or max_size <= (
        threshold := min(threshold, total_weight / SHUFFLE_PARTITIONS.of(spark))
    ):
        return SkewProfile(None, True, total_weight or 0)
    return SkewProfile(
        materialise_lookup(sizes_df.filter(group_size > threshold).select("_group")),
        min_size <= threshold,
        total_weight,
    )


def apply_by_group_size(
    df: DataFrame,
    keys: Keys,
    func: Callable[[DataFrame, Groups], DataFrame],
    skew_profile: SkewProfile | None = None,
) -> DataFrame:
    """Apply ``func`` separately to the regular and hot groups of ``df`` and union the results.

    ``func`` may group by ``keys`` or at a finer grain; with no keys, the table is a single group.
    ``df`` is read more than once, so it should be a scan or a staged table.
    """
    hot_groups, has_ordinary, _ = skew_profile or profile_skew(df, keys)
    if hot_groups is None:
        return func(df, WindowedGroups())
    if not has_ordinary:
        return func(df, SplitGroups())
    hashed_df = df.select("*", _group_hash(keys))
    regular_df = join_lookup(hashed_df, hot_groups, ["_group"], "left_anti").drop(
        "_group"
    )
    hot_df = stage(
        join_lookup(hashed_df, hot_groups, ["_group"], "left_semi").drop("_group")
    )
    return func(regular_df, WindowedGroups()).unionByName(func(hot_df, SplitGroups()))


def transform_groups(
    df: DataFrame,
    keys: Keys,
    func: Callable[[DataFrame, Groups], DataFrame],
    skew_profile: SkewProfile | None = None,
) -> DataFrame:
    """Run a row-preserving ``func`` through ``apply_by_group_size``, in tasks of bounded size."""

    def apply_in_bounded_tasks(subset_df: DataFrame, groups: Groups) -> DataFrame:
        if isinstance(groups, WindowedGroups):
            subset_df = in_bounded_tasks(subset_df, keys, df.count())
        return func(subset_df, groups)

    return apply_by_group_size(df, keys, apply_in_bounded_tasks, skew_profile)


class WindowedGroups(Groups):
    """Implementation for small groups: one shuffle, then partition-local window functions."""

    def reuse(self, df):
        return df

    def spread(self, df, keys, num_partitions):
        return df.repartition(num_partitions, *keys)

    def lookup_for(self, df, lookup_df, keys):
        return lookup_df

    def with_totals(self, df, keys, **aggregates):
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def with_row_number(self, df, keys, order_by, output_col):
        return df.withColumn(
            output_col, row_number().over(_ordered_window(keys, order_by)).cast("long")
        )

    def with_sum_before(self, df, keys, order_by, weight_col, output_col):
        return df.withColumn(
            output_col, numbering.sum_preceding(weight_col, keys, order_by)
        )

    def with_percent_rank(self, df, keys, value_col, output_col):
        return df.withColumn(
            output_col, percent_rank().over(_ordered_window(keys, [value_col]))
        )

    def with_range_count(self, df, keys, day_col, radius, output_col):
        window = _ordered_window(keys, [day_col]).rangeBetween(-radius, radius)
        return df.withColumn(output_col, count("*").over(window))

    def with_median(self, df, keys, value_col, output_col):
        return self.with_totals(df, keys, **{output_col: median(value_col)})

    def quantiles(self, df, keys, value_col, probabilities):
        percentiles = percentile(value_col, [float(p) for p in probabilities.values()])
        columns = [
            percentiles[index].alias(name) for index, name in enumerate(probabilities)
        ]
        return df.filter(col(value_col).isNotNull()).groupBy(*keys).agg(*columns)


class SplitGroups(Groups):
    """Implementation for groups of any size: only counts and aggregates are merged in one task."""

    def reuse(self, df):
        return stage(df)

    def spread(self, df, keys, num_partitions):
        return stage(df.repartition(num_partitions))

    def lookup_for(self, df, lookup_df, keys):
        return materialise_lookup(
            join_lookup(
                lookup_df,
                materialise_lookup(df.select(*keys).distinct()),
                keys,
                "left_semi",
            )
        )

    def with_totals(self, df, keys, **aggregates):
        agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
        totals_df = df.groupBy(*keys).agg(count("*").alias("_rows"), *agg_exprs)
        return _join_skewed_totals(df, totals_df, keys)

    def with_row_number(self, df, keys, order_by, output_col):
        return numbering.with_row_number(df, keys, order_by, output_col)

    def with_sum_before(self, df, keys, order_by, weight_col, output_col):
        run_keys = [*keys, "_range"]
        partitioned_df = stage(
            numbering.range_partition(df, [*keys, *order_by], "_range")
        )
        offsets_df = (
            partitioned_df.groupBy(*run_keys)
            .agg(F.sum(weight_col).alias(weight_col))
            .select(
                *run_keys,
                numbering.sum_preceding(weight_col, keys, ["_range"]).alias("_offset"),
            )
        )
        return (
            join_lookup(partitioned_df, materialise_lookup(offsets_df), run_keys)
            .withColumn(
                output_col,
                col("_offset")
                + numbering.sum_preceding(weight_col, run_keys, order_by),
            )
            .drop("_range", "_offset")
        )

    def with_percent_rank(self, df, keys, value_col, output_col):
        counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
        sizes_df = df.groupBy(*keys).agg(count("*").alias("_size"))
        cumulative_df = self.with_sum_before(
            counts_df, keys, [value_col], "_rows", "_smaller"
        )
        rank = col("_smaller") / greatest(col("_size") - 1, lit(1))
        ranks_df = join_lookup(
            cumulative_df, materialise_lookup(sizes_df), keys
        ).select(*keys, value_col, "_rows", rank.alias(output_col))
        return _join_skewed_totals(df, ranks_df, [*keys, value_col])

    def with_range_count(self, df, keys, day_col, radius, output_col):
        # The window runs over daily counts, so its size is bounded by the number of days.
        window = _ordered_window(keys, [day_col]).rangeBetween(-radius, radius)
        daily_df = df.groupBy(*keys, day_col).count()
        counts_df = daily_df.select(
            *keys, day_col, F.sum("count").over(window).alias(output_col)
        )
        return join_lookup(df, materialise_lookup(counts_df), [*keys, day_col])

    def with_median(self, df, keys, value_col, output_col):
        return join_lookup(
            df,
            materialise_lookup(self.quantiles(df, keys, value_col, {output_col: 0.5})),
            keys,
        )

    def quantiles(self, df, keys, value_col, probabilities):
        return exact_quantiles(df, keys, value_col, probabilities)


def _group_hash(keys: Keys) -> Column:
    return xxhash64(lit(0), *keys).alias("_group")


def _join_skewed_totals(df: DataFrame, totals_df: DataFrame, keys: Keys) -> DataFrame:
    """Join ``totals_df``, which must have a row for every key, with its row count in ``_rows``."""
    staged = stage_with_size(totals_df)
    totals_df = staged.rows
    if staged.is_small():
        return join_lookup(df, broadcast(totals_df), keys).drop("_rows")
    # Fewer than n keys can each hold more than 1/n of the rows. Those hot keys use a broadcast
    # join, so only the remaining rows, which are evenly distributed, are shuffled.
    threshold = totals_df.agg(F.sum("_rows")).first()[0] / BROADCAST_ROWS.of(
        df.sparkSession
    )
    hot_totals_df = materialise_lookup(totals_df.filter(col("_rows") > threshold))
    regular_df = join_lookup(
        join_lookup(df, hot_totals_df, keys, "left_anti"), totals_df, keys
    )
    return (
        join_lookup(df, hot_totals_df, keys, "inner")
        .unionByName(regular_df)
        .drop("_rows")
    )


def _ordered_window(keys: Keys, order_by: Keys) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*numbering.asc_nulls_last(order_by))
