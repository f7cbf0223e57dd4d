"""Exact quantiles for groups of any size, using histogram refinement instead of a full sort.

Values are first counted in coarse buckets. The bucket containing the target rank is recounted, in
finer buckets if it is large and then by distinct value. Every pass is a map-side aggregation, and
no step sorts more than about four million counts, regardless of row count or distribution.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    floor,
    lit,
    log2,
    map_from_entries,
    posexplode,
    struct,
    when,
)

from reviewmill.operators.joins import join_lookup
from reviewmill.operators.numbering import sum_preceding
from reviewmill.operators.staging import materialise_lookup, stage
from reviewmill.settings import HOT_GROUP_ROWS

# Buckets per power of two, for each pass except the last.
BUCKET_RESOLUTIONS = (2**10, 2**31)
# Added to log2 so that the result is positive even for the smallest double.
EXPONENT_SHIFT = 1075


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return a linearly interpolated quantile column per probability, one row per group.

    Groups with no non-null values are omitted.
    """
    value = col("_value")
    buckets = {
        f"_band{level}": _band(value, resolution)
        for level, resolution in enumerate(BUCKET_RESOLUTIONS)
    }
    numeric_df = df.select(*keys, col(value_col).cast("double").alias("_value"))
    bucketed_df = stage(numeric_df.filter(value.isNotNull())).withColumns(buckets)

    group_keys = list(keys)
    candidates_df = bucketed_df.withColumns(
        {"_below": lit(0), "_total": lit(None).cast("long")}
    )
    for bucket_col in buckets:
        target_buckets_df = materialise_lookup(
            _find_quantile_buckets(candidates_df, group_keys, bucket_col, probabilities)
        )
        group_keys.append(bucket_col)
        candidates_df = join_lookup(
            bucketed_df, target_buckets_df.drop("_rows"), group_keys, "inner"
        )
        if target_buckets_df.filter(
            col("_rows") > HOT_GROUP_ROWS.of(df.sparkSession)
        ).isEmpty():
            break
    bounds_df = _find_quantile_buckets(
        candidates_df, group_keys, "_value", probabilities
    )
    exploded_df = bounds_df.select(
        "*", posexplode(_probability_array(probabilities)).alias("_place", "_share")
    )
    quantiles_df = exploded_df.groupBy(*keys, "_place").agg(
        _interpolate(col("_share")).alias("_value")
    )
    quantile_map = map_from_entries(collect_list(struct("_place", "_value"))).alias(
        "_found"
    )
    columns = [
        col("_found")[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return quantiles_df.groupBy(*keys).agg(quantile_map).select(*keys, *columns)


def _band(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    magnitude = floor((log2(F.abs(value)) + EXPONENT_SHIFT) * resolution)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _find_quantile_buckets(
    candidates_df: DataFrame,
    group_keys: Sequence[str],
    bucket_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Count the candidates per ``bucket_col`` and keep the buckets that contain a target rank."""
    counts_df = candidates_df.groupBy(*group_keys, "_below", "_total", bucket_col).agg(
        count("*").alias("_rows")
    )
    cumulative_df = counts_df.withColumns(
        {
            "_below": col("_below") + sum_preceding("_rows", group_keys, [bucket_col]),
            "_total": coalesce(
                "_total", F.sum("_rows").over(Window.partitionBy(*group_keys))
            ),
        }
    )
    return cumulative_df.filter(
        exists(_probability_array(probabilities), _contains_adjacent_rank)
    )


def _probability_array(probabilities: Mapping[str, float]) -> Column:
    """Return one array literal; an expression per probability would bloat the plan and codegen."""
    return lit([float(probability) for probability in probabilities.values()])


def _quantile_position(probability: Column) -> Column:
    return (col("_total") - 1) * probability


def _contains_adjacent_rank(probability: Column) -> Column:
    """Check whether the bucket contains the floor or ceiling of the quantile position."""
    position = _quantile_position(probability)
    rows_below = col("_below")
    return (position > rows_below - 1) & (position < rows_below + col("_rows"))


def _contains_rank(rank: Column) -> Column:
    return (col("_below") <= rank) & (rank < col("_below") + col("_rows"))


def _interpolate(probability: Column) -> Column:
    """Interpolate linearly between the values on either side of the quantile position.

    Rounds like Spark's ``percentile``, so results are bit-identical for large and small groups.
    """
    position = _quantile_position(probability)
    lower = F.max(when(_contains_rank(floor(position)), col("_value")))
    upper = F.max(when(_contains_rank(ceil(position)), col("_value")))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )
