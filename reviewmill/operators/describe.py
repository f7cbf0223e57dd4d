"""Summary statistics for multiple numeric columns, with one result row per column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from reviewmill.operators.groups import Groups, apply_by_group_size
from reviewmill.operators.joins import join_lookup

NAME = "feature_name"
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

Statistics = Callable[[Column], Mapping[str, Column]]


def describe(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    statistics: Statistics,
    quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute ``statistics`` and exact ``quantiles`` for each group and ``feature_name``.

    Columns are identified by index until the last step, as that is cheaper to group by than a name.
    """
    group_keys = [*keys, NAME]
    values = posexplode(array(*columns).cast("array<double>")).alias(NAME, "value")

    def compute_quantiles(wide_df: DataFrame, groups: Groups) -> DataFrame:
        return groups.quantiles(
            wide_df.select(*keys, values), group_keys, "value", quantiles
        )

    aggregates = [value.alias(name) for name, value in statistics(col("value")).items()]
    stats_df = df.select(*keys, values).groupBy(*group_keys).agg(*aggregates)
    if quantiles:
        quantiles_df = apply_by_group_size(
            df.select(*keys, *columns), keys, compute_quantiles
        )
        stats_df = join_lookup(stats_df, quantiles_df, group_keys)
    return stats_df.withColumn(NAME, lit(list(columns))[col(NAME)])
