"""Missing value reports that cover all columns of a table in a single pass."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from reviewmill.functions.numeric import percent

# Regexes for the Spark type names in each family; all other types count as text or categorical.
TYPE_FAMILIES = {
    "numeric": "^((tiny|small|big)?int$|float|double|decimal)",
    "datetime": "^(date|timestamp)",
    "boolean": "^boolean",
}


def missing_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, null count and null percentage."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            (count("*") - count(name)).alias("missing_count"),
        )
        for name, data_type in df.dtypes
    ]
    return (
        df.agg(array(*column_stats).alias("columns"), count("*").alias("rows"))
        .select(inline("columns"), "rows")
        .withColumn("missing_pct", percent(col("missing_count"), col("rows")))
        .drop("rows")
    )


def missing_by_type_family(df: DataFrame) -> DataFrame:
    """Aggregate the missing value profile by data type family."""
    family = coalesce(
        *[
            when(col("data_type").rlike(pattern), name)
            for name, pattern in TYPE_FAMILIES.items()
        ],
        lit("text_or_category"),
    )
    return (
        missing_profile(df)
        .groupBy(family.alias("type_family"))
        .agg(
            count("*").alias("column_count"),
            F.sum("missing_count").alias("total_missing"),
            avg("missing_pct").alias("avg_missing_pct"),
        )
    )


def null_rates(df: DataFrame) -> DataFrame:
    """Return the columns with a non-zero rounded null percentage, ranked by most nulls."""
    rank_window = Window.orderBy(desc("missing_count"), "column_name")
    return (
        missing_profile(df)
        .filter(col("missing_pct") > 0)
        .select(
            "column_name",
            col("missing_count").alias("null_count"),
            col("missing_pct").alias("null_pct"),
            row_number().over(rank_window).alias("null_rank"),
        )
    )
