"""Summary statistics, value counts and class balance for reviews and their features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    percentile_approx,
    row_number,
    stddev_pop,
    stddev_samp,
)

from reviewmill.errors import InvalidInputError
from reviewmill.features import characters, sentiment, style, temporal, vocabulary
from reviewmill.features.base import KEY, LANGUAGE, join_annotations
from reviewmill.functions.numeric import percent
from reviewmill.ml.matrix import FEATURES
from reviewmill.operators.concurrency import parallel_map
from reviewmill.operators.describe import QUARTILES, describe
from reviewmill.operators.joins import union_all
from reviewmill.operators.staging import create_small_table

COUNTED_COLUMNS = ("dataset_split", LANGUAGE, "body_sentiment_label")
TOP_VALUES = 10
# The rank error of an approximate quantile is at most the value count divided by this.
SKETCH_ACCURACY = 2000


def temporal_summary(features: DataFrame) -> DataFrame:
    """Summarise review age, early reviews and review rates from the temporal features in one row."""
    return features.agg(
        count("*").alias("total_rows"),
        count_if("is_early_review").alias("early_reviews"),
        F.round(avg("review_age_days"), 1).alias("avg_age_days"),
        F.round(avg("days_since_first_review"), 1).alias("avg_days_since_first"),
        F.max("product_review_count").alias("max_reviews_per_product"),
        F.round(avg("reviews_per_day"), 3).alias("avg_reviews_per_day"),
    )


def summarise_advanced_features(
    reviews: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Return the null rate and summary statistics of eight features.

    Each feature is aggregated from the DataFrame that computes it, without joining them first.
    """
    text_features_df = reviews.transform(characters.measure).transform(
        style.measure_overlap
    )
    product_builders = {
        temporal.BURST: temporal.review_bursts,
        vocabulary.OVERLAP: vocabulary.vocabulary_overlap,
        vocabulary.NOVELTY: vocabulary.tfidf_novelty,
        vocabulary.EXPANSION: vocabulary.vocabulary_expansion,
    }
    product_dfs = parallel_map(
        reviews.sparkSession,
        lambda builder: builder(reviews),
        product_builders.values(),
    )
    feature_sets = [
        (text_features_df, [*characters.MEASURES, "title_word_coverage"]),
        (
            sentiment.score_arc(join_annotations(reviews, annotations)),
            ["sentiment_arc"],
        ),
        *[(df, [name]) for name, df in zip(product_builders, product_dfs)],
    ]

    def build_statistics(value: Column) -> dict[str, Column]:
        return {
            "row_count": count("*"),
            "null_share": count_if(value.isNull()) / count("*"),
            "mean_value": avg(value),
            "mean_abs_value": avg(F.abs(value)),
            "std_value": stddev_pop(value),
            "max_value": F.max(value),
        }

    stats_df = union_all(
        describe(df, [], columns, build_statistics) for df, columns in feature_sets
    )
    feature_names = [(name,) for _, columns in feature_sets for name in columns]
    feature_names_df = create_small_table(
        reviews.sparkSession, feature_names, "feature_name string"
    )
    return feature_names_df.join(stats_df, "feature_name", "left").fillna(
        {"row_count": 0}
    )


def value_counts(
    reviews: DataFrame, annotations: DataFrame, top_n: int = TOP_VALUES
) -> DataFrame:
    """Return the most frequent dataset splits, languages and sentiment classes."""
    scored_df = sentiment.score(
        join_annotations(sentiment.measure(reviews), annotations)
    )
    rank_window = Window.partitionBy("column_name").orderBy(
        desc("row_count"), "column_value"
    )
    return (
        scored_df.unpivot([], list(COUNTED_COLUMNS), "column_name", "column_value")
        .dropna()
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"))
        .withColumn("value_rank", row_number().over(rank_window))
        .filter(col("value_rank") <= top_n)
    )


def class_balance(snapshot: DataFrame) -> DataFrame:
    """Return the percentage of true, false and unlabelled rows. Raises if any key is null."""
    if not snapshot.filter(col(KEY).isNull()).isEmpty():
        raise InvalidInputError(f"The feature table has rows without a {KEY}")
    label_value = coalesce(col("label").cast("string"), lit("unlabelled"))
    counts_df = snapshot.groupBy(label_value.alias("label_value")).agg(
        count("*").alias("row_count")
    )
    total = F.sum("row_count").over(Window.partitionBy())
    return counts_df.withColumn("pct", percent(col("row_count"), total, 1))


def describe_features(matrix: DataFrame) -> DataFrame:
    """Return counts, mean, standard deviation, min, max and exact quartiles per model feature."""

    def build_statistics(value: Column) -> dict[str, Column]:
        return {
            "value_count": count(value),
            "null_count": count_if(value.isNull()),
            "mean_value": avg(value),
            "std_value": stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    stats_df = describe(matrix, [], FEATURES, build_statistics, QUARTILES)
    return stats_df.select(*stats_df.drop("max_value").columns, "max_value")


def estimate_quartiles(matrix: DataFrame) -> DataFrame:
    """Estimate the quartiles of every model feature in a single pass, using mergeable sketches."""

    def build_statistics(value: Column) -> dict[str, Column]:
        estimates = percentile_approx(value, list(QUARTILES.values()), SKETCH_ACCURACY)
        return {
            "value_count": count(value),
            "min_value": F.min(value),
            **{name: estimates[index] for index, name in enumerate(QUARTILES)},
            "max_value": F.max(value),
        }

    return describe(matrix, [], FEATURES, build_statistics)
