"""Named queries that report data quality and summary statistics for the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from reviewmill.features.temporal import temporal_features
from reviewmill.ml.matrix import build_feature_matrix
from reviewmill.operators.staging import stage
from reviewmill.reports import distributions, missing, profiles
from reviewmill.schema import is_train
from reviewmill.sources.snapshots import read_latest_features
from reviewmill.sources.tables import read_balanced, read_table


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values for each column of the cleaned train split."""
    return missing.missing_profile(_read_reviews(spark, folder).filter(is_train()))


def missing_by_type_family(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise missing values in the cleaned train split by data type family."""
    return missing.missing_by_type_family(
        _read_reviews(spark, folder).filter(is_train())
    )


def temporal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise review age, early reviews and review rates across the whole dataset."""
    return distributions.temporal_summary(
        temporal_features(_read_reviews(spark, folder))
    )


def text_profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean lexical, sentiment, evidence and specificity features per label."""
    reviews = read_balanced(spark, folder, "silver_reviews")
    return profiles.text_profile(reviews, _read_annotations(spark, folder))


def product_profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean novelty and product popularity per label."""
    return profiles.product_profile(read_balanced(spark, folder, "silver_reviews"))


def embedding_profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean embedding similarities and principal components per label."""
    vectors = read_table(spark, folder, "review_vectors")
    return profiles.embedding_profile(_read_reviews(spark, folder), vectors)


def advanced_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return null rates and summary statistics for the novelty and advanced features."""
    reviews = read_balanced(spark, folder, "silver_reviews")
    return distributions.summarise_advanced_features(
        reviews, _read_annotations(spark, folder)
    )


def review_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews by split, language (top ten) and sentiment class."""
    return distributions.value_counts(
        _read_reviews(spark, folder), _read_annotations(spark, folder)
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of true, false and unlabelled rows in the latest feature snapshot."""
    return distributions.class_balance(read_latest_features(spark, folder))


def feature_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the latest feature snapshot's columns that contain nulls, highest null rate first."""
    return missing.null_rates(read_latest_features(spark, folder))


def feature_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts, mean, standard deviation, range and exact quartiles per model feature."""
    return distributions.describe_features(
        build_feature_matrix(read_latest_features(spark, folder))
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles for every model feature in a single pass."""
    return distributions.estimate_quartiles(
        build_feature_matrix(read_latest_features(spark, folder))
    )


def interaction_means_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the means of the three interaction features per label."""
    return profiles.interaction_means(
        build_feature_matrix(read_latest_features(spark, folder))
    )


def _read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_reviews")


def _read_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_annotations")
