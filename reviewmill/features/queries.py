"""Named queries that compute feature tables from the silver reviews in a folder."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.features import (
    temporal,
)
from reviewmill.features.base import KEY, filter_nonempty_body
from reviewmill.sources.tables import read_balanced, read_table


def temporal_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each review's chronological rank, age, early-review flag and product review rate."""
    return temporal.temporal_features(_read_reviews(spark, folder))


def review_burst_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count the other reviews of the same product within three days of each review."""
    return temporal.review_bursts(_read_reviews(spark, folder))


def _read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_reviews")


def _read_repartitioned_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_balanced(spark, folder, "silver_reviews")


def _read_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_annotations")


def _read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_vectors")
