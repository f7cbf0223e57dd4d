"""Named queries that evaluate the stored holdout predictions in a folder."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.evaluation import errors
from reviewmill.sources.tables import read_table


def error_rate_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's error rate by review length bucket."""
    return errors.error_rate_by_length(_read_scores(spark, folder))


def error_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's error rate by language and sentiment, flagging high-error segments."""
    return errors.error_rate_by_segment(_read_scores(spark, folder))


def prediction_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's mean confidence for correct and incorrect predictions."""
    return errors.prediction_confidence(_read_scores(spark, folder))


def error_type_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ten key features across correct predictions, false positives and false negatives."""
    return errors.error_type_feature_profile(_read_scores(spark, folder))


def confidence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build confidence histograms for correct predictions, false positives and false negatives."""
    return errors.confidence_histogram(_read_scores(spark, folder))


def _read_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_scores")
