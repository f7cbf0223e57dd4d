"""Named queries that prepare, train and compare models on the latest feature snapshot."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from reviewmill.ml.matrix import TargetEncoding, build_feature_matrix
from reviewmill.operators.staging import new_scratch_path, stage
from reviewmill.schema import is_labelled
from reviewmill.sources.snapshots import read_latest_features

CATEGORICAL_COLUMNS = ("detected_language", "vine_x_marketplace", "verified_x_category")
BASELINES = {}
CLASSIFIERS = {**BASELINES}


def model_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 53 model features per review, with target encoding, interactions and flags."""
    return build_feature_matrix(read_latest_features(spark, folder))


def category_label_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label rate per purchase status and category, flagging the top and bottom five."""
    return TargetEncoding.fit(read_latest_features(spark, folder)).report()
