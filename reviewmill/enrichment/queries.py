"""Named queries that train a text model on the reviews in a folder and apply it to them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from reviewmill.features.base import KEY, LANGUAGE
from reviewmill.schema import SENTIMENT_CLASSES
from reviewmill.sources.filesystem import exists
from reviewmill.sources.tables import read_balanced, read_table

log = logging.getLogger(__name__)


def _read_reviews_and_annotations(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    reviews = read_balanced(spark, folder, "silver_reviews")
    return reviews, read_table(spark, folder, "review_annotations")
