"""Helpers shared by all feature families: key columns, the body filter and the annotation join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reviewmill.functions.text import has_words, tokens
from reviewmill.schema import UNKNOWN_LANGUAGE

KEY = "review_key"
PRODUCT = "product_parent"
CATEGORY = "product_category_id"
LANGUAGE = "detected_language"
TOKENS = "body_tokens"


def body() -> Column:
    return col("review_body")


def filter_nonempty_body(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose body contains words; per-word metrics are undefined otherwise."""
    return reviews.filter(has_words(body()))


def with_tokens(reviews: DataFrame) -> DataFrame:
    """Tokenize the body into the ``TOKENS`` column, unless that column already exists."""
    return (
        reviews
        if TOKENS in reviews.columns
        else reviews.withColumn(TOKENS, tokens(body()))
    )


def join_annotations(df: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join each review's language and sentiment probabilities.

    Compute text metrics before calling this, so the join shuffles numbers rather than raw text.
    """
    language = coalesce("language_tag", lit(UNKNOWN_LANGUAGE))
    return df.join(annotations, KEY, "left").withColumn(LANGUAGE, language)
