"""Review schema and dataset split definitions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Review fields in source file order. Held-out files omit the last field, the label.
REVIEW_FIELDS = (
    "row_id",
    "product_id",
    "product_parent",
    "product_title",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
    "marketplace_id",
    "product_category_id",
    "label",
)
HELD_OUT_FIELDS = REVIEW_FIELDS[:-1]

# Maps the short name of each free-text field to its column name.
TEXT_FIELDS = {
    "body": "review_body",
    "headline": "review_headline",
    "title": "product_title",
}

TRAIN = "train"
HELD_OUT_SPLITS = ("test", "validation")
SPLITS = (TRAIN, *HELD_OUT_SPLITS)

SENTIMENT_CLASSES = ("negative", "neutral", "positive")
UNKNOWN_LANGUAGE = "unknown"


def is_train() -> Column:
    return col("dataset_split") == TRAIN


def is_labelled() -> Column:
    """Return a predicate for labelled training rows; labels in other splits are ignored."""
    return is_train() & col("label").isNotNull()


def expected_field_count() -> Column:
    """Return the number of fields expected in a well-formed line of the row's split."""
    return when(is_train(), len(REVIEW_FIELDS)).otherwise(len(HELD_OUT_FIELDS))
