"""Model error analysis by review length, language, sentiment, confidence and feature."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from reviewmill.operators.describe import QUARTILES, describe
from reviewmill.operators.joins import join_lookup
from reviewmill.operators.staging import materialise_lookup

# Inclusive (min, max) word count of each length bucket.
LENGTH_BUCKETS = {
    "<10": (1, 10),
    "10-30": (11, 30),
    "30-80": (31, 80),
    "80-200": (81, 200),
    ">200": (201, 99_999),
}
SEGMENTS = {"language": "detected_language", "sentiment": "body_sentiment_label"}
# Flag segments with at least FLAG_MIN_ROWS rows and an error rate above FLAG_ERROR_RATE.
FLAG_MIN_ROWS = 20
FLAG_ERROR_RATE = 0.15

PROFILED_FEATURES = (
    "char_ngram_entropy",
    "entropy_x_log_words",
    "log_body_word_count",
    "product_tfidf_novelty",
    "body_sentiment_score",
    "sentiment_arc",
    "type_token_ratio",
    "headline_body_cosine_sim",
    "verified_cat_target_enc",
    "is_non_vine_mp1",
)
# Columns that error analysis requires for each scored review.
REVIEW_COLUMNS = (*SEGMENTS.values(), *PROFILED_FEATURES)
HISTOGRAM_BINS = 30


def error_rate_by_length(scores: DataFrame) -> DataFrame:
    """Compute error rates per model and length bucket, excluding reviews with no word count."""
    word_count = F.round(expm1("log_body_word_count"))
    bucket = coalesce(
        *[
            when(col("words").between(*bounds), name)
            for name, bounds in LENGTH_BUCKETS.items()
        ]
    )
    bucketed = scores.withColumn("words", word_count).withColumn(
        "length_bucket", bucket
    )
    return _error_rates(bucketed.dropna(subset="length_bucket"), ["length_bucket"])


def error_rate_by_segment(scores: DataFrame) -> DataFrame:
    """Compute error rates per model and language or sentiment; flag large, high-error segments."""
    segment_cols = [col(column).alias(kind) for kind, column in SEGMENTS.items()]
    segments = scores.unpivot(
        ["model_name", "y_true", "y_pred"],
        segment_cols,
        "segment_kind",
        "segment_value",
    ).dropna(subset="segment_value")
    size_window = Window.partitionBy("model_name", "segment_kind").orderBy(
        desc("row_count"), "segment_value"
    )
    has_high_error_rate = col("error_count") / col("row_count") > FLAG_ERROR_RATE
    return _error_rates(segments, ["segment_kind", "segment_value"]).withColumns(
        {
            "size_rank": row_number().over(size_window),
            "is_flagged": (col("row_count") >= FLAG_MIN_ROWS) & has_high_error_rate,
        }
    )


def prediction_confidence(scores: DataFrame) -> DataFrame:
    """Compute count, share and mean confidence of correct and incorrect predictions per model."""
    outcomes = scores.groupBy("model_name", (~_is_error()).alias("is_correct")).agg(
        count("*").alias("row_count"), avg(_confidence()).alias("mean_confidence")
    )
    share = col("row_count") / F.sum("row_count").over(Window.partitionBy("model_name"))
    return outcomes.select(
        "model_name",
        "is_correct",
        "row_count",
        share.alias("row_share"),
        "mean_confidence",
    )


def error_type_feature_profile(
    scores: DataFrame, features: Sequence[str] = PROFILED_FEATURES
) -> DataFrame:
    """Compute each feature's mean and exact quartiles per model and error type (Correct/FP/FN)."""
    return describe(
        scores.withColumn("error_type", _error_type()),
        ["model_name", "error_type"],
        features,
        lambda value: {
            "row_count": count("*"),
            "value_count": count(value),
            "mean_value": avg(value),
        },
        QUARTILES,
    )


def confidence_histogram(
    scores: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute confidence density per model and error type, in equal bins over the group's range."""
    keys = ["model_name", "error_type"]
    confidences = scores.select(
        "model_name", _error_type().alias("error_type"), _confidence().alias("at")
    )
    min_confidence = F.min("at")
    max_confidence = F.max("at")
    padding = when(max_confidence - min_confidence <= 1e-12, 0.5).otherwise(0.0)
    low = min_confidence - padding
    high = max_confidence + padding
    ranges = materialise_lookup(
        confidences.groupBy(*keys).agg(
            low.alias("low"),
            ((high - low) / num_bins).alias("width"),
            count("*").alias("total"),
        )
    )
    # The epsilon stops floating-point error from pushing a value on a bin edge into the lower bin.
    raw_bin = floor((col("at") - col("low")) / col("width") + 1e-9)
    bin_number = least(raw_bin, lit(num_bins - 1)).cast("int").alias("bin_number")
    counts = join_lookup(confidences, ranges, keys).groupBy(*keys, bin_number).count()

    all_bins = ranges.withColumn(
        "bin_number", explode(sequence(lit(0), lit(num_bins - 1)))
    )
    bin_start = col("low") + col("bin_number") * col("width")
    row_count = coalesce("count", lit(0))
    return all_bins.join(counts, [*keys, "bin_number"], "left").select(
        *keys,
        "bin_number",
        bin_start.alias("bin_start"),
        (bin_start + col("width")).alias("bin_end"),
        row_count.alias("row_count"),
        (row_count / col("total") / col("width")).alias("density"),
    )


def _error_rates(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    error_count = count_if(_is_error())
    return scores.groupBy("model_name", *keys).agg(
        count("*").alias("row_count"),
        error_count.alias("error_count"),
        F.round(error_count / count("*"), 3).alias("error_rate"),
    )


def _is_error() -> Column:
    return col("y_pred") != col("y_true")


def _error_type() -> Column:
    return when(~_is_error(), "Correct").when(col("y_pred") == 1, "FP").otherwise("FN")


def _confidence() -> Column:
    return greatest("y_proba", 1 - col("y_proba"))
