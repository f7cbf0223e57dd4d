"""Temporal features that describe a review relative to its product's review history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofweek,
    lit,
    month,
    unix_date,
    when,
)

from reviewmill.features.base import KEY, PRODUCT
from reviewmill.functions.numeric import ratio
from reviewmill.operators.groups import Groups, transform_groups

DATE = "review_date"
# The first 10% of a product's reviews, rounded up, are flagged as early.
REVIEWS_PER_EARLY_REVIEW = 10
BURST_RADIUS_DAYS = 3

COLUMNS = (
    "dataset_max_date",
    "review_relative_rank",
    "product_review_count",
    "first_review_date",
    "last_review_date",
    "reviews_same_day",
    "review_age_days",
    "days_since_first_review",
    "review_month",
    "review_dayofweek",
    "is_early_review",
    "reviews_per_day",
)
BURST = "reviews_in_3day_window"


def temporal_features(reviews: DataFrame) -> DataFrame:
    """Compute each review's rank, age, early flag, same-day count and product review rate."""
    history_df = transform_groups(
        reviews.select(KEY, PRODUCT, DATE), [PRODUCT], with_history
    )
    return with_calendar_features(history_df, reviews).select(KEY, PRODUCT, *COLUMNS)


def review_bursts(reviews: DataFrame) -> DataFrame:
    """Count the other reviews of the same product written within three days of each review."""
    review_dates_df = reviews.select(KEY, PRODUCT, DATE)
    return transform_groups(review_dates_df, [PRODUCT], with_burst).select(KEY, BURST)


def with_history(rows: DataFrame, groups: Groups) -> DataFrame:
    """Add features based on the product's review history. Reviews with a null date rank last."""
    rows = groups.with_row_number(rows, [PRODUCT], [DATE, KEY], "review_relative_rank")
    rows = groups.with_totals(
        rows,
        [PRODUCT],
        product_review_count=count("*"),
        first_review_date=F.min(DATE),
        last_review_date=F.max(DATE),
    )
    rows = groups.with_totals(rows, [PRODUCT, DATE], reviews_same_day=count("*"))
    prior_review_count = col("review_relative_rank") - 1
    is_early = prior_review_count * REVIEWS_PER_EARLY_REVIEW < col(
        "product_review_count"
    )
    return rows.withColumns(
        {
            "days_since_first_review": datediff(DATE, "first_review_date").cast("long"),
            "is_early_review": is_early,
            "reviews_per_day": reviews_per_day(),
        }
    )


def with_calendar_features(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add month, day of week (Sunday is 0) and age as of the latest date in ``reviews``."""
    max_date = lit(reviews.agg(F.max(DATE)).first()[0]).cast("date")
    return rows.withColumns(
        {
            "dataset_max_date": max_date,
            "review_age_days": datediff(max_date, DATE).cast("long"),
            "review_month": month(DATE).cast("long"),
            "review_dayofweek": (dayofweek(DATE) - 1).cast("long"),
        }
    )


def with_burst(rows: DataFrame, groups: Groups) -> DataFrame:
    """Add the burst count. Reviews with a null product are unrelated, so their count is 0."""
    days_df = rows.withColumn("day", unix_date(DATE))
    counts_df = groups.with_range_count(
        days_df, [PRODUCT], "day", BURST_RADIUS_DAYS, BURST
    )
    other_review_count = when(col(PRODUCT).isNull(), 0).otherwise(col(BURST) - 1)
    return counts_df.withColumn(BURST, other_review_count).drop("day")


def reviews_per_day() -> Column:
    """Divide a product's review count by the days from first to last review; null if 0 days."""
    return ratio(
        "product_review_count", datediff("last_review_date", "first_review_date")
    )
