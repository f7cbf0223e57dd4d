"""Incrementally update each product's review count, date range, review rate and peak daily count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from reviewmill.features.base import PRODUCT
from reviewmill.features.temporal import DATE, reviews_per_day
from reviewmill.sources.lake import MergeTable

INPUT_SCHEMA = "product_parent bigint, review_date date"
STORED_SCHEMA = """
    product_parent bigint, product_review_count bigint, first_review_date date,
    last_review_date date, max_reviews_same_day bigint
"""


class ProductActivity:
    """A per-product table updated from streaming aggregations by product and by (product, day).

    Spark keeps the running counts in the state store and emits those updated by each micro-batch.
    Every stored metric is monotonic, so merging is a min or max and replays are idempotent. There
    is no watermark because reviews may arrive years late.
    """

    def __init__(self, spark: SparkSession, lake: str):
        self.path = f"{lake}/product_activity"
        self.table = MergeTable(
            spark,
            self.path,
            STORED_SCHEMA,
            lambda base_df, changes_df: _aggregate_product_stats(
                base_df.unionByName(changes_df)
            ),
        )

    def start(
        self, reviews: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        counts_df = (
            reviews.select(PRODUCT, DATE, col(DATE).alias("day"))
            .groupingSets([[PRODUCT], [PRODUCT, "day"]], PRODUCT, "day")
            .agg(
                count("*").alias("product_review_count"),
                F.min(DATE).alias("first_review_date"),
                F.max(DATE).alias("last_review_date"),
            )
        )
        daily_count = when(
            col("day").isNotNull(), col("product_review_count")
        ).otherwise(0)
        updates_df = counts_df.withColumn("max_reviews_same_day", daily_count)
        writer = updates_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.table.upsert(_aggregate_product_stats(batch_df))
        )
        return start(writer, f"{self.path}/_progress", trigger_interval)

    def read(self) -> DataFrame:
        return self.table.read().select(
            PRODUCT,
            "product_review_count",
            "first_review_date",
            "last_review_date",
            reviews_per_day().alias("reviews_per_day"),
            "max_reviews_same_day",
        )


def _aggregate_product_stats(stats_df: DataFrame) -> DataFrame:
    return stats_df.groupBy(PRODUCT).agg(
        F.max("product_review_count").alias("product_review_count"),
        F.min("first_review_date").alias("first_review_date"),
        F.max("last_review_date").alias("last_review_date"),
        F.max("max_reviews_same_day").alias("max_reviews_same_day"),
    )
