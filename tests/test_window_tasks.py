"""Test that product windows scale their partition count without changing results.

The reviews are synthetic.
"""

import pytest

from reviewmill.features import temporal
from reviewmill.settings import HOT_GROUP_ROWS, TASK_ROWS
from tests.support.compare import assert_rows_equal, collect_records


def make_reviews(spark, num_rows: int, product_expr: str = "nullif(id div 4, 3)"):
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "id AS review_key",
        f"{product_expr} AS product_parent",
        "id % 3 AS product_category_id",
        "date_add(date '2020-01-01', int(nullif(id % 9, 8))) AS review_date",
        "'N' AS vine",
        "'Y' AS verified_purchase",
    )


@pytest.mark.parametrize(
    "features", [temporal.review_bursts, temporal.temporal_features]
)
def test_partition_count_scales_with_review_count(spark, configure, features):
    configure({TASK_ROWS.key: 10})
    expected = [factor * spark.sparkContext.defaultParallelism for factor in (2, 5)]
    actual = [
        features(make_reviews(spark, 10 * num_partitions)).rdd.getNumPartitions()
        for num_partitions in expected
    ]
    assert actual == expected


def test_skew_handling_preserves_results_for_hot_and_regular_products(spark, configure):
    num_rows = 20 * spark.sparkContext.defaultParallelism + 40
    reviews_df = make_reviews(spark, num_rows, "nullif(greatest(id div 4, 10), 12)")
    expected = collect_records(temporal.review_bursts(reviews_df))
    configure({TASK_ROWS.key: 20, HOT_GROUP_ROWS.key: 25})
    assert_rows_equal(temporal.review_bursts(reviews_df), expected)
