"""Test that the partition count of the product profile join scales with the review count."""

import re

from reviewmill.reports.profiles import product_profile
from reviewmill.settings import TASK_ROWS
from reviewmill.sources.tables import read_table
from tests.support.compare import index_by_key, collect_records


def test_join_partition_count_scales_with_review_count(
    spark, tiny_tables, configure, capsys
):
    reviews_df = read_table(spark, tiny_tables, "silver_reviews")
    expected = index_by_key(collect_records(product_profile(reviews_df)), "label")
    configure({TASK_ROWS.key: 5, "spark.sql.autoBroadcastJoinThreshold": -1})
    profile_df = product_profile(reviews_df)
    profile_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(review_key#\d+L, (\d+)\)", capsys.readouterr().out
    )
    assert str(-(-reviews_df.count() // 5)) in partition_counts
    assert index_by_key(collect_records(profile_df), "label") == expected
