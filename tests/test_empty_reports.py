"""Test that reports still emit all their rows when there is no data to aggregate."""

from pyspark.sql.functions import lit

from reviewmill.reports import distributions
from reviewmill.sources.tables import read_table, write_table
from tests.support.compare import index_by_key, collect_records


def test_summary_includes_all_features_when_product_parent_is_null(spark, tiny_tables):
    reviews_df = read_table(spark, tiny_tables, "silver_reviews")
    null_product_df = reviews_df.withColumn("product_parent", lit(None).cast("long"))
    annotations_df = read_table(spark, tiny_tables, "review_annotations")
    summary = index_by_key(
        collect_records(
            distributions.summarise_advanced_features(null_product_df, annotations_df)
        ),
        "feature_name",
    )
    assert len(summary) == 8
    novelty = summary["product_tfidf_novelty"]
    assert novelty["row_count"] == 0 and novelty["mean_value"] is None
