"""DuckDB SQL batch equivalent of the product activity stream's final output, used by the tests."""

PRODUCT_ACTIVITY = """
SELECT product_parent, count(*) AS product_review_count, min(review_date) AS first_review_date,
    max(review_date) AS last_review_date,
    count(*) / nullif(max(review_date) - min(review_date), 0) AS reviews_per_day,
    max(same_day) AS max_reviews_same_day
FROM (
    SELECT *, count(review_date) OVER (PARTITION BY product_parent, review_date) AS same_day
    FROM silver_reviews
) GROUP BY product_parent
"""
