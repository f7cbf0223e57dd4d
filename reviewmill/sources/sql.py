"""DuckDB SQL reference implementations of the storage queries, used by the tests."""

LATEST_SNAPSHOT = """
SELECT * FROM feature_snapshots WHERE load_date = (SELECT max(load_date) FROM feature_snapshots)
"""

DENSE_INDEX = """
SELECT review_key, dataset_split, if(dataset_split = 'train', label, NULL) AS label,
    row_number() OVER (
        ORDER BY dataset_split <> 'train', dataset_split, source_file, line_number, review_key
    ) - 1 AS dense_index
FROM silver_reviews
"""

SNAPSHOT_EXPORTS = """
SELECT load_date, 1 AS snapshots_present, count(*) AS row_count,
    (SELECT count(*) - 1 FROM (DESCRIBE feature_snapshots))::INT AS column_count,
    lag(count(*), 1, 0) OVER (ORDER BY load_date) AS rows_replaced
FROM feature_snapshots GROUP BY load_date
"""

VECTORS_PER_REVIEW = """
SELECT review_key, body_embedding, headline_embedding, title_embedding
FROM silver_reviews LEFT JOIN review_vectors USING (review_key)
"""

LATEST_SNAPSHOT_SPLITS = f"""
SELECT dataset_split, load_date, count(*) AS row_count, count(label) AS labelled_rows,
    count(*) FILTER (label) AS true_rows
FROM ({LATEST_SNAPSHOT}) GROUP BY ALL
"""

LAYER_TABLE_SIZES = f"""
SELECT 'bronze' AS table_schema, 'reviews_raw' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE bronze_reviews))::INT AS column_count
FROM bronze_reviews
UNION ALL
SELECT 'silver', 'cleaned_data', count(*), (SELECT count(*) FROM (DESCRIBE silver_reviews))::INT
FROM silver_reviews
UNION ALL
SELECT 'gold', 'ml_features', count(*), (SELECT count(*) - 1 FROM (DESCRIBE feature_snapshots))::INT
FROM ({LATEST_SNAPSHOT})
"""

RETAINED_SNAPSHOTS = """
WITH stored AS (
    SELECT 'ml_features' AS table_name, load_date, count(*) AS n FROM feature_snapshots GROUP BY ALL
    UNION ALL SELECT 'embeddings', DATE '2024-01-01', count(*) FROM review_vectors
),
judged AS (SELECT *, load_date = max(load_date) OVER (PARTITION BY table_name) AS stays FROM stored)
SELECT table_name, load_date, if(stays, 'kept', 'removed') AS retention_action, n AS rows_before,
    if(stays, n, 0) AS rows_after, 1 AS snapshots_present
FROM judged
"""
