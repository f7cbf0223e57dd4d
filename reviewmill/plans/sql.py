"""DuckDB reference queries that the tests compare with the job reports."""

from reviewmill.features.sql import MODEL_READY_TABLE

BRONZE_COUNTS = """
SELECT dataset_split, 'bronze.reviews_' || dataset_split AS table_name, count(*) AS total_rows,
    count(corrupt_record) AS corrupt_rows
FROM bronze_reviews GROUP BY dataset_split
"""

GOLD_AUDIT = f"""
WITH snapshot AS MATERIALIZED ({MODEL_READY_TABLE}),
nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM snapshot)
    ON COLUMNS(*) INTO NAME item VALUE row_count
),
counts AS (
    SELECT 'orphans' AS check_name, * FROM nulls WHERE item = 'review_key'
    UNION ALL SELECT 'null_rate', * FROM nulls
    UNION ALL SELECT 'split', dataset_split, count(*) FROM snapshot GROUP BY ALL
    UNION ALL SELECT 'class_balance', coalesce(label::VARCHAR, 'unlabelled'), count(*)
    FROM snapshot GROUP BY ALL
),
shape AS (
    SELECT count(*) AS total_rows, (SELECT count(*) FROM nulls)::INT AS column_count FROM snapshot
)
SELECT counts.*,
    round(row_count * 100.0::DOUBLE / total_rows, if(check_name = 'class_balance', 1, 2)) AS pct,
    shape.*
FROM counts, shape WHERE check_name <> 'null_rate' OR pct > 0
"""
