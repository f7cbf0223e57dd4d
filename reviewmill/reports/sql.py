"""DuckDB SQL reference implementations of the reports, used to compute expected test results."""

from reviewmill.features import sql as features
from reviewmill.ml.sql import FEATURE_MATRIX
from reviewmill.sources.sql import LATEST_SNAPSHOT


def _percent_sql(numerator: str, denominator: str, scale_factor: int = 100) -> str:
    """Build SQL for a percentage rounded half up to 1/scale_factor using integer arithmetic."""
    return f"(200 * {scale_factor} * {numerator} + {denominator}) // nullif(2 * {denominator}, 0) / {scale_factor}"


def _null_counts_sql(relation: str) -> str:
    return f"""(
        UNPIVOT (SELECT count(*) AS all_rows, count(*) - count(COLUMNS(*)) FROM {relation})
        ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME column_name VALUE absent
    )"""


FINAL_VALIDATION = """
SELECT count(*) AS rows_after_cleaning,
    count(nullif(detected_issues, '')) AS rows_with_detected_issues,
    count(*) FILTER (record_origin LIKE '%repaired%') AS repaired_rows,
    count(*) - count(product_id) AS null_product_id,
    count(*) - count(review_date) AS null_review_date,
    count(*) - count(vine) AS invalid_vine,
    count(*) - count(verified_purchase) AS invalid_verified_purchase,
    count(*) FILTER (dataset_split = 'train' AND label IS NULL) AS invalid_train_label
FROM silver_reviews
"""

ORIGIN_BREAKDOWN = """
SELECT dataset_split, record_origin, count(*) AS row_count FROM silver_reviews GROUP BY ALL
"""

MISSING_PROFILE = f"""
SELECT column_name,
    replace(lower(split_part(column_type, ' ', 1)), 'varchar', 'string') AS data_type,
    absent AS missing_count, {_percent_sql("absent", "all_rows")} AS missing_pct
FROM {_null_counts_sql("silver_reviews WHERE dataset_split = 'train'")}
JOIN (DESCRIBE silver_reviews) USING (column_name)
"""

MISSING_BY_TYPE_FAMILY = f"""
SELECT CASE data_type WHEN 'bigint' THEN 'numeric' WHEN 'boolean' THEN 'boolean'
        WHEN 'string' THEN 'text_or_category' ELSE 'datetime' END AS type_family,
    count(*) AS column_count, sum(missing_count)::BIGINT AS total_missing,
    avg(missing_pct) AS avg_missing_pct
FROM ({MISSING_PROFILE}) GROUP BY type_family
"""

NULL_RATES = f"""
SELECT column_name, absent AS null_count, {_percent_sql("absent", "all_rows")} AS null_pct,
    (row_number() OVER (ORDER BY absent DESC, column_name))::INT AS null_rank
FROM {_null_counts_sql(f"({LATEST_SNAPSHOT})")} WHERE null_pct > 0
"""

TEMPORAL_SUMMARY = f"""
SELECT count(*) AS total_rows, count(*) FILTER (is_early_review) AS early_reviews,
    round(avg(review_age_days), 1) AS avg_age_days,
    round(avg(days_since_first_review), 1) AS avg_days_since_first,
    max(product_review_count) AS max_reviews_per_product,
    round(avg(reviews_per_day), 3) AS avg_reviews_per_day
FROM ({features.TEMPORAL_FEATURES})
"""

TEXT_PROFILE = f"""
WITH shown(feature_name, decimals) AS (
    VALUES ('body_word_count', 1), ('type_token_ratio', 3), ('body_lang_zscore', 3),
        ('exclamation_density', 4), ('body_sentiment_polarity', 3), ('sentiment_mismatch', 3),
        ('flesch_reading_ease', 2), ('repetition_ratio', 4), ('body_bigram_diversity', 3),
        ('measurement_density', 4), ('price_reference_density', 4),
        ('quantitative_evidence_score', 4), ('evidence_cat_zscore', 3), ('first_person_density', 4),
        ('superlative_density', 4), ('specificity_score', 4),
        ('body_word_count_pctile_in_product', 3)
), joined AS (
    SELECT label, body_word_count::DOUBLE AS body_word_count,
        COLUMNS('_(ratio|zscore|density|polarity|mismatch|ease|diversity|score|in_product)$')
    FROM silver_reviews
    JOIN ({features.LEXICAL_FEATURES}) USING (review_key)
    JOIN ({features.SENTIMENT_FEATURES}) USING (review_key)
    JOIN ({features.READABILITY}) USING (review_key)
    JOIN ({features.TEXT_STYLE}) USING (review_key)
    JOIN ({features.EVIDENCE_FEATURES}) USING (review_key)
    JOIN ({features.SPECIFICITY_FEATURES}) USING (review_key)
    WHERE label IS NOT NULL
)
SELECT label, feature_name, count(*) AS review_count, round(avg(x), decimals) AS mean_value
FROM joined UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(* EXCLUDE (label))))
JOIN shown USING (feature_name) GROUP BY label, feature_name, decimals
"""

PRODUCT_PROFILE = f"""
SELECT label, count(*) AS review_count, count(review.product_parent) AS novelty_reviews,
    round(avg(product_tfidf_novelty), 3) AS avg_novelty,
    round(avg(product_review_rank_novelty), 3) AS avg_rank_novelty,
    round(avg(product_vocab_expansion_ratio), 3) AS avg_vocab_expansion,
    round(avg(product_popularity_pctile), 3) AS avg_pop_pctile,
    round(avg(category_review_density), 2) AS avg_cat_density,
    round(avg(popularity_weight), 2) AS avg_pop_weight,
    count(*) FILTER (early_in_popular_product) AS early_in_popular,
    count(*) FILTER (vine_in_sparse_product) AS vine_sparse
FROM silver_reviews review
JOIN ({features.PRODUCT_CONTEXT}) USING (review_key)
LEFT JOIN ({features.TFIDF_NOVELTY}) USING (review_key)
LEFT JOIN ({features.VOCABULARY_EXPANSION}) USING (review_key)
WHERE label IS NOT NULL GROUP BY label
"""

VALUE_COUNTS = f"""
SELECT column_name, column_value, count(*) AS row_count,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value))::INT
        AS value_rank
FROM (
    SELECT dataset_split, coalesce(language_tag, 'unknown') AS detected_language,
        body_sentiment_label
    FROM silver_reviews LEFT JOIN review_annotations USING (review_key)
    LEFT JOIN ({features.SENTIMENT_FEATURES}) USING (review_key)
) UNPIVOT (column_value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, column_value QUALIFY value_rank <= 10
"""

CLASS_BALANCE = f"""
SELECT coalesce(label::VARCHAR, 'unlabelled') AS label_value, count(*) AS row_count,
    {_percent_sql("count(*)", "sum(count(*)) OVER ()", 10)} AS pct
FROM ({LATEST_SNAPSHOT}) GROUP BY label
"""

FEATURE_DESCRIPTIONS = f"""
SELECT feature_name, count(x) AS value_count, count(*) - count(x) AS null_count,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM (SELECT * EXCLUDE (review_key, dataset_split, label) FROM ({FEATURE_MATRIX}))
UNPIVOT INCLUDE NULLS (x FOR feature_name IN (COLUMNS(*))) GROUP BY feature_name
"""

INTERACTION_MEANS = f"""
SELECT feature_name, avg(x) FILTER (NOT label) AS mean_when_false,
    avg(x) FILTER (label) AS mean_when_true
FROM ({FEATURE_MATRIX}) UNPIVOT INCLUDE NULLS (
    x FOR feature_name IN (sentiment_score_x_log_words, burst_x_sentiment, entropy_x_log_words)
) GROUP BY feature_name
"""
