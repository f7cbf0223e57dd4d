"""DuckDB reference queries for the metrics and error reports, used as test oracles."""

_SCORES_WITH_ERROR_TYPE = """(
    SELECT *, greatest(y_proba, 1 - y_proba) AS confidence,
        ['FN', 'Correct', 'FP'][y_pred - y_true + 2] AS error_type
    FROM holdout_scores
)"""
_ERROR_RATE = """count(*) AS row_count, count(*) FILTER (y_pred <> y_true) AS error_count,
    (2000 * error_count + row_count) // (2 * row_count) / 1000 AS error_rate"""

ROC_AUC = """
SELECT model_name, count(*) FILTER (y_true = 1) AS positives,
    count(*) FILTER (y_true = 0) AS negatives,
    (sum(mid_rank * y_true) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY y_proba)
        + (count(*) OVER (PARTITION BY model_name, y_proba) - 1) / 2 AS mid_rank
    FROM holdout_scores
) GROUP BY model_name
"""

CONFUSION_COUNTS = """
SELECT model_name,
    count(*) FILTER (y_true = 0 AND y_pred = 0) AS true_negatives,
    count(*) FILTER (y_true = 0 AND y_pred = 1) AS false_positives,
    count(*) FILTER (y_true = 1 AND y_pred = 0) AS false_negatives,
    count(*) FILTER (y_true = 1 AND y_pred = 1) AS true_positives
FROM holdout_scores GROUP BY model_name
"""

CLASS_METRICS = """
WITH per_class AS (
    SELECT model_name, side::VARCHAR AS class_name, count(*) FILTER (y_true = side) AS support,
        coalesce(avg((y_true = side)::INT) FILTER (y_pred = side), 0) AS precision_score,
        coalesce(avg((y_pred = side)::INT) FILTER (y_true = side), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score,
        avg((y_true = y_pred)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS side FROM holdout_scores) GROUP BY model_name, side
)
SELECT * FROM per_class
UNION ALL
SELECT model_name, 'macro', sum(support)::BIGINT, avg(COLUMNS('_score$')), max(accuracy)
FROM per_class GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(support)::BIGINT,
    sum(support * COLUMNS('_score$')) / sum(support), max(accuracy)
FROM per_class GROUP BY model_name
"""

ERROR_RATE_BY_LENGTH = f"""
SELECT model_name,
    CASE WHEN words <= 10 THEN '<10' WHEN words <= 30 THEN '10-30' WHEN words <= 80 THEN '30-80'
        WHEN words <= 200 THEN '80-200' ELSE '>200' END AS length_bucket,
    {_ERROR_RATE}
FROM (SELECT *, round(exp(log_body_word_count) - 1) AS words FROM holdout_scores)
WHERE words BETWEEN 1 AND 99999 GROUP BY model_name, length_bucket
"""

ERROR_RATE_BY_SEGMENT = f"""
SELECT model_name, segment_kind, segment_value, {_ERROR_RATE},
    (row_number() OVER (PARTITION BY model_name, segment_kind
        ORDER BY row_count DESC, segment_value))::INT AS size_rank,
    row_count >= 20 AND 100 * error_count > 15 * row_count AS is_flagged
FROM (
    SELECT *, unnest(['language', 'sentiment']) AS segment_kind,
        unnest([detected_language, body_sentiment_label]) AS segment_value
    FROM holdout_scores
) WHERE segment_value IS NOT NULL GROUP BY model_name, segment_kind, segment_value
"""

PREDICTION_CONFIDENCE = f"""
SELECT model_name, y_pred = y_true AS is_correct, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS row_share,
    avg(confidence) AS mean_confidence
FROM {_SCORES_WITH_ERROR_TYPE} GROUP BY model_name, is_correct
"""

ERROR_TYPE_PROFILE = f"""
SELECT model_name, error_type, feature_name, count(*) AS row_count, count(x) AS value_count,
    avg(x) AS mean_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75
FROM {_SCORES_WITH_ERROR_TYPE} UNPIVOT INCLUDE NULLS (x FOR feature_name IN (
    char_ngram_entropy, entropy_x_log_words, log_body_word_count, product_tfidf_novelty,
    body_sentiment_score, sentiment_arc, type_token_ratio, headline_body_cosine_sim,
    verified_cat_target_enc, is_non_vine_mp1
)) GROUP BY model_name, error_type, feature_name
"""

CONFIDENCE_HISTOGRAM = f"""
WITH ranges AS (
    SELECT model_name, error_type, list(confidence) AS confidences,
        if(max(confidence) - min(confidence) <= 1e-12, 0.5, 0) AS padding,
        min(confidence) - padding AS low, (max(confidence) + padding - low) / 30 AS width
    FROM {_SCORES_WITH_ERROR_TYPE} GROUP BY model_name, error_type
)
SELECT model_name, error_type, bin_number, low + bin_number * width AS bin_start,
    bin_start + width AS bin_end,
    len([c FOR c IN confidences IF least(29, floor((c - low) / width + 1e-9)) = bin_number])
        AS row_count,
    row_count / len(confidences) / width AS density
FROM (SELECT *, unnest(range(30))::INT AS bin_number FROM ranges)
"""
