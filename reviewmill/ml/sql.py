"""DuckDB SQL reference implementations of the model preprocessing, used by the tests."""

from reviewmill.ml.matrix import FEATURES, BOOLEAN_FEATURES, NUMERIC_FEATURES
from reviewmill.sources.sql import LATEST_SNAPSHOT

_IS_LABELLED = "dataset_split = 'train' AND label IS NOT NULL"

CATEGORY_LABEL_RATES = f"""
WITH labelled AS (SELECT * FROM ({LATEST_SNAPSHOT}) WHERE {_IS_LABELLED})
SELECT verified_x_category, count(*) AS review_count, avg(label::INT) AS label_rate,
    (SELECT avg(label::INT) FROM labelled) AS global_rate,
    row_number() OVER (ORDER BY label_rate DESC, verified_x_category) <= 5 AS in_top_five,
    row_number() OVER (ORDER BY label_rate, verified_x_category) <= 5 AS in_bottom_five
FROM labelled WHERE verified_x_category IS NOT NULL GROUP BY verified_x_category
"""

FEATURE_MATRIX = f"""
SELECT review_key, dataset_split, label,
    {", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)}
FROM (
    SELECT *,
        coalesce(
            avg(label::INT) FILTER ({_IS_LABELLED} AND verified_x_category IS NOT NULL)
                OVER (PARTITION BY verified_x_category),
            avg(label::INT) FILTER ({_IS_LABELLED}) OVER ()
        ) AS verified_cat_target_enc,
        body_sentiment_score * log_body_word_count AS sentiment_score_x_log_words,
        reviews_in_3day_window * body_sentiment_score AS burst_x_sentiment,
        char_ngram_entropy * log_body_word_count AS entropy_x_log_words,
        detected_language IS NOT DISTINCT FROM 'en' AS is_english,
        detected_language IS NOT DISTINCT FROM 'fr' AS is_french,
        vine_x_marketplace IS NOT DISTINCT FROM 'N_1' AS is_non_vine_mp1,
        body_sentiment_label IS NOT DISTINCT FROM 'negative' AS is_negative_sentiment
    FROM ({LATEST_SNAPSHOT})
)
"""


def _labelled_stat_sql(statistic: str, name: str) -> str:
    return f"{statistic}({name}) FILTER ({_IS_LABELLED}) OVER ()"


def _impute_median_sql(name: str) -> str:
    return f"coalesce({name}, {_labelled_stat_sql('median', name)}) AS {name}"


def _standardise_sql(name: str) -> str:
    has_variance = (
        f"{_labelled_stat_sql('min', name)} < {_labelled_stat_sql('max', name)}"
    )
    scale = f"if({has_variance}, {_labelled_stat_sql('stddev_pop', name)}, 1)"
    return (
        f"coalesce(({name} - {_labelled_stat_sql('avg', name)}) / {scale}, 0) AS {name}"
    )


STANDARDISED_MATRIX = f"""
SELECT review_key, dataset_split, {", ".join(map(_standardise_sql, NUMERIC_FEATURES))},
    {", ".join(f"coalesce({name}, 0) AS {name}" for name in BOOLEAN_FEATURES)}
FROM (SELECT * REPLACE ({", ".join(map(_impute_median_sql, NUMERIC_FEATURES))}) FROM ({FEATURE_MATRIX}))
"""


def _one_hot_sql(name: str) -> str:
    value = f"coalesce({name}, 'unknown')"
    categories = f"list_sort({_labelled_stat_sql('list', f'DISTINCT {value}')})"
    return f"[(category = {value})::DOUBLE FOR category IN {categories}]"


ONE_HOT = f"""
SELECT *, (3 - list_sum(one_hot))::INT AS unseen_count FROM (
    SELECT review_key, {_one_hot_sql("detected_language")} || {_one_hot_sql("vine_x_marketplace")}
        || {_one_hot_sql("verified_x_category")} AS one_hot
    FROM ({LATEST_SNAPSHOT})
)
"""
