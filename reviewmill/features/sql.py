"""DuckDB reference queries for the feature tables, using plain windows, used as test oracles."""

_SPACE = r"\t-\r\x85\pZ"
_HAS_BODY = "trim(review_body, ' ') <> ''"
_WORD_COUNT = "len(string_split(trim(review_body, ' '), ' '))"
_ANNOTATED = """(
    SELECT *, coalesce(language_tag, 'unknown') AS detected_language
    FROM silver_reviews LEFT JOIN review_annotations USING (review_key)
)"""


def _count_matches(pattern: str, text: str = "review_body") -> str:
    return f"len(regexp_extract_all({text}, '{pattern}'))"


def _tokens(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[^{_SPACE}]+')"


def _terms(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\pL\pN_]{{2,}}')"


def _distinct_ascii_words(text: str) -> str:
    return (
        f"list_distinct([term FOR term IN {_terms(text)} IF term SIMILAR TO '[a-z]+'])"
    )


def _zscore(value: str, partition_col: str) -> str:
    over = f"OVER (PARTITION BY {partition_col})"
    return f"""CASE WHEN min({value}) {over} < max({value}) {over}
        THEN ({value} - avg({value}) {over}) / stddev_samp({value}) {over} END"""


def _polarity(probs: str) -> str:
    return f"(coalesce({probs}.positive, 0) - coalesce({probs}.negative, 0))"


def _sentiment_columns(prefix: str, text: str) -> str:
    probs = f"{prefix}_probs"
    has_sentiment = f"trim({text}, ' ') <> '' AND {probs} IS NOT NULL"
    class_probs = f"[coalesce(p, 0) FOR p IN [{probs}.negative, {probs}.neutral, {probs}.positive]]"
    argmax_label = f"['negative', 'neutral', 'positive'][list_position({class_probs}, list_max({class_probs}))]"
    return f"""if({has_sentiment}, {argmax_label}, NULL) AS {prefix}_sentiment_label,
        if({has_sentiment}, list_max({class_probs}), NULL) AS {prefix}_sentiment_score,
        if({has_sentiment}, {_polarity(probs)}, NULL) AS {prefix}_sentiment_polarity"""


_SENTENCE_COUNT = f"greatest({_count_matches('[.!?]+')}, 1)"

TEMPORAL_FEATURES = """
SELECT review_key, product_parent,
    (SELECT max(review_date) FROM silver_reviews) AS dataset_max_date,
    row_number() OVER (product ORDER BY review_date NULLS LAST, review_key) AS review_relative_rank,
    count(*) OVER product AS product_review_count,
    min(review_date) OVER product AS first_review_date,
    max(review_date) OVER product AS last_review_date,
    count(*) OVER (PARTITION BY product_parent, review_date) AS reviews_same_day,
    (SELECT max(review_date) FROM silver_reviews) - review_date AS review_age_days,
    review_date - first_review_date AS days_since_first_review,
    month(review_date) AS review_month,
    isodow(review_date) % 7 AS review_dayofweek,
    review_relative_rank <= (product_review_count + 9) // 10 AS is_early_review,
    product_review_count / nullif(last_review_date - first_review_date, 0) AS reviews_per_day
FROM silver_reviews
WINDOW product AS (PARTITION BY product_parent)
"""

REVIEW_BURSTS = """
SELECT review_key, (
    SELECT count(*) FROM silver_reviews other
    WHERE other.product_parent = own.product_parent AND other.review_key <> own.review_key
        AND coalesce(abs(other.review_date - own.review_date) <= 3,
            other.review_date IS NULL AND own.review_date IS NULL)
) AS reviews_in_3day_window
FROM silver_reviews own
"""

PRODUCT_CONTEXT = f"""
SELECT review_key, product_review_count,
    percent_rank() OVER (category ORDER BY product_review_count) AS product_popularity_pctile,
    round((avg(product_review_count) OVER category)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS category_review_density,
    count(DISTINCT history.product_parent) OVER category AS category_product_count,
    is_early_review AND product_popularity_pctile > 0.75 AS early_in_popular_product,
    vine = 'Y' AND product_review_count < 10 AS vine_in_sparse_product,
    verified_purchase = 'Y' AND product_popularity_pctile > 0.75 AS verified_in_popular_product,
    days_since_first_review * product_popularity_pctile AS days_since_first_x_popularity,
    round((product_popularity_pctile * product_review_count)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS popularity_weight
FROM silver_reviews JOIN ({TEMPORAL_FEATURES}) history USING (review_key)
WINDOW category AS (PARTITION BY product_category_id)
"""

TFIDF_NOVELTY = f"""
WITH review AS (
    SELECT review_key, product_parent, review_body, count(*) OVER (PARTITION BY product_parent) AS n
    FROM silver_reviews WHERE product_parent IS NOT NULL
), weighted AS (
    SELECT review_key, product_parent, term, (1 + ln(count(*)))
        * (1 + ln((1 + n) / (1 + count(*) OVER (PARTITION BY product_parent, term)))) AS weight
    FROM (SELECT *, unnest({_terms("review_body")}) AS term FROM review)
    GROUP BY review_key, product_parent, n, term
), scaled AS (
    SELECT *, weight / sqrt(sum(weight ^ 2) OVER (PARTITION BY review_key)) AS unit FROM weighted
), summed AS (
    SELECT product_parent, term, sum(unit) AS total,
        sum(sum(unit) ^ 2) OVER (PARTITION BY product_parent) AS squares
    FROM scaled GROUP BY product_parent, term
), compared AS (
    SELECT review_key, sum(unit * (total - unit)) AS dot,
        any_value(squares) + sum((total - unit) ^ 2 - total ^ 2) AS others
    FROM scaled JOIN summed USING (product_parent, term) GROUP BY review_key
), scored AS (
    SELECT review_key, product_parent,
        CASE WHEN n > 1 AND count(dot) OVER (PARTITION BY product_parent) > 0
            THEN round(1 - if(dot > 0, dot / sqrt(others), 0), 9) END AS product_tfidf_novelty
    FROM review LEFT JOIN compared USING (review_key)
)
SELECT *, percent_rank() OVER (PARTITION BY product_parent ORDER BY product_tfidf_novelty)
    AS product_review_rank_novelty
FROM scored
"""

VOCABULARY_EXPANSION = f"""
WITH review AS (
    SELECT review_key, product_parent, list_distinct({_tokens("review_body")}) AS tokens,
        row_number() OVER (PARTITION BY product_parent ORDER BY review_date NULLS LAST, review_key)
            AS place
    FROM silver_reviews WHERE product_parent IS NOT NULL
), introduced AS (
    SELECT review_key, count(*) AS new_tokens FROM (
        SELECT arg_min(review_key, place) AS review_key
        FROM (SELECT *, unnest(tokens) AS token FROM review) GROUP BY product_parent, token
    ) GROUP BY review_key
)
SELECT review_key, product_parent,
    if(place > 1, coalesce(new_tokens, 0) / nullif(len(tokens), 0), NULL)
        AS product_vocab_expansion_ratio
FROM review LEFT JOIN introduced USING (review_key)
"""

VOCABULARY_OVERLAP = f"""
WITH used AS (
    SELECT review_key, count(*) OVER (PARTITION BY product_parent, word) > 1 AS by_others
    FROM (SELECT *, unnest({_distinct_ascii_words("review_body")}) AS word FROM silver_reviews)
), shares AS (SELECT review_key, avg(by_others::INT) AS common FROM used GROUP BY review_key)
SELECT review_key, if(count(product_parent) OVER (PARTITION BY product_parent) > 1, common, NULL)
    AS vocab_overlap_with_product
FROM silver_reviews LEFT JOIN shares USING (review_key)
"""

LEXICAL_FEATURES = f"""
SELECT review_key, detected_language,
    {_WORD_COUNT} AS body_word_count,
    coalesce(len(string_split(nullif(trim(review_headline, ' '), ''), ' ')), 0)
        AS headline_word_count,
    headline_word_count / body_word_count AS headline_body_ratio,
    list_unique({_tokens("review_body")}) / nullif(len({_tokens("review_body")}), 0)
        AS type_token_ratio,
    {_count_matches("[!]")} AS exclamation_count,
    {_count_matches("[?]")} AS question_count,
    greatest({_count_matches("[.]")}, 1) AS sentence_count_approx,
    exclamation_count / sentence_count_approx AS exclamation_density,
    question_count / sentence_count_approx AS question_density,
    {_count_matches("[^ ]")} / body_word_count AS avg_word_length,
    concat(vine, '_', marketplace_id) AS vine_x_marketplace,
    concat(verified_purchase, '_', product_category_id) AS verified_x_category,
    {_zscore(_WORD_COUNT, "detected_language")} AS body_lang_zscore,
    {_zscore(_WORD_COUNT, "product_category_id")} AS body_cat_zscore
FROM {_ANNOTATED} WHERE {_HAS_BODY}
"""

_BREAK_TAG = r"<br[\t-\r ]*/?>"
RAW_MARKUP = f"""
SELECT row_index, {_count_matches("&[a-zA-Z]+;|&#[0-9]+")} / {_WORD_COUNT} AS html_entity_density,
    {_count_matches(_BREAK_TAG)} AS paragraph_break_count,
    paragraph_break_count > 1 AS has_structured_body
FROM bronze_reviews WHERE {_HAS_BODY}
"""

TEXT_STYLE = f"""
SELECT review_key,
    if(len(pieces) > 1, 1 - list_unique(pieces) / len(pieces), 0) AS repetition_ratio,
    if(len(tokens) > 1,
        list_unique([tokens[i:i + 1] FOR i IN range(1, len(tokens))]) / (len(tokens) - 1),
        NULL) AS body_bigram_diversity,
    {_count_matches("[A-Z]")} / nullif({_count_matches("[A-Za-z]")}, 0) AS uppercase_ratio,
    {_count_matches("[0-9]")} / {_WORD_COUNT} AS digit_density,
    {_SENTENCE_COUNT} AS sentence_count,
    {_WORD_COUNT} / sentence_count AS avg_sentence_length
FROM (
    SELECT *, {_tokens("review_body")} AS tokens,
        regexp_extract_all(lower(review_body), '[^.!?{_SPACE}]([^.!?]*[^.!?{_SPACE}])?') AS pieces
    FROM silver_reviews WHERE {_HAS_BODY}
)
"""

TEXT_OVERLAP = f"""
SELECT review_key,
    if(headline <> [] AND body <> [],
        len(list_intersect(headline, body)) / list_unique(headline || body),
        NULL) AS headline_body_jaccard,
    if(title <> [] AND body <> [],
        len(list_intersect(title, body)) / list_unique(title || body),
        NULL) AS title_body_jaccard,
    if(title <> [] AND body <> [],
        len(list_intersect(title, body)) / list_unique(title),
        NULL) AS title_body_overlap,
    len(list_intersect(title_words, body_words)) / nullif(len(title_words), 0)
        AS title_word_coverage
FROM (
    SELECT review_key, {_tokens("review_body")} AS body, {_tokens("review_headline")} AS headline,
        {_tokens("product_title")} AS title, {_distinct_ascii_words("product_title")} AS title_words,
        {_distinct_ascii_words("review_body")} AS body_words
    FROM silver_reviews
)
"""

_SYLLABLE_COUNT = _count_matches("[aeiouyàáâäèéêëìíîïòóôöùúûüœаеёиоуыэюя]+", "word")
READABILITY = rf"""
WITH formula(detected_language, a, b, c) AS (
    VALUES ('de', 180, 1, 58.5), ('fr', 207, 1.015, 73.6), ('es', 206.84, 1.02, 60),
        ('it', 217, 1.3, 60), ('nl', 206.835, 0.93, 77), ('ru', 206.835, 1.3, 60.1)
), counted AS (
    SELECT *, [greatest({_SYLLABLE_COUNT}, 1) FOR word IN regexp_extract_all(lower(review_body), '\pL+')]
        AS syllables
    FROM {_ANNOTATED} WHERE {_HAS_BODY}
), scored AS (
    SELECT *, coalesce(a, 206.835) - coalesce(b, 1.015) * (len(syllables) / {_SENTENCE_COUNT})
        - coalesce(c, 84.6) * list_avg(syllables) AS flesch_reading_ease
    FROM counted LEFT JOIN formula USING (detected_language)
)
SELECT review_key, detected_language, flesch_reading_ease,
    {_zscore("flesch_reading_ease", "detected_language")} AS flesch_lang_zscore,
    {_zscore("flesch_reading_ease", "product_category_id")} AS flesch_cat_zscore
FROM scored
"""

SENTIMENT_FEATURES = f"""
SELECT *, abs(body_sentiment_polarity - headline_sentiment_polarity) AS sentiment_mismatch,
    {_zscore("body_sentiment_polarity", "detected_language")} AS polarity_lang_zscore
FROM (
    SELECT review_key, detected_language, {_sentiment_columns("body", "review_body")},
        {_sentiment_columns("headline", "review_headline")}
    FROM {_ANNOTATED} WHERE {_HAS_BODY}
)
"""

# Unoptimised (backtracking) versions of the evidence and specificity regexes.
_MEASUREMENT = (
    r"\d+[.,]?\d*\s{0,2}(cm|mm|km|mg|kg|gb|mb|tb|ml|cl|dl|hz|khz|mhz|ghz|mp|fps|dpi|ppi|rpm|watt"
    r"|wh|mah|lm|db|nm|ft|inch|oz|lb|yd|°c|°f|°|%|[phglmk]\b|min\b|sec\b)"
)
_PRICE = r"[$€£¥]\s?\d+[.,]?\d*|\d+[.,]?\d*\s?[$€£¥]"
_COMPARISON = (
    r"\b(best|worst|better|worse|compared to|versus|vs\.?|unlike|superior|inferior|first|second"
    r"|third|top|bottom|highest|lowest|greatest|least|most|fewer|more than|less than)\b"
)
_FIRST_PERSON = r"(?i)\b(i|my|me|myself|mine)\b"
_SUPERLATIVE = (
    r"(?i)\b(best|worst|amazing|perfect|terrible|awesome|horrible|excellent|awful|fantastic"
    r"|outstanding|incredible|useless|pathetic|brilliant|superb|dreadful|magnificent|exceptional"
    r"|phenomenal|extraordinary|flawless|garbage|disgusting|wonderful|breathtaking|atrocious)\b"
)
_DETAIL = (
    r"\b\d+[.,]?\d*\s{0,2}(cm|mm|km|mg|kg|gb|mb|tb|ml|hz|mp|fps|\$|€|£|%|inch|oz|lb)\b"
)

EVIDENCE_FEATURES = f"""
SELECT * EXCLUDE (product_category_id),
    {_zscore("quantitative_evidence_score", "product_category_id")} AS evidence_cat_zscore
FROM (
    SELECT review_key, product_category_id,
        {_count_matches(_MEASUREMENT)} AS measurement_count,
        {_count_matches(_PRICE)} AS price_ref_count,
        {_count_matches(_COMPARISON)} AS ordinal_comparison_count,
        measurement_count / {_SENTENCE_COUNT} AS measurement_density,
        price_ref_count / {_SENTENCE_COUNT} AS price_reference_density,
        ordinal_comparison_count / {_SENTENCE_COUNT} AS ordinal_comparison_density,
        (3 * measurement_count + 2 * price_ref_count + ordinal_comparison_count) / {_SENTENCE_COUNT}
            AS quantitative_evidence_score
    FROM silver_reviews WHERE {_HAS_BODY}
)
"""

SPECIFICITY_FEATURES = f"""
SELECT review_key,
    {_count_matches(_FIRST_PERSON)} AS first_person_count,
    {_count_matches(_SUPERLATIVE)} AS superlative_count,
    {_count_matches(_DETAIL)} AS specific_detail_count,
    first_person_count / words AS first_person_density,
    superlative_count / words AS superlative_density,
    specific_detail_count / words AS specific_detail_density,
    (first_person_count + specific_detail_count - superlative_count) / words AS specificity_score,
    percent_rank() OVER (product ORDER BY words) AS body_word_count_pctile_in_product,
    words / avg(words) OVER product AS word_count_vs_product_avg
FROM (SELECT *, {_WORD_COUNT} AS words FROM silver_reviews WHERE {_HAS_BODY})
WINDOW product AS (PARTITION BY product_parent)
"""

TRIGRAM_ENTROPY = """
WITH shares AS (
    SELECT review_key, count(*) / sum(count(*)) OVER (PARTITION BY review_key) AS p
    FROM (
        SELECT review_key, unnest([opening[i:i + 2] FOR i IN range(1, len(opening) - 1)]) AS trigram
        FROM (SELECT review_key, review_body[:1000] AS opening FROM silver_reviews)
    ) GROUP BY review_key, trigram
)
SELECT review_key, -sum(p * log2(p + 1e-10)) AS char_ngram_entropy
FROM silver_reviews LEFT JOIN shares USING (review_key) GROUP BY review_key
"""

# Excludes the Unicode script ratio, which requires character name lookups.
ADVANCED_FEATURES_WITHOUT_SCRIPTS = f"""
WITH deviations AS (
    SELECT review_key,
        body_sentiment_score - median(body_sentiment_score) OVER (PARTITION BY product_parent)
            AS sentiment_product_deviation,
        body_sentiment_score - median(body_sentiment_score) OVER (PARTITION BY detected_language)
            AS sentiment_lang_deviation,
        {_zscore("avg_word_length", "detected_language")} AS avg_word_length_lang_zscore,
        {_zscore("type_token_ratio", "detected_language")} AS ttr_lang_zscore,
        {_zscore("body_sentiment_score", "detected_language")} AS sentiment_score_lang_zscore
    FROM ({LEXICAL_FEATURES}) JOIN ({SENTIMENT_FEATURES}) USING (review_key, detected_language)
    JOIN silver_reviews USING (review_key)
), arcs AS (
    SELECT review_key, {_polarity("first_half_probs")} AS first_half_sentiment,
        {_polarity("second_half_probs")} AS second_half_sentiment,
        second_half_sentiment - first_half_sentiment AS sentiment_arc
    FROM {_ANNOTATED}
)
SELECT * FROM ({VOCABULARY_OVERLAP})
JOIN ({TRIGRAM_ENTROPY}) USING (review_key)
JOIN ({REVIEW_BURSTS}) USING (review_key)
JOIN (SELECT review_key, title_word_coverage FROM ({TEXT_OVERLAP})) USING (review_key)
JOIN arcs USING (review_key)
LEFT JOIN deviations USING (review_key)
"""


def _vector_or_null(vector: str, text: str) -> str:
    return f"if(regexp_matches({text}, '[^{_SPACE}]'), {vector}::DOUBLE[], NULL)"


def _dot(left: str, right: str) -> str:
    return f"list_sum([pair[1] * pair[2] FOR pair IN list_zip({left}, {right})])"


def _cosine_with_body(vector: str) -> str:
    return f"""{_dot(vector, "body")} / greatest(body_length, 1e-8)
        / greatest(sqrt({_dot(vector, vector)}), 1e-8)"""


EMBEDDING_FEATURES = f"""
SELECT review_key, {_cosine_with_body("headline")} AS headline_body_cosine_sim,
    {_cosine_with_body("title")} AS title_body_cosine_sim, body_length AS body_embedding_norm
FROM (
    SELECT review_key, {_vector_or_null("body_embedding", "review_body")} AS body,
        {_vector_or_null("headline_embedding", "review_headline")} AS headline,
        {_vector_or_null("title_embedding", "product_title")} AS title,
        sqrt({_dot("body", "body")}) AS body_length
    FROM silver_reviews LEFT JOIN review_vectors USING (review_key)
)
"""

MODEL_READY_TABLE = f"""
SELECT review_key, product_id, review.product_parent, label, dataset_split, marketplace_id,
    product_category_id, review_date, lexical.detected_language,
    (vine IS NOT DISTINCT FROM 'Y')::DOUBLE AS vine_binary,
    (verified_purchase IS NOT DISTINCT FROM 'Y')::DOUBLE AS verified_binary,
    vine_x_marketplace, verified_x_category,
    if(is_early_review, verified_binary, 0) AS verified_early_interaction,
    ln(review_age_days + 1) AS log_review_age_days, review_relative_rank,
    history.product_review_count, ln(days_since_first_review + 1) AS log_days_since_first,
    review_month, review_dayofweek, ifnull(history.reviews_per_day, 0) AS reviews_per_day,
    ln(body_word_count + 1) AS log_body_word_count, headline_word_count,
    sign(ifnull(headline_word_count, 0))::BIGINT AS has_headline, type_token_ratio, avg_word_length,
    exclamation_density, sentence_count_approx, body_lang_zscore, body_cat_zscore,
    headline_body_ratio, log_body_word_count * type_token_ratio AS lexical_richness,
    vectors.* EXCLUDE (review_key),
    sentiment.* EXCLUDE (review_key, detected_language, polarity_lang_zscore),
    list_median([-200, ifnull(ease.flesch_reading_ease, 200), 200]) AS flesch_reading_ease,
    headline_body_jaccard, title_body_jaccard, body_bigram_diversity, uppercase_ratio,
    digit_density, avg_sentence_length, flesch_lang_zscore, flesch_cat_zscore, polarity_lang_zscore,
    list_median([-200, ifnull(ease.flesch_reading_ease, 200), 200]) * body_sentiment_polarity
        AS sentiment_readability,
    evidence_cat_zscore, product_tfidf_novelty,
    ifnull(expansion.product_vocab_expansion_ratio, 0) AS product_vocab_expansion_ratio,
    product_popularity_pctile, category_review_density, category_product_count,
    days_since_first_x_popularity, popularity_weight, is_early_review,
    if(is_early_review, product_popularity_pctile, 0) AS early_x_popularity,
    ifnull(advanced.vocab_overlap_with_product, 0.5) AS vocab_overlap_with_product,
    char_ngram_entropy, advanced.reviews_in_3day_window::DOUBLE AS reviews_in_3day_window,
    ifnull(advanced.title_word_coverage, 0) AS title_word_coverage, first_half_sentiment,
    sentiment_arc,
    coalesce(COLUMNS('_deviation$|^(avg_word_length|ttr|sentiment_score)_lang_zscore$'), 0),
    ifnull(context.verified_in_popular_product, false) AS verified_in_popular_product
FROM silver_reviews review
JOIN ({TEMPORAL_FEATURES}) history USING (review_key)
JOIN ({PRODUCT_CONTEXT}) context USING (review_key)
JOIN ({EMBEDDING_FEATURES}) vectors USING (review_key)
JOIN ({ADVANCED_FEATURES_WITHOUT_SCRIPTS}) advanced USING (review_key)
JOIN ({TEXT_OVERLAP}) USING (review_key)
LEFT JOIN ({LEXICAL_FEATURES}) lexical USING (review_key)
LEFT JOIN ({SENTIMENT_FEATURES}) sentiment USING (review_key)
LEFT JOIN ({READABILITY}) ease USING (review_key)
LEFT JOIN ({TEXT_STYLE}) USING (review_key)
LEFT JOIN ({EVIDENCE_FEATURES}) USING (review_key)
LEFT JOIN ({TFIDF_NOVELTY}) USING (review_key)
LEFT JOIN ({VOCABULARY_EXPANSION}) expansion USING (review_key)
"""
