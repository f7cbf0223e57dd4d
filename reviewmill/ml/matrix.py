"""The 53 model features, derived from a snapshot of the model-ready table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, count_if, desc, lit

from reviewmill.errors import InvalidInputError
from reviewmill.functions.numeric import indicator, ratio
from reviewmill.operators.codegen import limit_codegen_fields
from reviewmill.operators.staging import materialise_lookup
from reviewmill.schema import is_labelled

# The model features by group, in the column order of the matrix.
FEATURE_GROUPS = {
    "Temporal": """log_review_age_days review_relative_rank product_review_count
        log_days_since_first review_month review_dayofweek reviews_per_day""".split(),
    "Language": """log_body_word_count headline_word_count type_token_ratio avg_word_length
        exclamation_density sentence_count_approx body_lang_zscore body_cat_zscore
        headline_body_ratio lexical_richness""".split(),
    "Embedding": "headline_body_cosine_sim title_body_cosine_sim body_embedding_norm".split(),
    "Sentiment": """body_sentiment_score body_sentiment_polarity uppercase_ratio digit_density
        avg_sentence_length flesch_lang_zscore flesch_cat_zscore polarity_lang_zscore
        sentiment_readability""".split(),
    "Evidence": ["evidence_cat_zscore"],
    "Novelty": "product_tfidf_novelty product_vocab_expansion_ratio".split(),
    "Context": """product_popularity_pctile category_review_density category_product_count
        days_since_first_x_popularity popularity_weight early_x_popularity
        verified_cat_target_enc""".split(),
    "Advanced": """char_ngram_entropy sentiment_arc sentiment_product_deviation
        sentiment_score_lang_zscore sentiment_score_x_log_words burst_x_sentiment
        entropy_x_log_words""".split(),
    "Boolean": """is_early_review verified_binary verified_early_interaction is_english is_french
        is_non_vine_mp1 is_negative_sentiment""".split(),
}
FEATURES = tuple(name for names in FEATURE_GROUPS.values() for name in names)
BOOLEAN_FEATURES = tuple(FEATURE_GROUPS["Boolean"])
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in BOOLEAN_FEATURES)

# Interaction features: the product of two snapshot columns.
INTERACTIONS = {
    "sentiment_score_x_log_words": ("body_sentiment_score", "log_body_word_count"),
    "burst_x_sentiment": ("reviews_in_3day_window", "body_sentiment_score"),
    "entropy_x_log_words": ("char_ngram_entropy", "log_body_word_count"),
}
# Indicator features: 1 where a snapshot column equals the given value.
INDICATOR_FEATURES = {
    "is_english": ("detected_language", "en"),
    "is_french": ("detected_language", "fr"),
    "is_non_vine_mp1": ("vine_x_marketplace", "N_1"),
    "is_negative_sentiment": ("body_sentiment_label", "negative"),
}
ENCODED_COLUMN = "verified_x_category"
ENCODED_FEATURE = "verified_cat_target_enc"
NUM_EXTREME_CATEGORIES = 5


def find_missing_inputs(snapshot: DataFrame) -> list[str]:
    """Return the required input columns that are missing from ``snapshot``."""
    passthrough = set(FEATURES) - {*INTERACTIONS, *INDICATOR_FEATURES, ENCODED_FEATURE}
    interaction_inputs = {name for pair in INTERACTIONS.values() for name in pair}
    indicator_inputs = {name for name, _ in INDICATOR_FEATURES.values()}
    required = {
        "review_key",
        "dataset_split",
        ENCODED_COLUMN,
        *passthrough,
        *interaction_inputs,
        *indicator_inputs,
    }
    return sorted(required - set(snapshot.columns))


def require_inputs(snapshot: DataFrame, *extra_columns: str) -> None:
    missing = find_missing_inputs(snapshot) + [
        name for name in extra_columns if name not in snapshot.columns
    ]
    if missing:
        raise InvalidInputError(
            f"The feature table lacks columns: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class TargetEncoding:
    """Unsmoothed target encoding: the positive label rate per purchase status and category."""

    counts: DataFrame
    global_rate: float | None

    @classmethod
    def fit(cls, snapshot: DataFrame) -> "TargetEncoding":
        counts = materialise_lookup(
            snapshot.filter(is_labelled())
            .groupBy(ENCODED_COLUMN)
            .agg(
                count("*").alias("review_count"), count_if("label").alias("true_count")
            )
        )
        return cls(
            counts,
            counts.agg(ratio(F.sum("true_count"), F.sum("review_count"))).first()[0],
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the encoded feature; null or unseen categories fall back to the global rate."""
        rates = self._rates().select(
            ENCODED_COLUMN, col("label_rate").alias(ENCODED_FEATURE)
        )
        return df.join(rates, ENCODED_COLUMN, "left").withColumn(
            ENCODED_FEATURE, coalesce(ENCODED_FEATURE, lit(self.global_rate))
        )

    def report(self) -> DataFrame:
        """Return per-category and global label rates, flagging the top and bottom categories."""
        rates = self._rates()
        report = rates.withColumn("global_rate", lit(self.global_rate).cast("double"))
        for flag, order in {"in_top_five": desc, "in_bottom_five": asc}.items():
            extremes = rates.orderBy(order("label_rate"), ENCODED_COLUMN).head(
                NUM_EXTREME_CATEGORIES
            )
            categories = [row[ENCODED_COLUMN] for row in extremes]
            report = report.withColumn(flag, col(ENCODED_COLUMN).isin(categories))
        return report

    def _rates(self) -> DataFrame:
        return self.counts.filter(col(ENCODED_COLUMN).isNotNull()).select(
            ENCODED_COLUMN,
            "review_count",
            ratio("true_count", "review_count").alias("label_rate"),
        )


def with_model_features(df: DataFrame, encoding: TargetEncoding) -> DataFrame:
    """Add all ``FEATURES`` as doubles to a batch or streaming DataFrame of snapshot rows."""
    require_inputs(df)
    limit_codegen_fields(df.sparkSession)
    features = {name: col(name).cast("double") for name in FEATURES}
    features |= {
        name: col(a).cast("double") * col(b) for name, (a, b) in INTERACTIONS.items()
    }
    features |= {
        name: indicator(col(column) == value)
        for name, (column, value) in INDICATOR_FEATURES.items()
    }
    return encoding.apply(df).withColumns(features)


def build_feature_matrix(snapshot: DataFrame, *extra_columns: str) -> DataFrame:
    """Return key, split, label and ``FEATURES``, fitting the target encoding on ``snapshot``."""
    require_inputs(snapshot, "label")
    features = with_model_features(snapshot, TargetEncoding.fit(snapshot))
    return features.select(
        "review_key", "dataset_split", "label", *FEATURES, *extra_columns
    )
