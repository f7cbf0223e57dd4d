"""Compare feature means by label to show how well the features separate the two classes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from reviewmill.features import (
    context,
    embeddings,
    evidence,
    lexical,
    specificity,
    vocabulary,
)
from reviewmill.features.base import (
    CATEGORY,
    KEY,
    LANGUAGE,
    PRODUCT,
    filter_nonempty_body,
)
from reviewmill.features.wide import measure_reviews
from reviewmill.ml.matrix import INTERACTIONS
from reviewmill.operators.concurrency import run_concurrently
from reviewmill.operators.describe import NAME
from reviewmill.operators.groups import apply_by_group_size
from reviewmill.operators.staging import stage
from reviewmill.operators.tasks import in_bounded_tasks
from reviewmill.operators.zscores import with_zscores

# Text features to profile, mapped to the number of decimal places their means are rounded to.
TEXT_PROFILE = {
    "body_word_count": 1,
    "type_token_ratio": 3,
    "body_lang_zscore": 3,
    "exclamation_density": 4,
    "body_sentiment_polarity": 3,
    "sentiment_mismatch": 3,
    "flesch_reading_ease": 2,
    "repetition_ratio": 4,
    "body_bigram_diversity": 3,
    "measurement_density": 4,
    "price_reference_density": 4,
    "quantitative_evidence_score": 4,
    "evidence_cat_zscore": 3,
    "first_person_density": 4,
    "superlative_density": 4,
    "specificity_score": 4,
    "body_word_count_pctile_in_product": 3,
}


def text_profile(reviews: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return the mean of each text feature per label.

    Normalisation statistics are computed from both labelled and unlabelled reviews.
    """
    zscores = [
        z for z in (*lexical.ZSCORES, *evidence.ZSCORES) if z.name in TEXT_PROFILE
    ]
    features_df = measure_reviews(filter_nonempty_body(reviews), annotations)
    row_level_cols = [name for name in TEXT_PROFILE if name in features_df.columns]
    features_df = stage(
        features_df.select("label", PRODUCT, CATEGORY, LANGUAGE, *row_level_cols)
    )
    relative_length_df = apply_by_group_size(
        features_df, [PRODUCT], specificity.with_relative_length
    )
    means = [
        struct(
            lit(name).alias(NAME),
            count("*").alias("review_count"),
            F.round(avg(name), decimals).alias("mean_value"),
        )
        for name, decimals in TEXT_PROFILE.items()
    ]
    by_label = _group_by_label(with_zscores(relative_length_df, zscores, features_df))
    return by_label.agg(array(*means).alias("means")).select("label", inline("means"))


def product_profile(reviews: DataFrame) -> DataFrame:
    """Summarise novelty and product popularity per label."""
    popularity_df, novelty_df = run_concurrently(
        reviews.sparkSession,
        lambda: context.context_features(reviews),
        lambda: vocabulary.novelty_features(reviews),
    )
    labels_df = in_bounded_tasks(reviews.select(KEY, "label"), [KEY], reviews.count())
    features_df = labels_df.join(popularity_df, KEY).join(novelty_df, KEY, "left")
    mean_specs = {
        "avg_novelty": (vocabulary.NOVELTY, 3),
        "avg_rank_novelty": (vocabulary.NOVELTY_RANK, 3),
        "avg_vocab_expansion": (vocabulary.EXPANSION, 3),
        "avg_pop_pctile": ("product_popularity_pctile", 3),
        "avg_cat_density": ("category_review_density", 2),
        "avg_pop_weight": ("popularity_weight", 2),
    }
    return _group_by_label(features_df).agg(
        count("*").alias("review_count"),
        count(PRODUCT).alias("novelty_reviews"),
        *_rounded_means(mean_specs),
        count_if("early_in_popular_product").alias("early_in_popular"),
        count_if("vine_in_sparse_product").alias("vine_sparse"),
    )


def embedding_profile(reviews: DataFrame, vectors: DataFrame) -> DataFrame:
    """Summarise embedding similarities and the leading principal components per label."""
    components_df = embeddings.PrincipalComponents.fit(vectors).project(vectors)
    similarities_df = embeddings.with_similarities(
        embeddings.mark_valid_texts(reviews), vectors
    )
    mean_specs = {
        "avg_headline_body_sim": ("headline_body_cosine_sim", 4),
        "avg_title_body_sim": ("title_body_cosine_sim", 4),
        "avg_body_norm": ("body_embedding_norm", 3),
        **{f"avg_pc{axis}": (f"body_emb_pca_{axis}", 4) for axis in range(3)},
    }
    return _group_by_label(similarities_df.join(components_df, KEY, "left")).agg(
        count("*").alias("review_count"),
        *_rounded_means(mean_specs),
        F.round(stddev_samp("body_emb_pca_0"), 4).alias("std_pc0"),
    )


def interaction_means(matrix: DataFrame) -> DataFrame:
    """Return the mean of each interaction feature for false and true labels."""
    means = [
        struct(
            lit(name).alias(NAME),
            avg(when(~col("label"), col(name))).alias("mean_when_false"),
            avg(when(col("label"), col(name))).alias("mean_when_true"),
        )
        for name in INTERACTIONS
    ]
    return matrix.agg(array(*means).alias("means")).select(inline("means"))


def _group_by_label(features_df: DataFrame) -> GroupedData:
    return features_df.filter(col("label").isNotNull()).groupBy("label")


def _rounded_means(mean_specs: Mapping[str, tuple[str, int]]) -> list[Column]:
    return [
        F.round(avg(column), decimals).alias(name)
        for name, (column, decimals) in mean_specs.items()
    ]
