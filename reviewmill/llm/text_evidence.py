"""Text quality classification using logistic regression on style features and indicator words.

Style features are language-independent: repetition, capitals, symbols and word lengths. Indicator
words are learned: they occur almost only in labelled examples that fail a criterion. Stems are
learned the same way, to cover inflections and compounds that are too rare to learn individually.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, xxhash64

from reviewmill.llm.batches import (
    Arrays,
    Batches,
    to_list_array,
    lengths_to_offsets,
    flatten_texts,
    limit_batch_bytes,
    offsets_to_segment_ids,
    find_run_offsets,
    chunk_by_text_bytes,
)
from reviewmill.llm.documents import select_texts_with_id
from reviewmill.llm.hashing import mixed, lookup_indices, hash_word_forms, hash_words
from reviewmill.operators.concurrency import parallel_map
from reviewmill.operators.staging import materialise_lookup, stage, stage_for_fitting

MAX_EXAMPLES = 40_000
MAX_INDICATOR_WORDS = 4096
# Minimum number and share of failing examples among those that contain an indicator word.
INDICATOR_MIN_EXAMPLES = 4
INDICATOR_MIN_SHARE = 0.85
STEM_BYTES = (4, 6, 8)
REGULARIZATION = 1e-4
# Byte classes whose share of a text is used as a feature.
BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~[]",
    b"\n",
)


@dataclass(frozen=True)
class TextClassifier:
    """The classifier for one criterion. Evidence is its log odds minus the prior log odds.

    ``telltales`` holds the indicator word hashes; ``failing`` and ``passing`` count the examples
    that contain each one.
    """

    telltales: np.ndarray
    failing: np.ndarray
    passing: np.ndarray
    coefficients: np.ndarray | None = None
    intercept: float = 0.0
    prior_log_odds: float = 0.0


def fit_classifiers(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> dict[str, TextClassifier]:
    """Fit a classifier for each boolean column of ``labels``, where true means a document passes.

    At most ``max_examples`` labelled documents are sampled by id hash and then deduplicated.
    Indicator features use leave-one-out counts to avoid overfitting to words that appear in a few
    failing examples by chance. Null labels are ignored. Unless both classes are present, a
    classifier gives zero evidence for every text.
    """
    spark = documents.sparkSession
    texts = select_texts_with_id(documents)
    limit_batch_bytes(spark)
    criteria = [name for name in labels.columns if name != "doc_id"]
    doc_labels = labels.groupBy("doc_id").agg(
        array(*map(F.min, criteria)).alias("passes")
    )
    shuffled_labels = doc_labels.join(texts, "doc_id", "left_semi").orderBy(
        xxhash64("doc_id")
    )
    non_blank_texts = texts.filter(col("text").rlike(r"\S"))
    labelled = non_blank_texts.join(
        materialise_lookup(shuffled_labels.limit(max_examples)), "doc_id"
    )
    examples = stage(labelled.select("text", "passes").distinct())

    def fit(criterion_index: int) -> TextClassifier:
        train_df = examples.select(
            "text", col("passes")[criterion_index].alias("label")
        ).dropna()
        return _fit_coefficients(_fit_indicator_words(train_df), train_df)

    return dict(zip(criteria, parallel_map(spark, fit, range(len(criteria)))))


def score_texts(df: DataFrame, classifiers: Mapping[str, TextClassifier]) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``evidence``, each classifier's log-likelihood ratio."""
    limit_batch_bytes(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(
        [vars(classifier) for classifier in classifiers.values()]
    )
    schema = f"{df.drop('text').schema.toDDL()}, n_words bigint, evidence array<double>"
    return df.mapInArrow(partial(_score_batches, shared), schema)


def _fit_indicator_words(examples: DataFrame) -> TextClassifier:
    def count_word_forms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in chunk_by_text_bytes(batches):
            form_text_ids, forms = _distinct_word_forms(batch["text"])
            text_ids, words, _ = _count_hashes_per_text(
                forms.ravel(), form_text_ids.repeat(forms.shape[1])
            )
            fails = ~batch["label"].to_numpy(False)[text_ids]
            table = pa.table(
                {"word": words.view(np.int64), "fails": fails.astype(np.int64)}
            )
            by_word = table.group_by("word", use_threads=False)
            yield from by_word.aggregate(
                [("fails", "sum"), ("fails", "count")]
            ).to_batches()

    schema = "word bigint, fails_sum bigint, fails_count bigint"
    failing = F.sum("fails_sum")
    passing = F.sum("fails_count") - F.sum("fails_sum")
    by_word = examples.mapInArrow(count_word_forms, schema).groupBy("word")
    counts = by_word.agg(failing.alias("failing"), passing.alias("passing"))
    failing = col("failing")
    passing = col("passing")
    # Include words that qualify only when one passing example is left out.
    candidates = counts.filter(_is_indicator_word(failing, passing - 1))
    top_words = candidates.orderBy(desc(failing / (passing + 1)), "word").limit(
        MAX_INDICATOR_WORDS
    )
    words, *class_counts = (column.to_numpy() for column in top_words.toArrow().columns)
    return TextClassifier(words.view(np.uint64), *class_counts)


def _is_indicator_word(
    failing: Column | np.ndarray, passing: Column | np.ndarray
) -> Column | np.ndarray:
    return (failing >= INDICATOR_MIN_EXAMPLES) & (
        failing >= INDICATOR_MIN_SHARE * (failing + passing)
    )


def _fit_coefficients(
    classifier: TextClassifier, examples: DataFrame
) -> TextClassifier:
    def featurize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in chunk_by_text_bytes(batches):
            _, features = _extract_features(
                batch["text"], [classifier], batch["label"].to_numpy(False)
            )
            offsets = np.arange(len(batch) + 1) * features.shape[1]
            yield pa.record_batch(
                {"label": batch["label"], "x": to_list_array(features.ravel(), offsets)}
            )

    features_df = stage_for_fitting(
        examples.mapInArrow(featurize, "label boolean, x array<double>")
    )
    passing, failing = features_df.agg(
        count_if("label"), count_if(~col("label"))
    ).first()
    prior = log((passing + 1) / (failing + 1))
    if not passing or not failing:
        return replace(classifier, prior_log_odds=prior)
    train_df = features_df.select(
        col("label").cast("double"), array_to_vector("x").alias("features")
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(train_df)
    weights = model.coefficients.toArray()
    return replace(
        classifier,
        coefficients=weights,
        intercept=model.intercept,
        prior_log_odds=prior,
    )


def _score_batches(shared: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    classifiers = [TextClassifier(**fields) for fields in shared.value]
    for batch in chunk_by_text_bytes(batches):
        n_words, *feature_matrices = _extract_features(batch["text"], classifiers)
        evidence = np.zeros((len(batch), len(classifiers)))
        for column, (classifier, features) in enumerate(
            zip(classifiers, feature_matrices)
        ):
            if classifier.coefficients is not None:
                log_odds = (features * classifier.coefficients).sum(
                    axis=1
                ) + classifier.intercept
                evidence[:, column] = log_odds - classifier.prior_log_odds
        evidence_lists = to_list_array(
            evidence.ravel(), np.arange(len(batch) + 1) * len(classifiers)
        )
        passthrough = batch.drop_columns("text")
        yield passthrough.append_column("n_words", pa.array(n_words)).append_column(
            "evidence", evidence_lists
        )


def _extract_features(
    texts: pa.Array, classifiers: list[TextClassifier], labels: np.ndarray | None = None
) -> Arrays:
    """Return each text's word count, followed by one feature matrix per classifier.

    Pass ``labels`` for training examples, so that each is left out of the classifier's counts.
    """
    words, offsets = hash_words(texts)
    n_words, n_texts = np.diff(offsets), len(texts)
    bigrams = mixed(words) ^ np.roll(words, 1) * _has_previous_word(offsets)
    (word_text_ids, _, word_counts), (bigram_text_ids, _, _) = (
        _count_hashes_per_text(hashes, offsets_to_segment_ids(offsets))
        for hashes in (words, bigrams)
    )
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, word_text_ids, word_counts - 1)
    adjacent_repeats = np.diff(
        lengths_to_offsets((words == np.roll(words, 1)) & _has_previous_word(offsets))[
            offsets
        ]
    )
    repeats = [
        n_words - np.bincount(ids, minlength=n_texts)
        for ids in (word_text_ids, bigram_text_ids)
    ]

    data, byte_offsets = flatten_texts(texts)
    histograms = np.bincount(
        offsets_to_segment_ids(byte_offsets) * 256 + data, minlength=n_texts * 256
    )
    byte_counts = [
        histograms.reshape(n_texts, 256)[:, list(byte_class)].sum(axis=1)
        for byte_class in BYTE_CLASSES
    ]
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    per_word = 1 / np.maximum(n_words, 1)
    ratios = np.column_stack(
        [
            *(byte_counts / n_bytes),
            *([max_repeats, adjacent_repeats, *repeats] * per_word),
        ]
    )
    style_features = [
        ratios,
        np.sqrt(ratios),
        np.log1p(n_words),
        np.log(n_bytes * per_word),
    ]
    form_text_ids, forms = _distinct_word_forms(texts)

    def indicator_features(classifier: TextClassifier) -> list[np.ndarray]:
        log_odds = _word_log_odds(
            classifier, forms, None if labels is None else labels[form_text_ids]
        )
        match_text_ids = form_text_ids[log_odds > 0]
        log_odds = log_odds[log_odds > 0]
        max_log_odds = np.zeros(n_texts)
        np.maximum.at(max_log_odds, match_text_ids, log_odds)
        n_matches = np.bincount(match_text_ids, None, n_texts)
        total = np.bincount(match_text_ids, log_odds, n_texts)
        return [
            max_log_odds,
            max_log_odds**2,
            *np.log1p([n_matches, total]),
            np.sqrt(total * per_word),
        ]

    return n_words, *(
        np.column_stack(style_features + indicator_features(classifier))
        for classifier in classifiers
    )


def _distinct_word_forms(texts: pa.Array) -> Arrays:
    """Return the text index and ``hash_word_forms`` row for each distinct word of each text."""
    forms, offsets = hash_word_forms(texts, STEM_BYTES)
    text_ids = offsets_to_segment_ids(offsets)
    order = np.argsort(keys := mixed(forms[:, 0], text_ids))
    unique_indices = order[find_run_offsets(keys[order])[:-1]]
    return text_ids[unique_indices], forms[unique_indices]


def _word_log_odds(
    classifier: TextClassifier, forms: np.ndarray, labels: np.ndarray | None
) -> np.ndarray:
    """Return each word's log odds of failing from its strongest indicator form, or 0 if none."""
    indices = lookup_indices(classifier.telltales, forms.ravel()).reshape(forms.shape)
    word_indices = np.nonzero(indices >= 0)[0]
    matches = indices[indices >= 0]
    failing = classifier.failing[matches]
    passing = classifier.passing[matches]
    if labels is not None:
        failing = failing - ~labels[word_indices]
        passing = passing - labels[word_indices]
    odds = np.ones(len(forms))
    np.maximum.at(
        odds,
        word_indices,
        failing / (passing + 1) * _is_indicator_word(failing, passing),
    )
    return np.log(odds)


def _has_previous_word(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are not first in their text."""
    has_previous = np.ones(offsets[-1] + 1, bool)
    has_previous[offsets] = False
    return has_previous[:-1]


def _count_hashes_per_text(hashes: np.ndarray, text_ids: np.ndarray) -> Arrays:
    """Return the text index, hash and count for each distinct hash of each text."""
    order = np.argsort(keys := mixed(hashes, text_ids))
    run_offsets = find_run_offsets(keys[order])
    return (
        text_ids[order[run_offsets[:-1]]],
        hashes[order[run_offsets[:-1]]],
        np.diff(run_offsets),
    )
