"""Classify document quality from text and site statistics using hierarchical empirical Bayes.

A borderline page is more likely to be low quality if most of its site is. Each host and each path
within it therefore has a pass rate, with a beta prior centred on the rate of its parent level. The
prior strength is estimated from the corpus: the less sites truly differ, the stronger the
shrinkage, and a site with few documents stays close to the global rate. The posterior rate of a
document's path is then used as the prior and combined with the evidence from its own text.

Leave-one-out rates avoid double counting: a document is excluded from its path's rate, and a path
from its own prior. All rates come from grouped sums, so skew, such as one host holding a third of
the corpus, adds no cost.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
    try_parse_url,
    when,
    zeroifnull,
)

from reviewmill.llm.documents import sanitized_text
from reviewmill.llm.text_evidence import TextClassifier, score_texts
from reviewmill.operators.joins import join_lookup
from reviewmill.operators.staging import materialise_lookup, stage

# Bounds on the prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6
# Clip site rates this far from 0 and 1, so text evidence can always outweigh the prior.
EXTREME_RATE = 1e-3
KEEP_THRESHOLD = 0.5


def url_levels(url: Column | str) -> list[Column]:
    """Return a URL's host and first path directory; both are null if the URL is malformed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return [
        regexp_replace(lower(host), r"^www\.", ""),
        regexp_extract(path, "^/([^/]*)/", 1),
    ]


def classify_quality(
    documents: DataFrame,
    classifiers: Mapping[str, TextClassifier],
    levels: Sequence[Column | str],
) -> DataFrame:
    """Return ``doc_id``, ``kept`` and three probabilities per criterion for each row.

    ``<criterion>_text`` uses the text alone, ``_site`` uses the hierarchy in ``levels``, such as
    host and path, and ``_score`` combines both. A document is kept if it has at least one word and
    every score reaches ``KEEP_THRESHOLD``. Texts are never truncated; a text without words provides
    no evidence. A null host or path forms its own group. Rows with a null id are dropped, and
    duplicate rows are treated as separate documents.
    """
    keys = [f"level{depth}" for depth in range(len(levels))]
    with_levels = documents.select(
        col("doc_id").cast("long"), sanitized_text(), *levels
    )
    with_id = with_levels.toDF("doc_id", "text", *keys).dropna(subset="doc_id")
    scored = stage(score_texts(with_id, classifiers))

    result = scored.withColumn("votes", col("n_words") > 0)
    output_cols = []
    is_kept = col("votes")
    for index, (name, classifier) in enumerate(classifiers.items()):
        evidence = col("evidence")[index] * col("votes").cast("int")
        text_col, site_col, score_col = (
            f"{name}_{suffix}" for suffix in ("text", "site", "score")
        )
        result = result.withColumn(
            text_col, _sigmoid(evidence + classifier.prior_log_odds)
        )
        result = with_site_rate(
            result, keys, when(col("votes"), col(text_col)), site_col
        )
        site_log_odds = log(col(site_col) / (1 - col(site_col)))
        result = result.withColumn(score_col, _sigmoid(evidence + site_log_odds))
        output_cols = [*output_cols, text_col, site_col, score_col]
        is_kept = is_kept & (col(score_col) >= KEEP_THRESHOLD)
    return result.select("doc_id", is_kept.alias("kept"), *output_cols)


def with_site_rate(
    df: DataFrame, keys: Sequence[str], pass_prob: Column, output_col: str
) -> DataFrame:
    """Add the leave-one-out posterior rate of each row's group, from ``pass_prob`` (0 to 1)."""
    leaf_stats = df.groupBy(*keys).agg(
        count(pass_prob).alias("n"), F.sum(pass_prob).alias("total")
    )
    leaf_stats = stage(leaf_stats.filter("n > 0"))
    global_stats = leaf_stats.agg(
        zeroifnull(F.sum("n")), zeroifnull(F.sum("total"))
    ).first()
    global_rate = (global_stats[1] + 1) / (global_stats[0] + 2)

    stats_cols = [f"_tally{depth}" for depth in range(len(keys))]
    parent_groups = None
    parent_stats = _tally(*map(lit, global_stats))
    strengths = []
    for depth, stats_col in enumerate(stats_cols):
        sums = _tally(F.sum("n"), F.sum("total")).alias(stats_col)
        groups = materialise_lookup(leaf_stats.groupBy(*keys[: depth + 1]).agg(sums))
        with_parent = (
            join_lookup(groups, parent_groups, keys[:depth]) if depth else groups
        )
        strengths.append(
            _estimate_prior_strength(with_parent, col(stats_col), parent_stats)
        )
        df = join_lookup(df, groups, keys[: depth + 1])
        parent_groups = groups
        parent_stats = col(stats_col)

    # A prior's uncertainty is that of the parent rate plus the variation between sibling groups.
    rate, uncertainty = lit(global_rate), lit(0.0)
    level_stats = [
        *map(col, stats_cols),
        _tally(pass_prob.isNotNull().cast("long"), pass_prob),
    ]
    for strength, (group, child) in zip(strengths, pairwise(level_stats)):
        n, total = (
            zeroifnull(group[field]) - zeroifnull(child[field])
            for field in ("n", "total")
        )
        pseudo_count = 1 / (uncertainty + 1 / strength)
        rate = (total + pseudo_count * rate) / (n + pseudo_count)
        uncertainty = 1 / (n + pseudo_count)
    clipped_rate = greatest(least(rate, lit(1 - EXTREME_RATE)), lit(EXTREME_RATE))
    return df.withColumn(output_col, clipped_rate).drop(*stats_cols)


def _tally(n: Column, total: Column) -> Column:
    return struct(n.alias("n"), total.alias("total"))


def _estimate_prior_strength(
    groups: DataFrame, group_stats: Column, parent_stats: Column
) -> float:
    """Estimate the concentration of the beta prior by the method of moments (Kleinman 1973).

    Group rates vary around the parent rate through sampling noise and real differences; the excess
    variance gives the intraclass correlation. A group that makes up most of its parent is
    necessarily close to the parent rate, so it is down-weighted.
    """
    parent_rate = try_divide(parent_stats["total"], parent_stats["n"])
    sampling_var = (
        parent_rate * (1 - parent_rate) * (1 - group_stats["n"] / parent_stats["n"])
    )
    excess_var = F.sum(
        group_stats["n"]
        * F.pow(group_stats["total"] / group_stats["n"] - parent_rate, 2)
        - sampling_var
    )
    correlation = groups.agg(
        try_divide(excess_var, F.sum((group_stats["n"] - 1) * sampling_var))
    ).first()[0]
    return max(1 / max(correlation or 0.0, 1 / STRONGEST_PRIOR) - 1, WEAKEST_PRIOR)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
