"""Sample a corpus to target mixture weights by allocating a token budget over a source hierarchy.

Each node splits its budget among its children in proportion to their weights. A child with too few
tokens is capped at its capacity, and the excess is redistributed to its siblings. The excess goes to
the parent's siblings only once all the parent's children are at capacity. Each leaf then samples its
documents in seeded random order, over as many epochs as its budget allows.

Only native DataFrame operations are used. Document text is never shuffled, only ids and token
counts, and each leaf is bucketed into slices so that the sort size stays bounded.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from reviewmill.operators.joins import join_lookup
from reviewmill.operators.numbering import sum_preceding
from reviewmill.operators.staging import materialise_lookup, stage

SLICE_DOCUMENTS = 2**16


@dataclass(frozen=True)
class MixtureConfig:
    """Token budget and sampling weights for a data mixture.

    ``levels`` lists the hierarchy columns, top level first. ``weights`` maps a level and value to
    that node's weight relative to its siblings; the default is 1, and 0 excludes the node. The total
    budget is ``tokens`` if set, otherwise ``share`` times the corpus token count.
    """

    levels: Sequence[str] = ("domain", "lang", "source")
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if any(
            weight < 0
            for level_weights in self.weights.values()
            for weight in level_weights.values()
        ):
            raise ValueError("Weights must not be negative")
        if unknown_levels := set(self.weights) - set(self.levels):
            raise ValueError(
                f"There are weights for {sorted(unknown_levels)}, which are not levels"
            )


def word_count() -> Column:
    """Count the words in ``text`` as an approximation of its token count."""
    return regexp_count("text", lit(r"\S+"))


def select_mixture(
    documents: DataFrame,
    config: MixtureConfig,
    token_count: Column | None = None,
    docs_per_slice: int = SLICE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, the levels, ``n_tokens`` and ``epoch`` for each sampled document and epoch.

    A document is selected in full if it starts within its leaf's budget, so a leaf exceeds its budget
    by less than one document. ``token_count`` defaults to the word count of the full text. Documents
    with no tokens or a null id are never selected, and a null level value forms its own group.
    Duplicate rows count as separate documents. The result is independent of the input partitioning
    and of ``docs_per_slice``.
    """
    token_counts_df = _with_token_counts(
        documents, config, word_count() if token_count is None else token_count
    )
    keys = _level_keys(config)
    budget = col("budget")
    available_tokens = col("tokens")
    leaves_df = _compute_leaf_budgets(token_counts_df, config).select(
        *keys,
        expr("budget div tokens").alias("full_epochs"),
        (budget % available_tokens).alias("rest"),
        ceil(col("documents") / docs_per_slice).alias("slices"),
    )
    sort_key = shiftrightunsigned(
        xxhash64("doc_id", lit(config.seed), "full_epochs"), 11
    )
    sliced_df = (
        join_lookup(token_counts_df, materialise_lookup(leaves_df), keys)
        .withColumn("draw", sort_key)
        .withColumn("slice", floor(col("draw") / 2**53 * col("slices")))
    )

    # Only the cutoff slice, where the budget runs out, is sorted. Earlier slices are selected in full.
    slice_keys = [*keys, "slice"]
    slice_totals_df = sliced_df.groupBy(*slice_keys, "rest").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    remaining_budget = col("rest") - sum_preceding("n_tokens", keys, ["slice"])
    cutoffs_df = slice_totals_df.withColumn("room", remaining_budget).filter(
        "room >= 0 AND room < n_tokens"
    )
    joined_df = join_lookup(
        sliced_df,
        materialise_lookup(
            cutoffs_df.select(*keys, col("slice").alias("last"), "room")
        ),
        keys,
    )
    starts_within_budget = sum_preceding(
        "n_tokens", keys, ["draw", "doc_id", "n_tokens"]
    ) < col("room")
    cutoff_slice_df = joined_df.filter("slice = last").withColumn(
        "once_more", starts_within_budget
    )
    other_slices_df = joined_df.filter("slice != last").withColumn(
        "once_more", expr("slice < last")
    )

    n_epochs = (col("full_epochs") + col("once_more").cast("int")).cast("int")
    selected_df = cutoff_slice_df.unionByName(other_slices_df).filter(n_epochs > 0)
    epoch = explode(sequence(lit(0), n_epochs - 1)).alias("epoch")
    return selected_df.select(
        "doc_id", *_aliased_level_columns(config), "n_tokens", epoch
    )


def mix_documents(documents: DataFrame, selection: DataFrame) -> DataFrame:
    """Repeat each row of ``documents`` once per epoch in which ``select_mixture`` selected it.

    Rows that share an id are all emitted once for every epoch in which any of them was selected.
    """
    max_epochs_df = materialise_lookup(
        selection.groupBy("doc_id").agg(F.max("epoch").alias("last"))
    )
    joined_df = documents.join(
        max_epochs_df, documents["doc_id"] == max_epochs_df["doc_id"]
    )
    document_struct = struct(documents["*"])
    return joined_df.select(
        inline(array_repeat(document_struct, max_epochs_df["last"] + 1))
    )


def plan_budgets(
    documents: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return each leaf's levels, ``documents``, ``tokens`` and ``budget`` without sampling."""
    token_counts_df = _with_token_counts(
        documents, config, word_count() if token_count is None else token_count
    )
    leaves_df = _compute_leaf_budgets(token_counts_df, config)
    return leaves_df.select(
        *_aliased_level_columns(config), "documents", "tokens", "budget"
    )


def _with_token_counts(
    documents: DataFrame, config: MixtureConfig, token_count: Column
) -> DataFrame:
    level_columns = [
        col(level).alias(key) for level, key in zip(config.levels, _level_keys(config))
    ]
    token_counts_df = documents.select(
        "doc_id", *level_columns, token_count.cast("long").alias("n_tokens")
    )
    return stage(token_counts_df).filter("doc_id IS NOT NULL AND n_tokens > 0")


def _compute_leaf_budgets(
    token_counts_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    keys = _level_keys(config)
    weights = list(map(_lookup_weight, keys, map(config.weights.get, config.levels)))
    is_included = least(lit(1.0), *weights) > 0
    leaves_df = stage(
        token_counts_df.groupBy(*keys)
        .agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))
        .withColumn(
            "capacity", is_included.cast("int") * col("tokens") * config.max_epochs
        )
        .withColumn("root", lit(True))
    )
    total_budget = (
        F.sum("tokens") * config.share if config.tokens is None else lit(config.tokens)
    )
    budgets_df = leaves_df.groupBy("root").agg(
        total_budget.cast("double").alias("budget")
    )
    included_df = leaves_df.filter("capacity > 0")
    for depth, weight in enumerate(weights):
        parent_keys = ["root", *keys[:depth]]
        child_keys = ["root", *keys[: depth + 1]]
        children_df = included_df.groupBy(*child_keys).agg(
            F.sum("capacity").alias("capacity")
        )
        with_parent_budget_df = join_lookup(
            children_df.withColumn("weight", weight), budgets_df, parent_keys
        )
        budgets_df = _allocate_child_budgets(
            with_parent_budget_df, parent_keys, child_keys[-1]
        ).select(*child_keys, "budget")
    rounded_budget = zeroifnull(F.round("budget").cast("long"))
    return join_lookup(leaves_df, budgets_df, ["root", *keys]).withColumn(
        "budget", rounded_budget
    )


def _allocate_child_budgets(
    children_df: DataFrame, parent_keys: Sequence[str], child_key: str
) -> DataFrame:
    """Replace the parent's ``budget`` with each child's share, using weighted water-filling.

    Each child gets its weight times a common rate, capped at its capacity. Children saturate in
    ascending order of capacity per unit weight. Assuming that the first k are saturated gives a
    candidate rate for the rest, and the actual rate is the maximum over all k.
    """
    parent_window = Window.partitionBy(*parent_keys)
    asc_window = parent_window.orderBy(col("capacity") / col("weight"), child_key)
    desc_window = parent_window.orderBy(
        desc(col("capacity") / col("weight")), desc(child_key)
    )
    saturated_capacity = F.sum("capacity").over(asc_window) - col("capacity")
    remaining_weight = F.sum("weight").over(desc_window)
    rates_df = children_df.withColumn(
        "rate", (col("budget") - saturated_capacity) / remaining_weight
    )
    uncapped_budget = F.max("rate").over(parent_window) * col("weight")
    return rates_df.withColumn(
        "budget", least(col("capacity").cast("double"), uncapped_budget)
    )


def _lookup_weight(key: str, listed: Mapping[str, float] | None) -> Column:
    if not listed:
        return lit(1.0)
    weight_map = map_from_arrays(
        lit(list(listed)), lit(list(map(float, listed.values())))
    )
    return coalesce(try_element_at(weight_map, col(key).cast("string")), lit(1.0))


def _level_keys(config: MixtureConfig) -> list[str]:
    """Return internal aliases for the level columns, to avoid column name collisions."""
    return [f"level{depth}" for depth in range(len(config.levels))]


def _aliased_level_columns(config: MixtureConfig) -> list[Column]:
    return [
        col(key).alias(level) for level, key in zip(config.levels, _level_keys(config))
    ]
