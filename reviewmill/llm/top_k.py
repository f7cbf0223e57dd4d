"""Exact top-k search by inner product, using distributed histogram selection.

This avoids per-task heaps and shuffling all scores. Each pass scores every candidate against a
block of queries and builds score histograms. The merged histograms identify the bin holding each
query's kth score, and the next pass subdivides only that bin. Once the cutoff score is known, large
sets of ties are narrowed by id in the same way. A final pass keeps the matches within the cutoff.

Vectors are quantised to integers, so scores are identical across passes.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    pmod,
    reduce,
    row_number,
    size,
    sqrt,
    transform,
    xxhash64,
)

from reviewmill.llm.batches import Arrays, Batches
from reviewmill.llm.vectors import is_finite, to_padded_matrix
from reviewmill.operators.numbering import sum_preceding
from reviewmill.operators.staging import new_scratch_path, stage

NUM_BINS = 256
# Limits on the number of queries and total vector components per broadcast block.
MAX_BLOCK_QUERIES = 2**13
MAX_BLOCK_COMPONENTS = 2**22
# Shape of the score matrix that a task computes at a time.
TILE_QUERIES, TILE_CANDIDATES = 256, 2048
INT64 = np.iinfo(np.int64)

# Per-query search state. The sort key is the score's bitwise complement, so higher scores come
# first. Once ``on_ids`` is set, it is the id of the candidates tied at the complement ``cut``.
# All keys below ``low`` are results, and ``wanted`` more are needed from ``low`` to ``high``.
SEARCH_BOUNDS_DTYPE = np.dtype(
    [
        ("low", "i8"),
        ("high", "i8"),
        ("wanted", "i8"),
        ("cut", "i8"),
        ("on_ids", "?"),
        ("open", "?"),
    ]
)
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each component multiplied by ``scale`` and floored.

    Rows with a null id, a null vector or a null or non-finite component are dropped.
    """
    vector = transform(
        "embedding", lambda component: floor(component.cast("double") * scale)
    )
    valid = embeddings.filter(col("vec_id").isNotNull() & is_finite("embedding"))
    return valid.select(col("vec_id").cast("long"), vector.alias("vector"))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_queries: int = MAX_BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs come from ``quantise_embeddings``. Self-matches are excluded, and ties are broken by
    the smaller id. If there are fewer than ``k`` candidates, all are returned. Rows are
    deduplicated by id, keeping the first vector in sort order. Shorter vectors are zero-padded, and
    scores are clamped to the int64 range.
    """
    spark = queries.sparkSession
    path = new_scratch_path(queries.sparkSession, "matches")
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    squared_norm = reduce("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    max_norm = candidates.agg(F.max(sqrt(squared_norm))).first()[0] or 0.0
    dim = queries.agg(F.max(size("vector"))).first()[0] or 1
    n_blocks = max(
        1, ceil(queries.count() / min(block_queries, ceil(MAX_BLOCK_COMPONENTS / dim)))
    )

    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(window).alias("rank")
    for block_id in range(n_blocks):
        block = queries.filter(
            pmod(xxhash64("vec_id"), lit(n_blocks)) == block_id
        ).toArrow()
        vectors = to_padded_matrix(block["vector"].combine_chunks())
        matches = _search_block(
            block["vec_id"].to_numpy(), vectors, candidates, k, max_norm
        )
        ranked = matches.select("query_id", rank, "vec_id", "score")
        ranked.filter(col("rank") <= k).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return stage(vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _search_block(
    query_ids: np.ndarray,
    vectors: np.ndarray,
    candidates: DataFrame,
    k: int,
    max_norm: float,
) -> DataFrame:
    """Return each query's top ``k`` matches, plus fewer than ``k`` extra ties at the cutoff."""
    broadcast = candidates.sparkSession.sparkContext.broadcast
    block = broadcast((query_ids, vectors))
    brackets = np.zeros(len(query_ids), SEARCH_BOUNDS_DTYPE)
    score_bounds = (
        np.linalg.norm(vectors.astype(float), axis=1) * max_norm * (1 + 1e-9) + 1
    )
    brackets["high"] = [min(int(bound), INT64.max) for bound in score_bounds]
    brackets["low"], brackets["wanted"], brackets["open"] = ~brackets["high"], k, True
    while brackets["open"].any():
        compute_histograms = partial(_compute_histograms, block, broadcast(brackets))
        histograms = candidates.mapInArrow(
            compute_histograms, "query bigint, bin bigint, n bigint"
        )
        brackets = _narrow_bounds(
            brackets, _find_cutoff_bins(histograms, brackets["wanted"]), k
        )
    return candidates.mapInArrow(
        partial(_filter_matches, block, broadcast(brackets)), MATCH_SCHEMA
    )


def _find_cutoff_bins(histograms: DataFrame, n_remaining: np.ndarray) -> Arrays:
    """Return each query's index, cutoff bin, count in that bin and total count of earlier bins."""
    totals = histograms.groupBy("query", "bin").agg(F.sum("n").alias("n"))
    cumulative = totals.withColumn("before", sum_preceding("n", ["query"], ["bin"]))
    leading_bins = cumulative.filter(col("before") < int(n_remaining.max())).toArrow()
    bins_desc = leading_bins.sort_by([("bin", "descending")])
    query_indices, bins, counts, counts_before = (
        column.to_numpy() for column in bins_desc.columns
    )
    eligible_rows = np.flatnonzero(counts_before < n_remaining[query_indices])
    cutoff_rows = eligible_rows[
        np.unique(query_indices[eligible_rows], return_index=True)[1]
    ]
    return (
        query_indices[cutoff_rows],
        bins[cutoff_rows],
        counts[cutoff_rows],
        counts_before[cutoff_rows],
    )


def _narrow_bounds(brackets: np.ndarray, cutoff_bins: Arrays, k: int) -> np.ndarray:
    query_indices, bins, counts, counts_before = cutoff_bins
    result = brackets.copy()
    narrowed = brackets[query_indices]
    low, span, bin_width = _compute_bin_layout(narrowed)
    bin_offset = bins.view(np.uint64) * bin_width
    narrowed["low"] = (low + bin_offset).view(np.int64)
    narrowed["high"] = (
        low + bin_offset + np.minimum(bin_width - 1, span - bin_offset)
    ).view(np.int64)
    narrowed["wanted"] -= counts_before
    has_cutoff = ~narrowed["on_ids"] & (bin_width == 1)
    narrowed["cut"][has_cutoff] = narrowed["low"][has_cutoff]
    narrowed["low"][has_cutoff], narrowed["high"][has_cutoff] = INT64.min, INT64.max
    narrowed["on_ids"] |= has_cutoff
    narrowed["open"] = ~narrowed["on_ids"] | (counts > k)
    result["open"], result[query_indices] = False, narrowed
    return result


def _compute_bin_layout(brackets: np.ndarray) -> Arrays:
    """Return the lower bound, span and bin width, unsigned so that differences cannot overflow."""
    low = brackets["low"].astype(np.uint64)
    span = brackets["high"].astype(np.uint64) - low
    return low, span, span // NUM_BINS + 1


def _compute_histograms(
    block: Broadcast, brackets: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's histograms, truncated once its own counts cover the remaining results."""
    counts = np.zeros((len(brackets.value), NUM_BINS), np.int64)
    is_active = brackets.value["open"]
    for query_indices, ids, scores, is_not_self in _iter_score_tiles(
        *block.value, is_active, batches
    ):
        bounds = brackets.value[query_indices, None]
        low, span, bin_width = _compute_bin_layout(bounds)
        offsets = np.where(bounds["on_ids"], ids, ~scores).view(np.uint64) - low
        is_counted = (
            is_not_self
            & (offsets <= span)
            & (~bounds["on_ids"] | (scores == ~bounds["cut"]))
        )
        flat_bins = (offsets // bin_width).view(np.int64) + np.arange(
            len(query_indices)
        )[:, None] * NUM_BINS
        tile_counts = np.bincount(
            flat_bins[is_counted], minlength=len(query_indices) * NUM_BINS
        )
        counts[query_indices] += tile_counts.reshape(-1, NUM_BINS)
    counts_before = counts.cumsum(axis=1) - counts
    rows, bins = np.nonzero(
        (counts > 0) & (counts_before < brackets.value["wanted"][:, None])
    )
    yield pa.record_batch({"query": rows, "bin": bins, "n": counts[rows, bins]})


def _filter_matches(
    block: Broadcast, brackets: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    has_cutoff = brackets.value["on_ids"]
    for query_indices, ids, scores, is_not_self in _iter_score_tiles(
        *block.value, has_cutoff, batches
    ):
        bounds = brackets.value[query_indices, None]
        wins_tie = (scores == ~bounds["cut"]) & (ids <= bounds["high"])
        rows, columns = np.nonzero(is_not_self & ((scores > ~bounds["cut"]) | wins_tie))
        matches = (
            block.value[0][query_indices[rows]],
            ids[columns],
            scores[rows, columns],
        )
        yield pa.record_batch(list(matches), ["query_id", "vec_id", "score"])


def _iter_score_tiles(
    query_ids: np.ndarray, vectors: np.ndarray, is_active: np.ndarray, batches: Batches
) -> Iterator[Arrays]:
    """Yield query indices, candidate ids, scores and a mask excluding self-matches per tile."""
    active_indices = np.flatnonzero(is_active)
    for batch in batches:
        for candidate_start in range(0, len(batch), TILE_CANDIDATES):
            chunk = batch[candidate_start : candidate_start + TILE_CANDIDATES]
            ids = chunk["vec_id"].to_numpy()
            candidates = to_padded_matrix(chunk["vector"])
            for query_start in range(0, len(active_indices), TILE_QUERIES):
                query_indices = active_indices[query_start : query_start + TILE_QUERIES]
                scores = _inner_products(vectors[query_indices], candidates)
                yield query_indices, ids, scores, query_ids[query_indices, None] != ids


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 if all partial sums fit in 53 bits, else in Python ints."""
    dim = min(queries.shape[1], candidates.shape[1])
    queries = queries[:, :dim]
    candidates = candidates[:, :dim].T
    left = queries.astype(float)
    right = candidates.astype(float)
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * dim < 2**53:
        return (left @ right).astype(np.int64)
    return (
        (queries.astype(object) @ candidates.astype(object))
        .clip(INT64.min, INT64.max)
        .astype(np.int64)
    )
