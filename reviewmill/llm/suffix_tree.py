"""A variable-order Markov language model, implemented as a probabilistic suffix tree.

Based on Ron, Singer & Tishby (1996). A node is a context, and its parent is the same context
without its oldest word. The tree is built level by level. A frequent context is retained only if
its next-word distribution diverges enough from its parent's. Each token of a text is scored using
the longest retained suffix that precedes it.

A context's distribution interpolates its own frequencies with its parent's distribution, down to
add-one smoothed unigram counts. Divergence uses leave-one-out estimates; with raw counts, every
context would appear to diverge simply because most words are rare.

Words, contexts and counts all grow with the corpus, so they stay distributed, partitioned over a
square grid. An n-gram is a context plus the next symbol. Its row is determined by the last word of
the context, which all its suffixes share, and its column by the symbol. Replicating contexts across
each row and word counts across each column lets every cell process its n-grams locally. Words and
contexts are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from math import ceil, log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from reviewmill.llm.batches import (
    Arrays,
    Batches,
    coalesce_arrays,
    limit_batch_bytes,
    release_freed_memory,
    find_run_offsets,
    split_by_weight,
    chunk_by_text_bytes,
)
from reviewmill.llm.documents import select_id_and_text, select_texts_with_id
from reviewmill.llm.hashing import HashIndex, mixed, scale_to_range, hash_words
from reviewmill.llm.parcels import (
    ENTROPY_CODING_PARAMS,
    PAYLOAD_SCHEMA,
    group_by_bucket,
    repartition_by_bucket,
    iter_bucket_payloads,
    pack_payloads,
    unpack_payload,
)
from reviewmill.operators.joins import union_all
from reviewmill.operators.staging import scratch_scope, stage, stage_large_rows
from reviewmill.operators.workers import cache_per_worker
from reviewmill.settings import SHUFFLE_PARTITIONS

# BLANK left-pads n-grams with a short context. It never appears in a node.
END, BLANK = 0, 1
INTERPOLATION_WEIGHTS = (0.01, 0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 0.95, 0.99)
# Tokens that a task counts or packs at once, tokens in an average cell, and n-grams in a stored
# payload.
BLOCK_TOKENS = 2**19
CELL_TOKENS = 2**20
PARCEL_GRAMS = 2**15
# These two only affect payload size: the number of words that are dictionary-encoded rather than
# sent as hashes, and the size of the Bloom filters used to prune irrelevant context words.
CODED_WORDS = 2**19
FILTER_BITS = 2**25
# Spreads the dictionary over enough hash remainders for each word's rank to fit in two bytes.
MIN_DIVISOR = 9

# Payload layouts. N-grams: the three bytes of each word code, the hashes of words without a code,
# and each n-gram's count or document id. Nodes: context, total and weight. Sums: document id, token
# count, known token count and two scores. Decoded n-grams are one array per word position, oldest
# first, followed by the count or document id.
NGRAM_DTYPES = ("u1", "u1", "u1", "<i8", "<i8")
NODE_DTYPES = ("<i8", "<i8", "<f8")
SUM_DTYPES = ("<i8", "<i4", "<i4", "<f8", "<f8")
# Payload type tags, in the order a cell receives them.
NODES, COUNTS, ASKED = b"0", b"1", b"2"
CONTEXT_SCHEMA = "context bigint, row int, total bigint"
SCORE_SCHEMA = (
    "doc_id bigint, n_tokens double, n_known double, base_score double, score double"
)

SharedGrid = Callable[[], "_Grid"]


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Tree growth limits. A context needs ``min_count`` occurrences, regardless of corpus size."""

    max_depth: int = 3
    min_count: int = 5


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model: tested contexts, unigram counts and next-word counts of retained contexts.

    A node's ``total`` is the number of tokens that follow it, and ``weight`` is the interpolation
    weight of its own frequencies, which is zero unless the node is retained. A context with no
    repeated next word cannot diverge and is omitted.

    A text is tokenized into words, with ASCII letters lowercased, plus one end token, so a null or
    empty text has one token. Texts are never truncated, and contexts never span texts.
    """

    nodes: DataFrame
    words: DataFrame
    counts: DataFrame
    lanes: DataFrame
    grid: SharedGrid
    depth: int
    n_tokens: int

    @classmethod
    def fit(
        cls, documents: DataFrame, growth: TreeGrowthConfig = TreeGrowthConfig()
    ) -> "SuffixTree":
        """Fit on all rows, including duplicates. Empty input gives every token probability one."""
        spark = documents.sparkSession
        texts = select_id_and_text(documents).select("text")
        limit_batch_bytes(spark)
        partial_counts = texts.mapInArrow(_count_words, "symbol bigint, n bigint")
        words = stage(partial_counts.groupBy("symbol").agg(F.sum("n").alias("count")))
        n_tokens, vocab_size = words.agg(zeroifnull(F.sum("count")), count("*")).first()
        side = ceil(sqrt(max(SHUFFLE_PARTITIONS.of(spark), n_tokens / CELL_TOKENS)))
        grid = cache_per_worker(
            spark,
            _Grid,
            side,
            _most_frequent_words(words, n_tokens),
            n_tokens + vocab_size + 1,
        )

        depth = max(1, growth.max_depth)
        run_in_outer_scope = copy_context().run
        with scratch_scope(spark):
            frequent_words = words.where(col("count") >= growth.min_count)
            pack = partial(
                _pack_ngrams, grid, depth, _build_bloom_filter(frequent_words, "symbol")
            )
            shuffled = repartition_by_bucket(texts.mapInArrow(pack, PAYLOAD_SCHEMA))
            schema = f"{PAYLOAD_SCHEMA}, level int, tokens bigint"
            cells = stage_large_rows(
                shuffled.mapInArrow(partial(_count_cells, grid), schema)
            )
            tree_nodes = _grow(
                grid, words, cells, growth, threshold=log(max(1, n_tokens))
            )
            nodes = run_in_outer_scope(stage, tree_nodes)
            grams = cells.where("level IS NULL")
            cell_inputs = _in_cells(grid, nodes.where("weight > 0"), [], grams)
            retained_counts = cell_inputs.mapInArrow(
                partial(_count_retained_symbols, grid), PAYLOAD_SCHEMA
            )
            counts = run_in_outer_scope(stage_large_rows, retained_counts)
            n_salts = F.ceil(F.sum("tokens") / (2 * max(1, n_tokens) / side**2)).cast(
                "int"
            )
            skewed_cells = (
                grams.groupBy("bucket").agg(n_salts.alias("lanes")).where("lanes > 1")
            )
            lanes = run_in_outer_scope(stage, skewed_cells)
        return cls(nodes, words, counts, lanes, grid, depth, n_tokens)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

        ``score`` uses the full tree and ``base_score`` only its root. Rows with a null id are
        dropped. Rows that share an id are treated as duplicates, and each gets their mean.
        """
        spark = documents.sparkSession
        texts = select_texts_with_id(documents)
        grid = self.grid
        limit_batch_bytes(spark)
        retained_nodes = self.nodes.where("weight > 0")
        bloom_filter = _build_bloom_filter(retained_nodes, "context")
        tokens = texts.mapInArrow(
            partial(_pack_tokens, grid, self.depth, bloom_filter), PAYLOAD_SCHEMA
        )
        words = self.words.mapInArrow(partial(_pack_words, grid), PAYLOAD_SCHEMA)
        cell_inputs = _in_cells(
            grid, retained_nodes, [words, self.counts], tokens, self.lanes
        )
        score_cells = partial(_score_cells, grid, SHUFFLE_PARTITIONS.of(spark))
        packed_sums = cell_inputs.mapInArrow(score_cells, PAYLOAD_SCHEMA)
        partial_sums = repartition_by_bucket(packed_sums).mapInArrow(
            _unpack_sums, SCORE_SCHEMA
        )

        copies = texts.select("doc_id", lit(1).alias("copies"))
        means = [
            (F.sum(name) / F.sum("copies")).alias(name)
            for name in partial_sums.columns[1:]
        ]
        return (
            union_all([partial_sums, copies])
            .groupBy("doc_id")
            .agg(*means, F.sum("copies").cast("int").alias("copies"))
            .withColumn("doc_id", explode(array_repeat("doc_id", col("copies"))))
            .withColumns(
                {name: col(name).cast("long") for name in ("n_tokens", "n_known")}
            )
            .drop("copies")
        )


class _Grid:
    """Partitions n-grams into grid cells and dictionary-encodes them for the shuffle.

    A word's code is one byte for its hash remainder and two for its rank among the dictionary words
    with that remainder, or zero if it is not in the dictionary. The cell determines the remainders
    of an n-gram's last two words, so those bytes compress away.

    N-grams that are only aggregated and stored again use numeric ids to avoid dictionary lookups:
    the code table index for a dictionary word, and the hash for any other word.
    """

    def __init__(self, side: int, common_words: np.ndarray, smoothed_total: int):
        self.side = side
        self.smoothed_total = smoothed_total
        self._index = HashIndex(common_words)
        self._divisor = min(side * ceil(MIN_DIVISOR / side), 2**8)
        remainders = common_words % self._divisor
        ranks = pd.Series(remainders).groupby(remainders).cumcount().to_numpy() + 1
        self._ranks = np.append(ranks * (ranks < 2**16), 0).astype(np.uint16)
        self._common = np.zeros((ranks.max() + 1, self._divisor), np.int64)
        self._common[0], self._common[ranks, remainders] = (
            np.arange(self._divisor),
            common_words,
        )

    def dealt(
        self, tokens: Arrays, depth: int, combine: Callable[[Arrays], Arrays] = tuple
    ) -> Iterator[tuple[int, Arrays]]:
        """Yield each cell's encoded n-grams from ``tokens``: symbols, context lengths and values.

        Words are factorized first, so each is looked up once however many n-grams contain it.
        """
        symbols, lengths, values = tokens
        word_ids, words = pd.factorize(symbols)
        word_ids = word_ids.astype(np.int32) + 1
        words = np.insert(words, 0, BLANK)
        codes = self._codes(words)
        columns = (words % self.side).astype(np.int32).take(word_ids)
        lags = np.arange(depth, -1, -1)[:, None]
        for cell, rows in group_by_bucket(np.roll(columns, 1) * self.side + columns):
            grams = word_ids.take(rows - lags, mode="wrap") * (
                lags <= lengths.take(rows)
            )
            *grams, cell_values = combine((*grams, values.take(rows)))
            *code_bytes, unencoded = _split_codes(
                codes.take(grams := np.concatenate(grams))
            )
            yield cell, (*code_bytes, words.take(grams.take(unencoded)), cell_values)

    def coded(self, grams: Arrays) -> Arrays:
        """Encode n-grams whose words are given as either hashes or numeric ids."""
        indices = (words := np.concatenate(grams[:-1])).astype(np.int32)
        ranks = indices // self._divisor
        codes = indices - ranks * self._divisor << 16 | ranks
        hashed = np.flatnonzero((words < self._divisor) | (words >= self._common.size))
        codes[hashed] = self._codes(words.take(hashed))
        *code_bytes, unencoded = _split_codes(codes)
        return *code_bytes, words.take(unencoded), grams[-1]

    def decoded(self, payload: Sequence[bytes], as_numbers: bool = False) -> Arrays:
        low, middle, high, rare_hashes, values = unpack_payload(payload, NGRAM_DTYPES)
        ranks = middle.astype(np.int32) << 8 | low
        indices = ranks * self._divisor + high
        words = indices.astype(np.int64) if as_numbers else self._common.take(indices)
        words[np.flatnonzero(ranks == 0)] = rare_hashes
        return *words.reshape(-1, len(values)), values

    def hashes_of(self, word_ids: np.ndarray) -> np.ndarray:
        is_index = word_ids.view(np.uint64) < self._common.size
        return np.where(is_index, self._common.take(word_ids * is_index), word_ids)

    def stored(self, grams: Arrays) -> Iterator[tuple[pa.RecordBatch, int]]:
        """Pack one cell's n-gram counts into small payloads, each yielded with its token count."""
        for start in range(0, len(grams[0]), PARCEL_GRAMS):
            *_, previous_words, symbols, counts = chunk = _take_rows(
                grams, slice(start, start + PARCEL_GRAMS)
            )
            row, column = (
                self.hashes_of(np.array([previous_words[0], symbols[0]])) % self.side
            ).tolist()
            payloads = _pack_ngram_payloads(
                [(row * self.side + column, self.coded(chunk))]
            )
            yield next(payloads), int(counts.sum())

    def _codes(self, words: np.ndarray) -> np.ndarray:
        ranks = self._ranks.take(self._index.positions(words))
        return (words % self._divisor).astype(np.int32) << 16 | ranks


class _Cell:
    """Lookup tables for one cell: its row's nodes, its column's word counts and its n-gram counts."""

    def __init__(self, smoothed_total: int, nodes: list[Arrays], counts: list[Arrays]):
        # A missing key has position -1, which selects these trailing sentinel entries.
        sentinel = np.array([BLANK]), np.zeros(1, np.int64), np.zeros(1)
        contexts, self.totals, self._weights = map(
            np.concatenate, zip(*nodes, sentinel)
        )
        grams, self._counts = map(np.concatenate, zip(*counts, sentinel[:2]))
        self._contexts = HashIndex(contexts)
        self._grams = HashIndex(grams)
        self._smoothed_total = smoothed_total

    def nodes_of(self, contexts: np.ndarray) -> np.ndarray:
        return self._contexts.positions(contexts)

    def chances(self, words: Sequence[np.ndarray], held_out: int = 0) -> Arrays:
        """Return whether each symbol is known, and its unigram and conditional probabilities."""
        unigram_counts = self._counts[self._grams.positions(words[-1])]
        unigram_probs = (unigram_counts - held_out + 1) / (
            self._smoothed_total - held_out
        )
        probs = unigram_probs.copy()
        for depth in range(1, len(words)):
            rows = np.flatnonzero(words[-1 - depth] != BLANK)
            nodes = self.nodes_of(
                contexts := _hash_ngram(_take_rows(words[-1 - depth : -1], rows))
            )
            retained = np.flatnonzero(self._weights[nodes] > 0)
            rows, nodes, contexts = _take_rows((rows, nodes, contexts), retained)
            weights = self._weights[nodes]
            totals = self.totals[nodes]
            counts = self._counts[
                self._grams.positions(_hash_ngram([contexts, words[-1][rows]]))
            ]
            node_probs = (counts - held_out) / (totals - held_out)
            probs[rows] = weights * node_probs + (1 - weights) * probs[rows]
        return unigram_counts > 0, unigram_probs, probs


def _grow(
    grid: SharedGrid,
    words: DataFrame,
    cells: DataFrame,
    growth: TreeGrowthConfig,
    threshold: float,
) -> DataFrame:
    """Build the nodes level by level. ``cells`` holds the repeated n-grams of each ``level``."""
    min_count = max(growth.min_count, 2)
    row = pmod("symbol", lit(grid().side)).cast("int")
    contexts = words.where(col("count") >= min_count).select("symbol", row, "count")
    contexts = contexts.toDF("context", "row", "total")
    counts = [
        words.where("count > 1").mapInArrow(partial(_pack_words, grid), PAYLOAD_SCHEMA)
    ]
    nodes = contexts.withColumn("weight", lit(0.0)).limit(0)
    for depth in range(1, growth.max_depth + 1):
        repeated_grams = cells.where(col("level") == depth)
        active_nodes = nodes.where("weight > 0").union(
            contexts.withColumn("weight", lit(0.0))
        )
        parent_probs = _in_cells(grid, active_nodes, counts, repeated_grams).mapInArrow(
            partial(_compute_parent_probabilities, grid),
            f"{CONTEXT_SCHEMA}, count bigint, chance double",
        )
        nodes = nodes.union(stage(_select_node_weights(parent_probs, threshold)))
        if depth < growth.max_depth:
            # Without staging, extending and packing contexts would keep two Python workers per core.
            extend_contexts = partial(_extend_contexts, grid, min_count)
            contexts = stage(repeated_grams.mapInArrow(extend_contexts, CONTEXT_SCHEMA))
            counts.append(repeated_grams)
    return nodes


def _select_node_weights(repeated_grams: DataFrame, threshold: float) -> DataFrame:
    """Assign each node its best weight if the log-likelihood gain exceeds ``threshold``, else zero.

    The gain is the node's total times its divergence from the parent. A word that follows the node
    only once has a leave-one-out count of zero, so ``repeated_grams`` can omit it.
    """

    def gain(weight: float) -> Column:
        ratio = _leave_one_out_probability(lit(weight)) / col("chance")
        n_singletons = col("total") - F.sum("count")
        return (
            F.sum(col("count") * F.log(ratio)) + n_singletons * log(1 - weight)
        ).alias("gain")

    best = greatest(
        *[struct(gain(w), lit(w).alias("weight")) for w in INTERPOLATION_WEIGHTS]
    )
    weight = when(col("best.gain") > threshold, col("best.weight")).otherwise(0.0)
    candidates = repeated_grams.groupBy("context", "row", "total").agg(
        best.alias("best")
    )
    return candidates.withColumn("weight", weight).drop("best")


def _leave_one_out_probability(weight: Column) -> Column:
    """Interpolate a node's leave-one-out estimate with its parent's probability, ``chance``."""
    return weight * (col("count") - 1) / (col("total") - 1) + (1 - weight) * col(
        "chance"
    )


def _most_frequent_words(words: DataFrame, n_tokens: int) -> np.ndarray:
    """Return ``BLANK`` followed by the words to dictionary-encode, most frequent first."""
    common_words = words.where(col("count") > max(1, n_tokens // (16 * CODED_WORDS)))
    ranked = common_words.orderBy(desc("count"), "symbol").limit(CODED_WORDS).toArrow()
    return np.insert(ranked["symbol"].to_numpy(), 0, BLANK)


def _build_bloom_filter(df: DataFrame, column: str) -> Broadcast:
    """Broadcast a single-hash Bloom filter. A hash whose bit is unset is not in ``column``."""
    slots = df.select(pmod(column, lit(FILTER_BITS)).cast("int").alias("slot"))
    bitmasks = slots.groupBy(expr("slot div 64")).agg(
        expr("bit_or(shiftleft(1L, slot % 64))")
    )
    indices, values = (column.to_numpy() for column in bitmasks.toArrow().columns)
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[indices] = values
    return df.sparkSession.sparkContext.broadcast(bits)


def _might_contain(bits: Broadcast, hashes: np.ndarray) -> np.ndarray:
    slots = hashes & FILTER_BITS - 1
    return (bits.value.take(slots >> 6) >> (slots & 63) & 1).astype(bool)


def _in_cells(
    grid: SharedGrid,
    nodes: DataFrame,
    counts: Sequence[DataFrame],
    asked: DataFrame,
    lanes: DataFrame | None = None,
) -> DataFrame:
    """Co-partition the nodes, counts and query n-grams (``asked``) by cell.

    Skewed cells, with more than twice the average token count, are salted into several ``lanes``.
    The queries are split across the lanes, and the nodes and counts are replicated to each.
    """
    node_payloads = nodes.mapInArrow(partial(_pack_nodes, grid), PAYLOAD_SCHEMA)
    payloads = union_all(
        df.select("bucket", "contents", lit(tag).alias("turn"))
        for tag, df in [
            (NODES, node_payloads),
            *((COUNTS, df) for df in counts),
            (ASKED, asked),
        ]
    )
    if lanes is not None:
        n_salts = coalesce("lanes", lit(1))
        query_salt = array(pmod(F.hash("contents"), n_salts))
        all_salts = sequence(lit(0), n_salts - 1)
        payloads = (
            payloads.join(broadcast(lanes), "bucket", "left")
            .withColumn(
                "lane",
                explode(when(col("turn") == ASKED, query_salt).otherwise(all_salts)),
            )
            .withColumn("bucket", col("bucket") + col("lane") * (grid().side ** 2 + 1))
        )
    tagged_contents = array_append("contents", col("turn")).alias("contents")
    return repartition_by_bucket(
        payloads.select("bucket", tagged_contents, "turn"), "turn"
    )


def _lookup_ngrams(
    grid: _Grid,
    batches: Batches,
    process_cell: Callable[..., Iterable],
    as_numbers: bool = False,
) -> Iterator:
    """Buffer each cell's nodes and counts, then stream its queries through ``process_cell``."""
    for payloads in iter_bucket_payloads(batches):
        nodes, counts = [], []
        for *payload, tag in payloads:
            if tag == NODES:
                nodes.append(unpack_payload(payload, NODE_DTYPES))
            elif tag == COUNTS:
                *words, values = grid.decoded(payload)
                counts.append((_hash_ngram(words), values))
            else:
                query_payloads = chain([payload], (tagged[:-1] for tagged in payloads))
                asked = (
                    grid.decoded(contents, as_numbers) for contents in query_payloads
                )
                yield from process_cell(
                    _Cell(grid.smoothed_total, nodes, counts), asked
                )
    nodes = counts = None
    release_freed_memory()


def _tokens(batch: pa.RecordBatch) -> Arrays:
    """Return the concatenated symbols of all texts and the token count of each text."""
    words, offsets = hash_words(batch["text"])
    return np.insert(words.view(np.int64), offsets[1:], END), np.diff(offsets) + 1


def _frequent_context_lengths(
    symbols: np.ndarray, depth: int, frequent: Broadcast
) -> np.ndarray:
    """Return the length of each token's longest context with no rare words, at least one.

    The last token is an end token, so wrapping around gives the first token a valid predecessor.
    """
    lengths = np.ones(len(symbols), np.int32)
    is_frequent = _might_contain(frequent, symbols)
    can_extend = np.roll(is_frequent, 1)
    for length in range(2, depth + 1):
        can_extend &= np.roll(symbols != END, length - 1) & np.roll(is_frequent, length)
        lengths += can_extend
    return lengths


def _retained_context_lengths(
    symbols: np.ndarray, depth: int, retained_filter: Broadcast
) -> np.ndarray:
    """Return the length of each token's longest context in ``retained_filter``, at least one."""
    lengths = np.ones(len(symbols), np.int32)
    can_extend = np.ones(len(symbols), bool)
    contexts = np.roll(symbols, 1)
    for length in range(2, depth + 1):
        can_extend &= np.roll(symbols != END, length - 1)
        contexts = np.roll(_hash_ngram([contexts, symbols]), 1)
        lengths[can_extend & _might_contain(retained_filter, contexts)] = length
    return lengths


def _split_codes(codes: np.ndarray) -> Arrays:
    """Return the codes as three byte arrays, which compress better, and the unranked indices."""
    low, middle, high = ((codes >> shift).astype(np.uint8) for shift in (0, 8, 16))
    return low, middle, high, np.flatnonzero(low | middle == 0)


def _pack_ngram_payloads(
    payloads: Iterable[tuple[int, Arrays]],
) -> Iterator[pa.RecordBatch]:
    return pack_payloads(payloads, NGRAM_DTYPES, ENTROPY_CODING_PARAMS)


def _hash_ngram(words: Sequence[np.ndarray]) -> np.ndarray:
    return reduce(lambda acc, word: mixed(acc).view(np.int64) + word, words)


def _take_rows(columns: Sequence[np.ndarray], rows: np.ndarray | slice) -> Arrays:
    if isinstance(rows, slice):
        return tuple(column[rows] for column in columns)
    rows = np.flatnonzero(rows) if rows.dtype == bool else rows
    return tuple(column.take(rows) for column in columns)


def _sum_ngram_counts(grams: Sequence[np.ndarray]) -> Arrays:
    """Sum the counts of each distinct n-gram, preserving first-occurrence order."""
    codes, unique_hashes = pd.factorize(_hash_ngram(grams[:-1]))
    rows = np.empty(len(unique_hashes), np.int64)
    rows[codes] = np.arange(len(codes))
    return *_take_rows(grams[:-1], rows), np.bincount(codes, grams[-1]).astype(np.int64)


def _merge_ngram_counts(chunks: Iterable[Arrays]) -> Arrays:
    """Concatenate n-gram chunks, summing duplicates whenever they could have doubled the size."""
    buffer, size, limit = [], 0, 2 * CELL_TOKENS

    def flush() -> Arrays:
        merged = tuple(map(np.concatenate, zip(*buffer)))
        buffer.clear()
        if size > CELL_TOKENS:
            release_freed_memory()
        return merged

    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + len(chunk[0])) > limit:
            buffer.append(_sum_ngram_counts(flush()))
            size = len(buffer[0][0])
            limit = max(limit, 2 * size)
    return flush()


def _chunk_by_suffix(grams: Arrays) -> Iterator[Arrays]:
    """Split n-grams into chunks that fit the CPU cache, keeping two-word suffixes together."""
    suffix_keys = grams[-3] << 32 | grams[-2] & 2**32 - 1
    offsets = find_run_offsets(suffix_keys.take(order := np.argsort(suffix_keys)))
    for start, end in split_by_weight(np.diff(offsets), PARCEL_GRAMS):
        yield _take_rows(grams, order[offsets[start] : offsets[end]])


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for (symbols,) in coalesce_arrays(
        (_tokens(batch)[:1] for batch in chunk_by_text_bytes(batches)), 4 * BLOCK_TOKENS
    ):
        word_counts = np.unique(symbols, return_counts=True)
        yield from pa.table(list(word_counts), ["symbol", "n"]).to_batches(2**16)


def _pack_ngrams(
    grid: SharedGrid, depth: int, bits: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def tokenize(batch: pa.RecordBatch) -> Arrays:
        symbols, _ = _tokens(batch)
        return (
            symbols,
            _frequent_context_lengths(symbols, depth, bits),
            np.ones(len(symbols), np.int8),
        )

    blocks = coalesce_arrays(map(tokenize, chunk_by_text_bytes(batches)), BLOCK_TOKENS)
    payloads = chain.from_iterable(
        grid().dealt(block, depth, _sum_ngram_counts) for block in blocks
    )
    return _pack_ngram_payloads(payloads)


def _count_cells(grid: SharedGrid, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Emit each cell's n-gram counts with a null level, then the repeated n-grams of each level."""

    def pack_level(grams: Arrays, level: int | None) -> Iterator[pa.RecordBatch]:
        for payload, n_tokens in grid().stored(grams):
            payload = payload.append_column("level", pa.array([level], pa.int32()))
            yield payload.append_column("tokens", pa.array([n_tokens], pa.int64()))

    def count_levels(cell_grams: Arrays) -> Iterator[pa.RecordBatch]:
        repeated_by_depth = {depth: [] for depth in range(len(cell_grams) - 2, 0, -1)}
        for grams in map(_sum_ngram_counts, _chunk_by_suffix(cell_grams)):
            yield from pack_level(grams, None)
            for depth, chunks in repeated_by_depth.items():
                repeated_grams = _take_rows(grams, grams[-1] > 1)
                chunks.append(
                    _take_rows(
                        repeated_grams, grid().hashes_of(repeated_grams[0]) != BLANK
                    )
                )
                if depth > 1:
                    grams = _sum_ngram_counts(grams[1:])
        for depth, chunks in repeated_by_depth.items():
            yield from pack_level(tuple(map(np.concatenate, zip(*chunks))), depth)

    for payloads in iter_bucket_payloads(batches):
        yield from count_levels(
            _merge_ngram_counts(
                grid().decoded(payload, as_numbers=True) for payload in payloads
            )
        )
        release_freed_memory()


def _extend_contexts(
    grid: SharedGrid, frequent: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Extend each context with its frequent next words. An end token never extends a context."""
    for grams in map(
        grid().decoded, chain.from_iterable(iter_bucket_payloads(batches))
    ):
        *words, totals = _take_rows(grams, (grams[-1] >= frequent) & (grams[-2] != END))
        rows = (words[-1] % grid().side).astype(np.int32)
        yield pa.record_batch(
            {"context": _hash_ngram(words), "row": rows, "total": totals}
        )


def _compute_parent_probabilities(
    grid: SharedGrid, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Compute the parent's leave-one-out probability for the n-grams of each candidate context."""

    def process_cell(cell: _Cell, asked: Iterable[Arrays]) -> Iterator[pa.RecordBatch]:
        for grams in asked:
            nodes = cell.nodes_of(contexts := _hash_ngram(grams[:-2]))
            *words, counts, contexts, nodes = _take_rows(
                (*grams, contexts, nodes), nodes >= 0
            )
            rows = (words[-2] % grid().side).astype(np.int32)
            probs = cell.chances(words, 1)[-1]
            columns = [contexts, rows, cell.totals[nodes], counts, probs]
            yield pa.record_batch(
                columns, ["context", "row", "total", "count", "chance"]
            )

    return _lookup_ngrams(grid(), batches, process_cell)


def _count_retained_symbols(
    grid: SharedGrid, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Count the symbols that follow each retained node."""

    def process_cell(cell: _Cell, asked: Iterable[Arrays]) -> Iterator[pa.RecordBatch]:
        def count_retained(grams: Arrays) -> Iterator[Arrays]:
            context = list(map(grid().hashes_of, grams[:-2]))
            for start in range(len(context)):
                yield _sum_ngram_counts(
                    _take_rows(
                        grams[start:], cell.nodes_of(_hash_ngram(context[start:])) >= 0
                    )
                )

        for level in zip(*(list(count_retained(grams)) for grams in asked)):
            yield from (
                payload
                for payload, _ in grid().stored(
                    _sum_ngram_counts(_merge_ngram_counts(level))
                )
            )

    return _lookup_ngrams(grid(), batches, process_cell, as_numbers=True)


def _iter_token_blocks(batches: Batches) -> Iterator[Arrays]:
    arrays = (tuple(column.to_numpy() for column in batch.columns) for batch in batches)
    return coalesce_arrays(arrays, BLOCK_TOKENS)


def _pack_words(grid: SharedGrid, batches: Batches) -> Iterator[pa.RecordBatch]:
    def iter_payloads(side: int) -> Iterator[tuple[int, Arrays]]:
        for word_counts in _iter_token_blocks(batches):
            for column, rows in group_by_bucket(word_counts[0] % side):
                # Sort by hash so that the leading bytes compress to almost nothing.
                encoded = grid().coded(
                    _take_rows(
                        word_counts, rows.take(word_counts[0].take(rows).argsort())
                    )
                )
                yield from ((cell, encoded) for cell in range(column, side**2, side))

    return _pack_ngram_payloads(iter_payloads(grid().side))


def _pack_nodes(grid: SharedGrid, batches: Batches) -> Iterator[pa.RecordBatch]:
    def iter_payloads(side: int) -> Iterator[tuple[int, Arrays]]:
        for contexts, rows, totals, weights in _iter_token_blocks(batches):
            for row, indices in group_by_bucket(rows):
                nodes = _take_rows((contexts, totals, weights), indices)
                yield from ((row * side + column, nodes) for column in range(side))

    return pack_payloads(iter_payloads(grid().side), NODE_DTYPES)


def _pack_tokens(
    grid: SharedGrid, depth: int, bits: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def tokenize(batch: pa.RecordBatch) -> Arrays:
        symbols, lengths = _tokens(batch)
        doc_ids = batch["doc_id"].to_numpy().repeat(lengths)
        return symbols, _retained_context_lengths(symbols, depth, bits), doc_ids

    def delta_encode_ids(grams: Arrays) -> Arrays:
        """Delta-encode the document ids, since consecutive ids are mostly equal."""
        return *grams[:-1], np.diff(grams[-1], prepend=0)

    blocks = coalesce_arrays(map(tokenize, chunk_by_text_bytes(batches)), BLOCK_TOKENS)
    payloads = chain.from_iterable(
        grid().dealt(block, depth, delta_encode_ids) for block in blocks
    )
    return _pack_ngram_payloads(payloads)


def _score_cells(
    grid: SharedGrid, tasks: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def score_cell(cell: _Cell, asked: Iterable[Arrays]) -> Iterator[Arrays]:
        grams_with_ids = ((*words, id_deltas.cumsum()) for *words, id_deltas in asked)
        for *words, doc_ids in coalesce_arrays(grams_with_ids, PARCEL_GRAMS):
            is_known, *probs = cell.chances(words)
            yield _sum_by_document(
                doc_ids, np.ones(len(doc_ids)), is_known, *np.log10(probs)
            )

    def iter_payloads() -> Iterator[tuple[int, Arrays]]:
        for block in coalesce_arrays(
            _lookup_ngrams(grid(), batches, score_cell), BLOCK_TOKENS
        ):
            columns = _sum_by_document(*block)
            for bucket, rows in group_by_bucket(
                scale_to_range(mixed(columns[0]), tasks)
            ):
                yield bucket, _take_rows(columns, rows)

    return pack_payloads(iter_payloads(), SUM_DTYPES)


def _sum_by_document(doc_ids: np.ndarray, *values: np.ndarray) -> Arrays:
    codes, unique_ids = pd.factorize(doc_ids)
    return unique_ids, *(
        np.bincount(codes, column, len(unique_ids)) for column in values
    )


def _unpack_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
    chunks = (
        unpack_payload(payload, SUM_DTYPES)
        for payload in chain.from_iterable(iter_bucket_payloads(batches))
    )
    for columns in coalesce_arrays(chunks, BLOCK_TOKENS):
        names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
        yield pa.record_batch(list(_sum_by_document(*columns)), names)
