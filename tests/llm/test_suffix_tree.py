"""Test the distributed suffix tree against an in-memory reference and known text distributions."""

import random
import zlib
from collections import Counter, defaultdict
from math import log, log10

import numpy as np
import pytest

from reviewmill.llm import queries, suffix_tree
from reviewmill.llm.batches import BATCH_BYTES_SETTING
from reviewmill.llm.hashing import HashIndex, mixed
from reviewmill.llm.suffix_tree import (
    INTERPOLATION_WEIGHTS,
    TreeGrowthConfig,
    SuffixTree,
)
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    drop_null_doc_ids,
    words,
)
from tests.support.compare import assert_rows_equal, collect_records, stored

END = None


class ReferenceSuffixTree:
    def __init__(
        self, texts: list[str | None], config: TreeGrowthConfig = TreeGrowthConfig()
    ):
        self.depth = config.max_depth
        self.counts = defaultdict(Counter)
        self.weights = {}
        for text in texts:
            for context, token in self.in_context(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:]][token] += 1
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.counts.items()
        }
        self.n_tokens, self.n_symbols = self.counts[()].total(), len(self.counts[()])
        for context in sorted(filter(None, self.counts), key=len):
            if self.totals[context] >= config.min_count:
                gain, weight = max(
                    (self.gain(context, weight), weight)
                    for weight in INTERPOLATION_WEIGHTS
                )
                self.weights[context] = weight if gain > log(self.n_tokens) else 0

    def in_context(self, text: str | None) -> list[tuple]:
        tokens = (END, *words(text), END)
        return [
            (tokens[max(0, i - self.depth) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def gain(self, context: tuple, weight: float) -> float:
        self.weights[context] = weight
        return sum(
            count
            * log(self.chance(context, token, 1) / self.chance(context[1:], token, 1))
            for token, count in self.counts[context].items()
        )

    def chance(self, context: tuple, token: str | None, n_left_out: int = 0) -> float:
        if not context:
            smoothed_total = self.n_tokens - n_left_out + self.n_symbols + 1
            return (self.counts[()][token] - n_left_out + 1) / smoothed_total
        backoff_prob = self.chance(context[1:], token, n_left_out)
        if not (weight := self.weights.get(context)):
            return backoff_prob
        context_prob = (self.counts[context][token] - n_left_out) / (
            self.totals[context] - n_left_out
        )
        return weight * context_prob + (1 - weight) * backoff_prob

    def scored(self, row: dict) -> dict:
        tokens = self.in_context(row["text"])
        return {
            "doc_id": row["doc_id"],
            "held_out": is_held_out(row),
            "n_tokens": len(tokens),
            "n_known": sum(self.counts[()][token] > 0 for _, token in tokens),
            "train_tokens": self.n_tokens,
            "base_score": sum(log10(self.chance((), token)) for _, token in tokens),
            "score": sum(log10(self.chance(*pair)) for pair in tokens),
        }


def is_held_out(row: dict) -> bool:
    return zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2


def test_sample_corpus_scores_match_reference(spark, tiny_tables):
    rows = stored(tiny_tables, "documents")
    reference = ReferenceSuffixTree(
        [row["text"] for row in rows if not is_held_out(row)]
    )
    assert {
        len(context) for context, weight in reference.weights.items() if weight
    } >= {1, 2}
    assert_rows_equal(
        queries.language_model_scores(spark, tiny_tables), map(reference.scored, rows)
    )


def test_edge_case_scores_match_reference(awkward, awkward_rows):
    reference = ReferenceSuffixTree([row["text"] for row in awkward_rows])
    assert_rows_equal(
        SuffixTree.fit(awkward).score(awkward),
        map(reference.scored, drop_null_doc_ids(awkward_rows)),
    )


def test_learns_markov_source_with_second_order_context_and_skewed_word(spark):
    def generate_markov_text(seed: int) -> str:
        rng, tokens = random.Random(seed), []
        while not tokens or rng.random() > 0.02:
            is_deterministic = tokens[-2:] == ["a", "b"]
            tokens.append(
                "c" if is_deterministic else rng.choices("abcde", [2, 2, 1, 1, 9])[0]
            )
        return " ".join(tokens)

    train_rows = [
        make_document(seed, generate_markov_text(seed)) for seed in range(600)
    ]
    tree = SuffixTree.fit(create_documents_df(spark, train_rows))
    reference = ReferenceSuffixTree([row["text"] for row in train_rows])
    assert reference.weights["a", "b"] == max(INTERPOLATION_WEIGHTS)
    assert (
        tree.nodes.filter("weight > 0").count()
        == sum(map(bool, reference.weights.values()))
        < 20
    )
    assert tree.nodes.count() > 100
    for context in (("a", "b"), ("e", "e", "b"), (END,)):
        total_prob = sum(
            reference.chance(context, token) for token in (*"abcde", END, "unknown")
        )
        assert total_prob == pytest.approx(1)

    test_rows = [
        make_document(seed, generate_markov_text(seed)) for seed in range(600, 700)
    ] + [make_document(700, "x y")]
    scores_df = tree.score(create_documents_df(spark, test_rows))
    assert_rows_equal(scores_df, map(reference.scored, test_rows))
    assert (
        sum(
            row["score"] - row["base_score"] for row in map(reference.scored, test_rows)
        )
        > 50
    )


def test_retains_rare_contexts_in_large_corpus(spark):
    rare_texts = ["p m n x", "q m n y", "r k n z"] * 12
    rows = [
        make_document(i, text)
        for i, text in enumerate(rare_texts + ["filler " * 5000] * 40)
    ]
    reference = ReferenceSuffixTree([row["text"] for row in rows])
    documents_df = create_documents_df(spark, rows)
    assert reference.totals["k", "n"] < reference.n_tokens / 10_000
    assert reference.weights["k", "n"] and reference.weights["p",]
    tree = SuffixTree.fit(documents_df)
    assert_rows_equal(tree.score(documents_df), map(reference.scored, rows))
    assert tree.nodes.filter("weight > 0").count() == sum(
        map(bool, reference.weights.values())
    )
    assert not tree.lanes.isEmpty()


@pytest.mark.parametrize("depth", [0, 4])
def test_scores_match_reference_with_custom_depth_and_unencoded_words(
    spark, monkeypatch, depth
):
    monkeypatch.setattr(suffix_tree, "CODED_WORDS", 2)
    texts = ["p l m n x", "q l m n y", "r k m n z", "m n", ""] * 30
    rows = [make_document(i, text) for i, text in enumerate(texts)]
    reference = ReferenceSuffixTree(texts, TreeGrowthConfig(depth))
    documents_df = create_documents_df(spark, rows)
    assert (
        max(
            (len(context) for context, weight in reference.weights.items() if weight),
            default=0,
        )
        == depth
    )
    assert_rows_equal(
        SuffixTree.fit(documents_df, TreeGrowthConfig(depth)).score(documents_df),
        map(reference.scored, rows),
    )


def test_tree_fit_on_empty_corpus_returns_zero_scores(no_documents, awkward):
    tree = SuffixTree.fit(no_documents)
    assert {
        (row["n_known"], row["score"]) for row in collect_records(tree.score(awkward))
    } == {(0, 0.0)}
    assert tree.score(no_documents).isEmpty()


def test_fit_limits_batch_size_and_uses_one_python_worker_per_task(
    spark, monkeypatch, capsys
):
    original_in_cells = suffix_tree._in_cells

    def in_cells_with_explain(grid, nodes, *args):
        nodes.explain()
        return original_in_cells(grid, nodes, *args)

    monkeypatch.setattr(suffix_tree, "_in_cells", in_cells_with_explain)
    spark.conf.unset(BATCH_BYTES_SETTING)
    SuffixTree.fit(
        create_documents_df(spark, [make_document(1, "a b c " * 9)]),
        TreeGrowthConfig(max_depth=2),
    )
    assert "MapInArrow" not in capsys.readouterr().out
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is not None


def test_ngram_counting_prunes_contexts_below_min_count(spark, monkeypatch):
    original_grow = suffix_tree._grow
    stored_ngram_counts = []

    def grow_spy(grid, counted, cells, *args, **kwargs):
        blocks = cells.filter("level IS NULL").collect()
        stored_ngram_counts.extend(
            len(grid().decoded(block.contents)[0]) for block in blocks
        )
        return original_grow(grid, counted, cells, *args, **kwargs)

    monkeypatch.setattr(suffix_tree, "_grow", grow_spy)
    texts = (
        [f"once{i} m n z" for i in range(200)] + ["five m n x"] * 5 + ["four m n y"] * 4
    )
    rows = [make_document(i, text) for i, text in enumerate(texts)]
    reference = ReferenceSuffixTree(texts)
    documents_df = create_documents_df(spark, rows)
    assert reference.weights["five", "m", "n"]
    assert_rows_equal(
        SuffixTree.fit(documents_df).score(documents_df), map(reference.scored, rows)
    )
    assert sum(stored_ngram_counts) == 2 * 200 + 12


@pytest.mark.parametrize("side", [11, 200, 300])
def test_word_encoding_omits_bits_implied_by_grid_cell(side):
    common_hashes = np.insert(
        mixed(np.arange(200 * side)).view(np.int64), 0, suffix_tree.BLANK
    )
    grid = suffix_tree._Grid(side, common_hashes, 1)
    n_bigrams = 20_000
    bigrams = np.random.default_rng(3).choice(
        common_hashes[common_hashes % side == 4], (2, n_bigrams)
    )
    ((block, _),) = grid.stored((*bigrams, np.ones(n_bigrams, np.int64)))
    contents = block["contents"][0].as_py()
    np.testing.assert_array_equal(grid.decoded(contents)[:2], bigrams)
    assert sum(map(len, contents)) < (1.05 if side <= 256 else 2) * bigrams.size


def test_cell_is_counted_in_chunks_without_common_word_lookups(monkeypatch):
    hashes = mixed(np.arange(12)).view(np.int64)
    common_hashes = hashes[:9]
    rare_hashes = np.append(hashes[9:], suffix_tree.END)
    grid = suffix_tree._Grid(1, np.insert(common_hashes, 0, suffix_tree.BLANK), 1)
    ngrams = np.random.default_rng(5).choice(
        np.append(common_hashes, rare_hashes), (3, 5000)
    )
    input_blocks = [
        block for block, _ in grid.stored((*ngrams, np.ones(5000, np.int64)))
    ]
    original_codes = grid._codes
    looked_up_hashes = set()
    counts_by_level = defaultdict(list)

    def codes_spy(word_hashes):
        looked_up_hashes.update(word_hashes)
        return original_codes(word_hashes)

    monkeypatch.setattr(grid, "_codes", codes_spy)
    monkeypatch.setattr(suffix_tree, "PARCEL_GRAMS", 100)
    for batch in suffix_tree._count_cells(lambda: grid, input_blocks):
        (block,) = batch.to_pylist()
        counts_by_level[block["level"]] += zip(*grid.decoded(block["contents"]))
    assert looked_up_hashes == set(rare_hashes)
    for level, start, min_count in [(None, 0, 1), (2, 0, 2), (1, 1, 2)]:
        expected_counts = Counter(zip(*ngrams[start:])).items()
        assert sorted(counts_by_level[level]) == sorted(
            (*ngram, n) for ngram, n in expected_counts if n >= min_count
        )


def test_absent_hashes_rarely_probe_overflow_index(monkeypatch):
    present_hashes, absent_hashes = mixed(np.arange(40_000)).reshape(2, -1)
    index = HashIndex(present_hashes)
    probed_hashes = []
    np.testing.assert_array_equal(
        index.positions(present_hashes), np.arange(len(present_hashes))
    )
    original_positions = index._further.positions

    def positions_spy(hashes):
        probed_hashes.extend(hashes)
        return original_positions(hashes)

    monkeypatch.setattr(index._further, "positions", positions_spy)
    assert set(index.positions(absent_hashes)) == {-1}
    assert len(probed_hashes) < len(absent_hashes) / 20
