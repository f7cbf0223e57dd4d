"""Test NN-descent and top-k search against brute-force all-pairs comparison."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from reviewmill.llm import queries
from reviewmill.llm.nn_descent import NNDescentConfig, find_similar_vectors
from reviewmill.llm.top_k import quantise_embeddings, search_top_k
from reviewmill.operators.staging import create_small_table, stage
from reviewmill.sources.tables import write_table
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_records, stored

EMBEDDING_DIM = 24
INVALID_VECTORS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def table(spark, rows: list[tuple]):
    df = create_small_table(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )
    return with_conflicting_columns(stage(df.repartition(3)))


def make_vector_with_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_vector_rows(vectors: list, labels: list) -> list[tuple]:
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    embeddings = [
        vector.astype(np.float32).tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    ]
    return list(zip(ids, embeddings, labels, strict=True))


@pytest.fixture(scope="module")
def planted() -> list[tuple]:
    """Synthetic embedding rows with a known similarity structure.

    Includes isolated vectors, pairs just above and below the similarity threshold, a dense
    cluster, a chain, duplicates and invalid vectors.
    """
    rng = np.random.default_rng(1)
    base_vectors = list(rng.normal(size=(500, EMBEDDING_DIM)))
    borderline_vectors = [
        make_vector_with_cosine(base_vectors[i], 0.9301 if i % 2 else 0.9299, rng)
        for i in range(60)
    ]
    cluster = [
        make_vector_with_cosine(base_vectors[60], rng.uniform(0.955, 1), rng)
        for _ in range(300)
    ]
    chain = [base_vectors[61]]
    for _ in range(20):
        chain.append(make_vector_with_cosine(chain[-1], 0.94, rng))
    duplicates = [base_vectors[62]] * 400 + [
        base_vectors[62] * 1e30,
        base_vectors[62] * 1e-30,
        cluster[0],
        borderline_vectors[1],
    ]
    vectors = [
        *base_vectors,
        *borderline_vectors,
        *cluster,
        *chain,
        *duplicates,
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [1.0, 2.0],
        [2.0, 4.0],
    ]
    rows = make_vector_rows(
        [*vectors, *[base_vectors[62]] * 4], [1] * len(vectors) + [2, 2, None, None]
    )
    return [*rows, rows[0], rows[61], (None, rows[0][1], 1)]


def is_valid_vector_row(vec_id: int | None, vector: list | None) -> bool:
    return (
        None not in (vec_id, vector)
        and None not in vector
        and all(map(math.isfinite, vector))
    )


def brute_force_components(rows: list[tuple]) -> list[dict]:
    groups, edges = {}, []
    for vec_id, vector, label in rows:
        if label is not None and is_valid_vector_row(vec_id, vector) and any(vector):
            groups.setdefault((label, len(vector)), {})[vec_id] = (
                vector / np.linalg.norm(vector)
            )
    for group in groups.values():
        ids, unit_vectors = list(group), np.array(list(group.values()))
        edges += [
            (ids[i], ids[j])
            for i, j in np.argwhere(unit_vectors @ unit_vectors.T >= 0.93)
            if i != j
        ]
    ids = [row[0] for row in rows if row[0] is not None]
    component_ids = reference_connected_components(ids, edges)
    degrees = Counter(src for src, _ in edges)
    return [
        {
            "vec_id": node,
            "n_links": degrees[node],
            "component_id": component_ids[node],
            "kept": component_ids[node] == node,
        }
        for node in ids
    ]


def brute_force_top_k(rows: list[tuple], every: int, k: int) -> list[dict]:
    quantised = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector, _ in rows
        if is_valid_vector_row(vec_id, vector)
    }
    results = []
    for query_id in (vec_id for vec_id in quantised if vec_id % every == 0):
        candidate_ids = quantised.keys() - {query_id}
        scores = {
            vec_id: sum(map(int.__mul__, quantised[query_id], quantised[vec_id]))
            for vec_id in candidate_ids
        }
        scores = {
            vec_id: max(-(2**63), min(score, 2**63 - 1))
            for vec_id, score in scores.items()
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            results.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": scores[vec_id],
                }
            )
    return results


def test_near_duplicate_embeddings_match_brute_force(spark, planted, tmp_path):
    write_table(table(spark, planted), str(tmp_path), "embeddings")
    expected = [
        {**row, "audited_recall": 1.0} for row in brute_force_components(planted)
    ]
    assert_rows_equal(queries.near_duplicate_embeddings(spark, str(tmp_path)), expected)


def test_nn_descent_recovers_from_poor_initialisation_and_reports_recall(spark):
    rng = np.random.default_rng(2)
    rows = make_vector_rows(list(rng.normal(size=(1200, 6))), [1] * 1200)
    true_degrees = {
        row["vec_id"]: row["n_links"]
        for row in brute_force_components(rows)
        if row["n_links"]
    }
    poor_init_config = NNDescentConfig(
        first_partitions=2, later_partitions=0, cell_size=8, settled_growth=0.05
    )
    recalls = []
    for config in (replace(poor_init_config, max_iterations=0), poor_init_config):
        results = collect_records(find_similar_vectors(table(spark, rows), config))
        per_vector_recalls = [
            row["n_links"] / true_degrees[row["vec_id"]]
            for row in results
            if row["vec_id"] in true_degrees
        ]
        assert results[0]["audited_recall"] == pytest.approx(
            np.mean(per_vector_recalls)
        )
        recalls.append(np.mean(per_vector_recalls))
    assert recalls[0] < 0.8 and recalls[1] >= 0.99


def test_recall_audit_keeps_sampling_when_edges_are_sparse(spark):
    rng = np.random.default_rng(3)
    base_vectors = list(rng.normal(size=(200, EMBEDDING_DIM)))
    rows = make_vector_rows(
        [
            *base_vectors,
            *(
                make_vector_with_cosine(vector, 0.94, rng)
                for vector in base_vectors[:7]
            ),
        ],
        [1] * 207,
    )
    poor_init_config = NNDescentConfig(
        first_partitions=1, cell_size=4, audit_size=40, max_iterations=0
    )
    results = collect_records(
        find_similar_vectors(table(spark, rows), poor_init_config)
    )
    recall = sum(row["n_links"] for row in results) / 14
    assert 0 < recall < 1
    assert results[0]["audited_recall"] == pytest.approx(recall)


def test_audited_recall_is_null_without_edges(spark):
    result_df = find_similar_vectors(
        table(spark, make_vector_rows(list(np.eye(5)), [1] * 5))
    )
    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert [row["audited_recall"] for row in collect_records(result_df)] == [None] * 5


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert find_similar_vectors(empty_df).isEmpty()
    assert search_top_k(
        quantise_embeddings(empty_df, 64), quantise_embeddings(empty_df, 64), 3
    ).isEmpty()


def test_sample_embeddings_top_k_matches_brute_force(spark, sample_tables):
    rows = [tuple(row.values()) for row in stored(sample_tables, "embeddings")]
    expected = brute_force_top_k(rows, every=20, k=20)
    assert_rows_equal(queries.highest_inner_products(spark, sample_tables), expected)


def test_top_k_breaks_ties_by_smallest_id_in_every_query_block(spark, planted):
    rows = [
        row for row in planted if not row[1] or not 1e20 < abs(row[1][0]) < math.inf
    ]
    vectors_df = quantise_embeddings(table(spark, rows), 64)
    result_df = search_top_k(
        vectors_df.filter("vec_id % 25 = 0"), vectors_df, 5, block_queries=30
    )
    assert_rows_equal(result_df, brute_force_top_k(rows, every=25, k=5))


def test_top_k_handles_overflow_mixed_dimensions_and_fewer_than_k_vectors(spark):
    vectors = [
        [2.0**40, 1.0],
        [2.0**40, -3.0],
        [-(2.0**40)],
        [0.5, 0.25, 8.0],
        [],
        None,
    ]
    rows = [(i - 2, vector, None) for i, vector in enumerate(vectors)]
    vectors_df = quantise_embeddings(table(spark, rows), 64)
    assert_rows_equal(
        search_top_k(vectors_df, vectors_df, 20), brute_force_top_k(rows, every=1, k=20)
    )


def test_single_vector_has_no_matches(spark):
    single_vector_df = quantise_embeddings(table(spark, [(0, [1.0], 1)]), 64)
    assert search_top_k(single_vector_df, single_vector_df, 3).isEmpty()
