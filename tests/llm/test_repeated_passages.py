"""Test repeated passage removal against a reference that indexes every window in a dictionary."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewmill.llm import queries, repeated_passages
from reviewmill.llm.repeated_passages import (
    find_duplicate_windows,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    replace_random_words,
    drop_null_doc_ids,
    generate_text,
)
from tests.support.compare import assert_rows_equal, collect_records, stored


def reference_repeated_passages(rows: list[dict], window: int) -> list[dict]:
    first_seen, results = {}, []
    for row in sorted(drop_null_doc_ids(rows), key=lambda row: row["doc_id"]):
        data, spans = (row["text"] or "").encode(), []
        for start in range(len(data) - window + 1):
            if (
                first_seen.setdefault(data[start : start + window], row["doc_id"])
                < row["doc_id"]
            ):
                if not spans or spans[-1]["end"] < start:
                    spans.append({"start": start})
                spans[-1]["end"] = start + window
        retained_bytes = bytearray(data)
        for span in reversed(spans):
            del retained_bytes[span["start"] : span["end"]]
        results.append(
            {
                "doc_id": row["doc_id"],
                "n_bytes": len(data),
                "kept": bytes(retained_bytes),
                "removed": spans,
                "n_removed": len(data) - len(retained_bytes),
                "n_spans": len(spans),
                "kept_sha256": hashlib.sha256(retained_bytes).hexdigest(),
            }
        )
    return results


def test_sample_corpus_deduplication_matches_reference(spark, sample_tables):
    expected = reference_repeated_passages(stored(sample_tables, "documents"), 50)
    assert sum(row["n_spans"] for row in expected) > 100
    assert_rows_equal(queries.repeated_passage_removal(spark, sample_tables), expected)


@pytest.mark.parametrize("window", [1, 13, 50, 300])
def test_edge_case_deduplication_matches_reference(awkward, awkward_rows, window):
    result_df = remove_repeated_passages(awkward, window, bucket_suffixes=20_000)
    assert_rows_equal(result_df, reference_repeated_passages(awkward_rows, window))


def test_frequent_passage_is_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CENSUS_SHARE", 1.0)
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(seed, 9)} {replace_random_words(passage, seed, seed % 3)} "
        for seed in range(1, 400)
    ]
    texts += ["na " * 400, "na " * 300, "z" * 1000, "z" * 49, "z" * 50]
    rows = [make_document((i * 37) % 409, text) for i, text in enumerate(texts)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), bucket_suffixes=1000
    )
    assert_rows_equal(result_df, reference_repeated_passages(rows, 50))


def test_removes_same_spans_from_texts_with_same_doc_id(spark):
    rows = [
        make_document(1, "x" * 60),
        make_document(2, "x" * 60),
        make_document(2, "short"),
    ]
    results = collect_records(
        remove_repeated_passages(create_documents_df(spark, rows)).filter("doc_id = 2")
    )
    assert [row["kept"] for row in results] == [b"", b""]


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_passages(no_documents).isEmpty()


@given(
    st.lists(st.sampled_from([0, 255]), min_size=30, max_size=200), st.integers(1, 20)
)
def test_radix_sort_duplicate_detection_matches_brute_force(values, window):
    data = np.array(values, np.uint8)
    starts = np.arange(len(values) - window + 1)
    doc_ids = starts * 7 % 5
    windows = [bytes(values[start : start + window]) for start in starts]
    expected = [
        any(
            other_bytes == window_bytes and other_id < doc_id
            for other_bytes, other_id in zip(windows, doc_ids)
        )
        for window_bytes, doc_id in zip(windows, doc_ids)
    ]
    assert find_duplicate_windows(data, starts, doc_ids, window).tolist() == expected
