"""Test token store shards and their index against whole-text encoding with ``tokenizers``."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewmill.errors import MissingInputError
from reviewmill.llm import queries, recipes
from reviewmill.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from reviewmill.llm.token_store import TokenStore
from reviewmill.operators.staging import create_small_table
from tests.llm.corpus import drop_null_doc_ids
from tests.support.compare import assert_rows_equal, collect_records, stored


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return recipes.resolve_tokenizer_path(recipes.STORE_TOKENIZER)


def reference_tokenize(rows: list[dict], path: str, end_id: int) -> list[dict]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    results, start_offsets, total_tokens = [], {}, 0
    for row in sorted(drop_null_doc_ids(rows), key=lambda row: row["doc_id"]):
        ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            end_id,
        ]
        payload = np.array(ids, "<u4").tobytes()
        results.append(
            {
                "doc_id": row["doc_id"],
                "start": start_offsets.setdefault(row["doc_id"], total_tokens),
                "n_tokens": len(ids),
                "ids": payload,
                "ids_crc32": zlib.crc32(payload),
            }
        )
        total_tokens += len(ids)
    return results


def test_sample_corpus_round_trips_through_store(spark, sample_tables, tokenizer_path):
    expected = reference_tokenize(stored(sample_tables, "documents"), tokenizer_path, 2)
    assert_rows_equal(queries.token_store_checksums(spark, sample_tables), expected)


@pytest.mark.parametrize(
    ("name", "end_id", "id_type"),
    [(recipes.STORE_TOKENIZER, 2, "<u2"), ("word_bpe_49k.json", 70_000, "<u4")],
)
def test_edge_case_documents_are_stored_in_order_and_fetched_by_key(
    spark, awkward, awkward_rows, tmp_path, name, end_id, id_type
):
    path = recipes.resolve_tokenizer_path(name)
    store_dir = tmp_path / "token store"
    expected = reference_tokenize(awkward_rows, path, end_id)
    TokenStore.write(awkward, str(store_dir), path, end_id)
    # Simulate an orphaned shard file left by a failed task.
    (store_dir / "ids" / "000000-abandoned.bin").write_bytes(b"\xff" * 10)

    store = TokenStore(spark, str(store_dir))
    assert_rows_equal(store.fetch(awkward), expected)
    shard_files = [
        store_dir / shard["file"]
        for shard in collect_records(store.shards().orderBy("start"))
    ]
    token_ids = np.concatenate([np.fromfile(file, id_type) for file in shard_files])
    assert token_ids.astype("<u4").tobytes() == b"".join(row["ids"] for row in expected)

    keys_df = create_small_table(
        spark, [(None,), *[(key,) for key in range(-300, 300)]], "doc_id int"
    )
    assert_rows_equal(
        store.fetch(keys_df), [row for row in expected if abs(row["doc_id"]) < 300]
    )


def test_fetch_from_empty_store_returns_no_rows(
    no_documents, awkward, tmp_path, tokenizer_path
):
    store = TokenStore.write(no_documents, str(tmp_path / "store"), tokenizer_path, 2)
    assert store.fetch(awkward).isEmpty()


def test_rejects_overwriting_directory_and_reading_incomplete_store(
    spark, awkward, tmp_path: Path, tokenizer_path
):
    with pytest.raises(FileExistsError):
        TokenStore.write(awkward, str(tmp_path), tokenizer_path, 2)
    with pytest.raises(MissingInputError):
        TokenStore(spark, str(tmp_path))


def assert_minimal_perfect_hash(keys: np.ndarray) -> None:
    pilots = find_pilots(keys)[compute_buckets(keys, len(keys))]
    assert np.array_equal(
        np.sort(compute_slots(keys, pilots, len(keys))), np.arange(len(keys))
    )


@settings(deadline=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_hash_is_minimal_and_perfect_for_arbitrary_keys(keys):
    assert_minimal_perfect_hash(np.array(list(keys), np.int64))


def test_hash_is_minimal_and_perfect_for_full_partition():
    assert_minimal_perfect_hash(np.arange(2**20))
