"""Test the word cache using a stub tokenizer that returns a word's bytes as its token IDs."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from reviewmill.llm.word_cache import ID_TYPE, WordCache


@pytest.fixture
def asked() -> list[bytes]:
    return []


@pytest.fixture
def cache(asked) -> WordCache:
    def encode_words(words: list[bytes]) -> list[bytes]:
        asked.extend(words)
        return [np.array(list(word), ID_TYPE).tobytes() for word in words]

    return WordCache(encode_words)


def assert_round_trips(cache: WordCache, *texts: str) -> None:
    ids, offsets = cache.encode(pa.array(texts, pa.string()))
    decoded_texts = [
        bytes(ids[start:end].tolist()).decode() for start, end in pairwise(offsets)
    ]
    assert decoded_texts == list(texts)


def test_each_word_is_encoded_once(cache, asked):
    assert_round_trips(cache, " red fox red", "", " fox")
    assert_round_trips(cache, " grün fox")
    assert asked == [b" red", b" fox", " grün".encode()]


def test_empty_texts_skip_tokenizer(cache, asked):
    assert_round_trips(cache, "", "")
    assert asked == []


def test_eviction_retains_reused_words(cache, asked, monkeypatch):
    monkeypatch.setattr("reviewmill.llm.word_cache.CACHE_BYTES", 200)
    for number in [*range(100), 0]:
        assert_round_trips(cache, f" the {number}")
    assert asked.count(b" the") == 1
    assert asked.count(b" 0") == 2
