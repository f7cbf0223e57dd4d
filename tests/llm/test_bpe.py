"""Test the BPE transducer against tiktoken, and decoding against Python's UTF-8 codec."""

import hashlib
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.llm import queries, recipes
from reviewmill.llm.bpe import SPLIT_PATTERN, BytePairCodec, parse_ranks
from reviewmill.llm.transducer import StreamDecoder, Transducer
from reviewmill.llm.word_cache import MULTIBYTE_SPACES
from reviewmill.operators.staging import create_small_table
from tests.llm.corpus import make_document, create_documents_df
from tests.support.compare import assert_rows_equal, stored

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x9f\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff"


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return parse_ranks(
        Path(recipes.resolve_tokenizer_path(recipes.MULTILINGUAL_RANKS)).read_bytes()
    )


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return make_tiktoken_encoding(ranks)


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(
        spark, recipes.resolve_tokenizer_path(recipes.MULTILINGUAL_RANKS)
    )


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_tiktoken(encoding: tiktoken.Encoding, rows: list[dict]) -> list[dict]:
    def build_expected_row(doc_id: int, text: str) -> dict:
        ids = encoding.encode_ordinary(text)
        return {
            "doc_id": doc_id,
            "ids": ids,
            "text": text,
            "decoded": text,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }

    return [build_expected_row(row["doc_id"], row["text"] or "") for row in rows]


def encode_piece(transducer: Transducer, piece: str) -> list[int]:
    return memoryview(transducer.encode(piece.encode())).cast("i").tolist()


def test_sample_corpus_token_ids_match_tiktoken(spark, sample_tables, library):
    expected = encode_with_tiktoken(library, stored(sample_tables, "documents"))
    assert_rows_equal(queries.byte_pair_digests(spark, sample_tables), expected)


def test_edge_case_documents_round_trip(awkward, awkward_rows, codec, library):
    expected = encode_with_tiktoken(library, awkward_rows)
    assert_rows_equal(codec.encode(awkward, with_decoded=True), expected)
    assert_rows_equal(codec.decode(codec.encode(awkward)), expected)


def test_unicode_whitespace_and_script_splitting_matches_tiktoken(
    spark, codec, library
):
    characters = [
        *map(chr, range(0x800)),
        *MULTIBYTE_SPACES,
        *"\u180e\u200b\ufeff漢ⅷ𝟘🙂",
    ]
    texts = [
        f"a{char}b {char} {char}{char}  1{char}\n\n{char}'s{char}"
        for char in characters
    ]
    rows = [make_document(*pair) for pair in enumerate(texts)]
    assert_rows_equal(
        codec.encode(create_documents_df(spark, rows)),
        encode_with_tiktoken(library, rows),
    )


def test_null_unknown_and_truncated_ids_decode_to_replacement_characters(
    spark, codec, ranks
):
    id_lists = [
        None,
        [],
        [None],
        [-1, ranks[b"a"], 2**40],
        [ranks[b"\xe6"], ranks[b"\x97"]],
    ]
    ids_df = create_small_table(
        spark, list(enumerate(id_lists)), "doc_id int, ids array<bigint>"
    )
    expected_texts = ["", "", "\ufffd", "\ufffda\ufffd", "\ufffd"]
    assert_rows_equal(
        codec.decode(ids_df),
        [{"doc_id": i, "text": expected_texts[i]} for i in range(5)],
    )


def test_empty_input_returns_no_rows(no_documents, codec):
    assert codec.decode(codec.encode(no_documents)).isEmpty()


def test_lookahead_is_bounded_for_long_inputs(ranks, library):
    transducer = Transducer(ranks)
    for pattern in ("a", "ab", "the", "-", "=", "0", "ha", "語"):
        assert encode_piece(transducer, pattern * 5000) == library.encode_ordinary(
            pattern * 5000
        )
    assert transducer.lookahead() <= 3 * max(map(len, ranks))


def test_state_eviction_does_not_change_token_ids(ranks, library, monkeypatch):
    monkeypatch.setattr("reviewmill.llm.transducer.MAX_TRANSITIONS", 5)
    transducer = Transducer(ranks)
    for word in ("unforgettableness", "Donaudampfschiff", "unforgettableness"):
        assert encode_piece(transducer, word) == library.encode_ordinary(word)


def test_pair_cache_collisions_do_not_change_token_ids(ranks, library, monkeypatch):
    monkeypatch.setattr("reviewmill.llm.transducer.PAIR_SLOTS", 3)
    transducer = Transducer(ranks)
    for word in ("unforgettableness", "Donaudampfschiff", "anticonstitutionnellement"):
        assert encode_piece(transducer, word) == library.encode_ordinary(word)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, piece):
    ranks = SINGLE_BYTES | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    assert encode_piece(Transducer(ranks), piece) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(piece)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="needs all bytes"):
        Transducer({b"a": 0})


@settings(max_examples=500)
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=5)))
def test_stream_decoder_output_is_independent_of_chunking(chunks):
    decoder = StreamDecoder({rank: token for token, rank in SINGLE_BYTES.items()})
    text = "".join(map(decoder.push, chunks)) + decoder.finish()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = StreamDecoder({rank: token for token, rank in SINGLE_BYTES.items()})
    assert [decoder.push([byte]) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]
