"""Byte-level BPE encoding and decoding of DataFrames, using a file of token ranks.

No shuffle is required. Each worker builds the transducer once and extends it lazily for new text.
"""

import base64
import sys
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewmill.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    flatten_texts,
    limit_batch_bytes,
    split_by_weight,
    chunk_by_text_bytes,
)
from reviewmill.llm.documents import select_id_and_text
from reviewmill.llm.transducer import REPLACEMENT_CHAR_BYTES, StreamDecoder, Transducer
from reviewmill.llm.word_cache import WordCache
from reviewmill.operators.workers import cache_per_worker

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DECODE_CHUNK_IDS = 2**19
STREAMING_THRESHOLD_BYTES = 2**14


class BytePairCodec:
    """BPE tokenizer loaded from a local file with one base64 token and its rank per line.

    Every method returns one row per input row, including duplicates and rows with a null id. A null
    text or token id list is treated as empty. Texts are never truncated, and there are no special
    tokens.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        limit_batch_bytes(spark)
        self._coder = cache_per_worker(
            spark,
            _WorkerCodec,
            Path(ranks_path).read_bytes(),
            _unsupported_unicode_chars(),
        )

    def encode(self, documents: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Return ``doc_id`` and token ``ids``, and optionally ``decoded`` as a round-trip check."""
        get_codec = self._coder

        def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            codec = get_codec()
            for chunk in chunk_by_text_bytes(batches):
                columns = {
                    "doc_id": chunk["doc_id"],
                    "ids": codec.encode(chunk["text"]),
                }
                if with_decoded:
                    columns["decoded"] = codec.decode(columns["ids"])
                yield pa.record_batch(columns)

        schema = "doc_id bigint, ids array<int>" + (
            ", decoded string" if with_decoded else ""
        )
        return select_id_and_text(documents).mapInArrow(encode_batches, schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``text``. Null or unknown ids and invalid UTF-8 become U+FFFD."""
        get_codec = self._coder

        def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            codec = get_codec()
            for batch in batches:
                for start, end in split_by_weight(
                    _list_lengths(batch["ids"]), DECODE_CHUNK_IDS
                ):
                    doc_ids, ids = batch[start:end].columns
                    yield pa.record_batch(
                        {"doc_id": doc_ids, "text": codec.decode(ids)}
                    )

        ids_df = encoded_df.select(
            col("doc_id").cast("long"), col("ids").cast("array<bigint>")
        )
        return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    entries = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


@cache
def _unsupported_unicode_chars() -> str:
    """Return letters and numbers too new for tiktoken's Unicode tables, which it treats as symbols."""
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    alnum_chars = regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return "".join(
        set(alnum_chars).difference(
            encoding.decode(encoding.encode_ordinary("".join(alnum_chars)))
        )
    )


class _WorkerCodec:
    """Per-worker codec. The encoding and decoding tables are each built lazily on first use."""

    def __init__(self, ranks_content: bytes, unsupported_chars: str):
        self._symbols = frozenset(unsupported_chars)
        self._find_pieces = regex.compile(SPLIT_PATTERN).findall
        self._ranks = parse_ranks(ranks_content)
        self._tokens = {rank: token for token, rank in self._ranks.items()}

    def encode(self, texts: pa.Array) -> pa.Array:
        return to_list_array(*self._words.encode(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, token_offsets = flatten_texts(self._spellings.take(lookup_ids))
        decoder, texts = StreamDecoder(self._tokens), []
        for start, end in pairwise(
            token_offsets[lengths_to_offsets(_list_lengths(id_lists))].tolist()
        ):
            chunks = pairwise([*range(start, end, STREAMING_THRESHOLD_BYTES), end])
            parts = [decoder.push_bytes(data[lo:hi].tobytes()) for lo, hi in chunks]
            texts.append("".join(parts) + decoder.finish())
        return pa.array(texts, pa.string())

    def _split(self, word: str) -> list[str]:
        if self._symbols.isdisjoint(word):
            return self._find_pieces(word)
        masked = "".join(
            "?" if character in self._symbols else character for character in word
        )
        offsets = accumulate(map(len, self._find_pieces(masked)), initial=0)
        return [word[start:end] for start, end in pairwise(offsets)]

    @cached_property
    def _words(self) -> WordCache:
        encode = Transducer(self._ranks).encode

        def encode_words(words: list[bytes]) -> list[bytes]:
            pieces_per_word = map(self._split, map(bytes.decode, words))
            return [
                b"".join(map(encode, map(str.encode, pieces)))
                for pieces in pieces_per_word
            ]

        return WordCache(encode_words)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, with a final U+FFFD entry for unknown ids."""
        ids = range(max(self._tokens) + 2)
        return pa.array(
            [self._tokens.get(token_id, REPLACEMENT_CHAR_BYTES) for token_id in ids],
            pa.large_binary(),
        )


def _list_lengths(id_lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(id_lists).fill_null(0).to_numpy()
