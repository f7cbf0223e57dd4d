"""A per-word encoding cache for tokenizers that pre-tokenize text before merging bytes.

Their pre-tokenizer never lets a token cross from non-whitespace to whitespace, or from a letter to
a non-letter. A text can therefore be split at those boundaries, and its token ids are the
concatenated ids of the resulting words.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmill.llm.batches import to_binary_array, flatten_texts

ID_TYPE = np.dtype("<i4")
# Non-ASCII characters with the Unicode White_Space property.
MULTIBYTE_SPACES = [
    chr(code)
    for code in (
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
]
MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in MULTIBYTE_SPACES
]
CACHE_BYTES = 12 * 2**20


class WordCache:
    """Encodes texts by caching ``encode_words``, which returns ``ID_TYPE`` bytes for each word.

    Words and ids are stored in two Arrow arrays, which use a fifth of the memory of Python objects.
    When the cache is full, words with no hits since the previous eviction are evicted.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], Sequence[bytes]]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.binary())
        self._came_again = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = flatten_texts(texts)
        split_offsets = find_safe_split_offsets(data, text_offsets)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        self._make_room()
        cache_indices = self._entries_of(words.dictionary)
        encoded = self._ids.take(cache_indices).cast(pa.large_binary())
        ids, word_offsets = flatten_texts(encoded.take(words.indices))
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(split_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _make_room(self) -> None:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words = self._words.filter(self._came_again)
            self._ids = self._ids.filter(self._came_again)
            self._came_again = np.zeros(len(self._words), bool)

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any misses."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        (hits,) = np.nonzero(word_indices >= 0)
        self._came_again[hits] = True
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        if len(new_words := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            new_ids = pa.array(
                self._encode_words(new_words.to_numpy(False).tolist()), pa.binary()
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
            self._came_again = np.pad(self._came_again, (0, len(new_words)))
        return cache_indices


def find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of word boundaries detectable from ASCII."""
    is_letter = (data | 32) - ord("a") < 26
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    is_boundary[multibyte_ends[np.isin(suffixes, MULTIBYTE_SPACE_SUFFIXES)] + 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
