"""Vectorized 64-bit hashing of integers, words and word shingles."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reviewmill.llm.batches import (
    lengths_to_offsets,
    sliding_uint64,
    flatten_texts,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Words longer than this are rare enough to hash individually.
LONG_WORD_BYTES = 32
# Indexed by the number of low-order bytes to keep.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Indexed by byte value: true for ASCII alphanumerics and every byte of a non-ASCII character.
IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def mixed(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Hash integers with the SplitMix64 mixer, which is collision-free for a fixed seed."""
    hashes = (
        values.astype(np.uint64)
        + (np.array(seed, np.uint64, ndmin=1) + 1) * GOLDEN_RATIO_64
    )
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def scale_to_range(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes uniformly onto ``[0, n_buckets)``, preserving their order."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def lookup_indices(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``table``, or -1 if it is missing."""
    return pc.index_in(values, value_set=pa.array(table)).fill_null(-1).to_numpy()


class HashIndex:
    """Hash table that maps distinct hashes to their array positions, for bulk lookups.

    Hashes are uniformly distributed, so their high bits are used directly as slot numbers. The few
    that collide are rehashed into an overflow index. Each entry's lowest bit flags a collision in
    that slot, so lookups of missing hashes rarely need to probe the overflow index.
    """

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes.view(np.uint64)
        bits = (4 * len(hashes)).bit_length()
        self._shift = 64 - bits
        self._table = np.zeros(2**bits, np.int32)
        slots = self._places(self._hashes)
        positions = np.arange(len(hashes), dtype=np.int32)
        self._table[slots] = positions << 1
        overflow = np.flatnonzero(
            self._hashes.take(self._table.take(slots) >> 1) != self._hashes
        )
        self._table[slots.take(overflow)] |= 1
        self._moved = np.append(overflow, -1)
        self._further = (
            HashIndex(mixed(hashes.take(overflow))) if len(overflow) else None
        )

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash, or -1 if it is missing. The index must not be empty."""
        hashes = hashes.view(np.uint64)
        entries = self._table.take(self._places(hashes))
        positions = (entries >> 1).astype(np.int64)
        is_mismatch = (self._hashes.take(positions) != hashes).view(np.int8)
        positions |= -is_mismatch
        if len(
            overflow := np.flatnonzero(
                (entries.astype(np.int8) & is_mismatch).view(bool)
            )
        ):
            positions[overflow] = self._moved.take(
                self._further.positions(mixed(hashes.take(overflow)))
            )
        return positions

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it.

    Words are delimited by ASCII whitespace, and A-Z are lowercased before hashing.
    """
    data, offsets = _lowercase_ascii(texts)
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    starts, lengths = _find_word_spans(in_word, offsets)
    return _hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)


def hash_word_forms(
    texts: pa.Array, stem_bytes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of hashes per run of ``IS_LETTER`` bytes, and each text's row offsets.

    The first column hashes the full word without surrounding punctuation. The remaining columns
    hash its stems (prefixes of up to eight bytes), falling back to the full-word hash when the word
    is shorter than the stem length.
    """
    data, offsets = _lowercase_ascii(texts)
    starts, lengths = _find_word_spans(IS_LETTER[data], offsets)
    word_hashes = _hash_spans(data, starts, lengths)
    prefixes = sliding_uint64(data)[starts]
    stem_hashes = [
        np.where(lengths < size, word_hashes, mixed(prefixes & LOW_BYTE_MASKS[size]))
        for size in stem_bytes
    ]
    return np.column_stack([word_hashes, *stem_hashes]), np.searchsorted(
        starts, offsets
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A text with fewer words yields a single shingle of all its words; one with no words yields none.
    """
    word_hashes, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    starts = concat_ranges(offsets[:-1], n_shingles)
    text_lengths = n_words.repeat(n_shingles)
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(shingle_size):
        shingles = mixed(
            shingles ^ word_hashes.take(starts + i, mode="clip") * (i < text_lengths)
        )
    return [
        distinct(hashes)
        for hashes in np.split(shingles, lengths_to_offsets(n_shingles)[1:])[:-1]
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate the values."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _lowercase_ascii(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_texts(texts)
    return data | (data - ord("A") < 26).view(np.uint8) * np.uint8(32), offsets


def _find_word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each word. Words never cross text boundaries."""
    is_boundary = np.ones(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    return starts, np.flatnonzero(in_word & is_boundary[1:]) + 1 - starts


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    blocks = sliding_uint64(data)
    hashes = mixed(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset)
        block = (
            blocks[starts[remaining] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
        )
        hashes[remaining] = mixed(hashes[remaining] ^ block)
    for i in np.flatnonzero(lengths > LONG_WORD_BYTES).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
