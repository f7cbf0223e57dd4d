"""Column expressions for tokenizing text and counting words, characters and pattern matches."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    floor,
    greatest,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    trim,
    when,
)

from reviewmill.functions.arrays import let

# The code points with the Unicode property White_Space.
WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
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
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))
WORD_CHARACTER = r"[\p{L}\p{N}_]"
SENTENCE_END = r"[.!?]+"
# Anchored at the first digit and never backtracks, so a long run of digits is scanned only once.
NUMBER = r"(?<!\d)\d++[.,]?\d*+"
# Whether \b recognizes non-ASCII letters depends on the Java version; \w is always ASCII-only.
ASCII_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return text.isNotNull() & (strip(text) != "")


def has_words(text: Column) -> Column:
    """Check whether ``word_count`` finds a word, i.e. any character other than an ASCII space."""
    return text.isNotNull() & (trim(text) != "")


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all regex matches from left to right, or an empty array for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def count_character(text: Column, character: str) -> Column:
    """Count the occurrences of a single ASCII character."""
    return (octet_length(text) - octet_length(replace(text, lit(character)))).cast(
        "long"
    )


def count_in_class(text: Column, char_class: str) -> Column:
    """Count the characters that match a regex character class such as ``A-Z``."""
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def whole_word_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words at ASCII word boundaries."""
    return rf"(?<!\w)(?:{'|'.join(words)}){ASCII_BOUNDARY}"


def word_count(text: Column) -> Column:
    """Count the space-delimited tokens in the trimmed text, including empty ones; null if blank."""
    return when(has_words(text), count_character(trim(text), " ") + 1)


def sentence_count(text: Column) -> Column:
    """Count runs of sentence-ending punctuation, with a minimum of 1."""
    return greatest(count_matches(text, SENTENCE_END), lit(1))


def split_words(text: Column) -> Column:
    """Split the text on whitespace, preserving case."""
    return find_all(text, r"\P{IsWhite_Space}+")


def tokens(text: Column) -> Column:
    """Lowercase the text and split it on whitespace, keeping punctuation."""
    return split_words(lower(text))


def extract_terms(text: Column) -> Column:
    """Extract lowercased runs of two or more Unicode letters, digits or underscores."""
    return find_all(lower(text), WORD_CHARACTER + "{2,}")


def distinct_ascii_words(text: Column) -> Column:
    """Return the distinct terms made only of a-z, excluding e.g. accented words and ``mp3``."""
    term_pattern = f"([a-z]{{2,}}+)(?!{WORD_CHARACTER})|{WORD_CHARACTER}+"
    return array_remove(array_distinct(find_all(lower(text), term_pattern, 1)), "")


def split_in_half(text: Column) -> Column:
    """Split at the middle word into ``struct<first, second>``. A single word goes in ``first``."""

    def split_at_midpoint(words: Column) -> Column:
        midpoint = greatest(floor(size(words) / 2).cast("int"), lit(1))
        return struct(
            array_join(F.slice(words, 1, midpoint), " ").alias("first"),
            array_join(F.slice(words, midpoint + 1, size(words)), " ").alias("second"),
        )

    return let(split_words(text), split_at_midpoint)
