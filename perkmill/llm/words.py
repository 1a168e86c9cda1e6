"""Word tokenization and shingling for batches of texts."""

from string import ascii_lowercase, ascii_uppercase, punctuation, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from perkmill.llm.arrays import (
    bounds_from_sizes,
    pack_strings,
    segment_positions,
    concat_ranges,
    segment_sums,
    unpack_strings,
)


def _build_translation_table(separators: str) -> bytes:
    from_chars = ascii_uppercase + separators
    to_chars = ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


# Byte translation tables that lowercase A-Z and replace every separator with a space.
WHITESPACE_TRANSLATION = _build_translation_table(whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(whitespace + punctuation)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded texts: `codes` index `vocabulary`, so each word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, folding: bytes = WHITESPACE_TRANSLATION) -> Words:
    """Tokenize each text into words, lowercasing A-Z."""
    data, bounds = unpack_strings(texts)
    data = np.frombuffer(data.tobytes().translate(folding), np.uint8)
    is_word_byte = data != ord(" ")
    after_boundary = np.concatenate(([True], ~is_word_byte))
    after_boundary[bounds] = True
    starts = np.flatnonzero(is_word_byte & after_boundary[:-1])
    before_boundary = np.concatenate((~is_word_byte, [True]))
    before_boundary[bounds] = True
    ends = np.flatnonzero(is_word_byte & before_boundary[1:]) + 1
    words = pack_strings(
        data[is_word_byte], bounds_from_sizes(ends - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, bounds)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, bounds = unpack_strings(strings)
    return mix64(segment_sums(mix64(segment_positions(bounds) << 8 | data), bounds))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, including duplicates, and each text's bounds within them.

    A shingle is `width` consecutive words. A shorter text yields one shingle, or none if it has
    no words.
    """
    word_counts = np.diff(words.bounds)
    padding = width - 1
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - padding, 1))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], padding), 0)
    rolling_hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
    for shift in range(width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    starts = concat_ranges(
        words.bounds[:-1] + padding * np.arange(len(word_counts)), shingle_counts
    )
    return mix64(rolling_hashes[starts]), bounds_from_sizes(shingle_counts)


def shingle_set(
    text: bytes, width: int, folding: bytes = WHITESPACE_TRANSLATION
) -> set[tuple[bytes, ...]]:
    """Return a text's distinct shingles, for exact comparisons that cannot rely on hashes."""
    words = text.translate(folding).split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))
