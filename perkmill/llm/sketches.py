"""Similarity sketches of shingle sets, and pairwise comparison within small groups of texts."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from perkmill.llm.arrays import (
    to_list_array,
    owners,
    pack_strings,
    to_struct_array,
    segment_value_counts,
    unpack_strings,
)
from perkmill.llm.words import mix64, shingle_hashes, shingle_set, split_words

SKETCH_SCHEMA = "n_shingles bigint, buckets array<bigint>, parity binary"
PARITY_BITS = 2_048

_EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection with locality-sensitive hashing (LSH).

    Texts match when the Jaccard similarity of their shingle sets is at least `percent`. A pair is
    compared if its sketches agree on any of `bands` bands of `band_size` coordinates. The defaults
    miss about three in a million pairs at exactly 80%, and one in 10**14 at 90%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"Sizes must be positive and percent within 1 to 100: {self}"
            )


def fast_similarity_sketches(
    hashes: np.ndarray, bounds: np.ndarray, sketch_size: int
) -> np.ndarray:
    """Compute a row of `sketch_size` coordinates per set (Dahlgaard, Knudsen and Thorup, 2017).

    Each of the first `sketch_size` rounds hashes every element to a random bin. The next
    `sketch_size` rounds assign all elements to each bin in turn, so a non-empty set fills every
    bin. A bin keeps its minimum (round, hash). Two sets agree on a coordinate with probability
    equal to their Jaccard similarity, and the fraction of matching coordinates obeys Chernoff
    bounds. A set is skipped once its bins are full, since later rounds cannot change them.
    """
    sketches = np.full((len(bounds) - 1, sketch_size), _EMPTY_BIN)
    set_idx, next_round = owners(bounds), 0
    while len(hashes):
        rounds = np.arange(
            next_round, min(next_round + next_round // 2 + 1, 2 * sketch_size)
        )[:, None]
        round_hashes = mix64(hashes ^ mix64(rounds))
        random_bins = ((round_hashes & 0xFFFFFFFF) * sketch_size >> 32).view(np.int64)
        bins = set_idx * sketch_size + np.where(
            rounds < sketch_size, random_bins, rounds - sketch_size
        )
        values = rounds.astype(np.uint64) << 48 | round_hashes >> 16
        np.minimum.at(sketches.ravel(), bins.ravel(), values.ravel())
        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[set_idx]
        hashes = hashes[has_empty_bins]
        set_idx = set_idx[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches


def sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return a `SKETCH_SCHEMA` struct per text: shingle count, bucket per band and parity bitmap."""
    hashes, _, bounds = segment_value_counts(
        *shingle_hashes(split_words(texts), similarity.shingle_words)
    )
    sketch_size = similarity.bands * similarity.band_size
    row_offsets = np.arange(len(bounds))
    coordinates = mix64(
        fast_similarity_sketches(hashes, bounds, sketch_size)
        ^ mix64(np.arange(sketch_size))
    )
    buckets = coordinates.reshape(-1, similarity.band_size).sum(axis=1).view(np.int64)
    bit_idx = owners(bounds) * PARITY_BITS + (hashes % PARITY_BITS).view(np.int64)
    bit_counts = np.zeros(len(texts) * PARITY_BITS, np.uint8)
    np.add.at(bit_counts, bit_idx, np.uint8(1))
    return to_struct_array(
        n_shingles=np.diff(bounds),
        buckets=to_list_array(buckets, row_offsets * similarity.bands),
        parity=pack_strings(
            np.packbits(bit_counts & 1), row_offsets * (PARITY_BITS // 8)
        ),
    )


class ComparisonGroup:
    """Texts compared within one task, each with its `component`, `n_shingles` and `parity`."""

    def __init__(self, rows: pa.RecordBatch, similarity: SimilarityConfig) -> None:
        self._rows, self._similarity = rows, similarity
        self._components = rows["component"].to_numpy().copy()
        self._sizes = rows["n_shingles"].to_numpy()
        self._parity = (
            unpack_strings(rows["parity"])[0].view(np.uint64).reshape(len(rows), -1)
        )

    def could_link(self) -> np.ndarray:
        """Return a mask of the texts that have at least one candidate match."""
        has_candidate = np.zeros(len(self._rows), bool)
        for i in range(len(self._rows) - 1):
            if len(candidates := self._possible_partners(i)):
                has_candidate[i] = has_candidate[candidates] = True
        return has_candidate

    def merged_components(self) -> np.ndarray:
        """Merge components by exact Jaccard similarity and return each text's lowest component id.

        Already connected texts are skipped, so n near-duplicates take n comparisons.
        """
        shingle_words = self._similarity.shingle_words
        percent = self._similarity.percent
        get_shingles = cache(
            lambda row_idx: shingle_set(
                self._rows["text"][row_idx].as_py(), shingle_words
            )
        )
        components = self._components
        for i in range(len(components) - 1):
            for j in self._possible_partners(i).tolist():
                if components[i] == components[j]:
                    continue
                overlap = len(get_shingles(i) & get_shingles(j))
                if 100 * overlap >= percent * (
                    len(get_shingles(i)) + len(get_shingles(j)) - overlap
                ):
                    low, high = sorted((components[i], components[j]))
                    components[components == high] = low
        return components

    def _possible_partners(self, row_idx: int) -> np.ndarray:
        """Return later rows in other components that pass the bitmap filter (Sandes et al., 2020).

        The Hamming distance between two bitmaps and the difference in set sizes are both lower
        bounds on the size of the sets' symmetric difference.
        """
        candidates = row_idx + np.flatnonzero(
            self._components[row_idx:] != self._components[row_idx]
        )
        size = self._sizes[row_idx]
        candidate_sizes = self._sizes[candidates]
        percent = self._similarity.percent
        hamming_distance = np.bitwise_count(
            self._parity[candidates] ^ self._parity[row_idx]
        ).sum(1, dtype=np.int64)
        min_difference = np.maximum(hamming_distance, np.abs(candidate_sizes - size))
        return candidates[
            (100 + percent) * min_difference
            <= (100 - percent) * (candidate_sizes + size)
        ]
