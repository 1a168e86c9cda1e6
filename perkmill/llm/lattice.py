"""A unigram subword model that marginalises over all segmentations of a word (Kudo, 2018)."""

from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from perkmill.llm.arrays import owners, run_bounds, slice_by_bytes, unpack_strings

# End-of-text token. It is whitespace, so it cannot collide with a word.
END_TOKEN = b"\n"

_SLICE_BYTES = 1 << 16
# Edges are built for this many start positions at a time, to bound memory even for very long words.
_MAX_SEGMENT_BYTES = 2 * _SLICE_BYTES


class PieceModel:
    """Subword pieces as byte strings, with their natural log probabilities in `weights`.

    Each word is prefixed with a space, and no piece crosses a word boundary. A text's lattice thus
    has a single node between words, and its probability is the product of the word probabilities.
    """

    def __init__(self, scores: dict[bytes, float]) -> None:
        """Normalise log scores, adding any missing single-byte pieces at the minimum score."""
        min_score = min(scores.values(), default=0.0)
        scores = (
            {bytes([byte]): min_score for byte in range(256)}
            | {b" " + END_TOKEN: min_score}
            | scores
        )
        self.spellings = list(scores)
        self.weights = np.array(list(scores.values()))
        self.weights -= np.logaddexp.reduce(self.weights)
        prefixes = sorted(
            {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        )
        state_ids = {prefix: index for index, prefix in enumerate(prefixes)}
        self._moves = pd.Index(
            [state_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[state_ids[piece] for piece in scores]] = np.arange(len(scores))

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalised over its segmentations."""
        chunks = slice_by_bytes(words, _SLICE_BYTES)
        return np.concatenate([_Lattice(self, words[chunk]).totals for chunk in chunks])

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by `counts`."""
        chunks = slice_by_bytes(words, _SLICE_BYTES)
        return sum(
            _Lattice(self, words[chunk]).expected_uses(counts[chunk])
            for chunk in chunks
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (indices into `starts`, lengths, piece ids) for the matches within `max_lengths`.

        The piece trie is traversed from all start positions at once, one byte per iteration.
        """
        active = np.arange(len(starts))
        state = np.zeros(len(starts), np.int64)
        for length in count(1):
            state = (
                self._moves.get_indexer(state << 8 | data[starts[active] + length - 1])
                + 1
            )
            matched = np.flatnonzero(self._piece_at[state] >= 0)
            yield active[matched], np.full(len(matched), length), self._piece_at[
                state[matched]
            ]
            extendable = np.flatnonzero((state > 0) & (max_lengths[active] > length))
            if not len(extendable):
                return
            active = active[extendable]
            state = state[extendable]


class _Edges(NamedTuple):
    """Lattice edges, one per piece match; `steps` groups them by start offset within the word."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    steps: np.ndarray


class _Lattice:
    """A segmentation lattice with a node per byte boundary; a forward pass computes `totals`."""

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        data, bounds = unpack_strings(words)
        self._model = model
        self._data = np.insert(data, bounds[:-1], ord(" "))
        self._bounds = bounds + np.arange(len(bounds))
        self._origins = range(0, len(self._data), _MAX_SEGMENT_BYTES)
        self._at_hand = {}
        node_bounds = self._bounds + np.arange(len(bounds))
        self._last_nodes = node_bounds[1:] - 1
        self._forward = forward = np.full(node_bounds[-1], -np.inf)
        forward[node_bounds[:-1]] = 0.0
        for sources, targets, pieces, steps in map(self._edges, self._origins):
            weights = model.weights[pieces]
            for lo, hi in pairwise(steps):
                np.logaddexp.at(
                    forward, targets[lo:hi], forward[sources[lo:hi]] + weights[lo:hi]
                )
        self.totals = forward[self._last_nodes]

    def expected_uses(self, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with a backward pass, weighting the words by `counts`."""
        backward = np.full(len(self._forward), -np.inf)
        expected_counts = np.zeros(len(self._model.weights))
        backward[self._last_nodes] = np.log(counts) - self.totals
        for sources, targets, pieces, steps in map(
            self._edges, reversed(self._origins)
        ):
            weights = self._model.weights[pieces]
            for hi, lo in pairwise(steps[::-1]):
                np.logaddexp.at(
                    backward, sources[lo:hi], backward[targets[lo:hi]] + weights[lo:hi]
                )
            edge_log_counts = self._forward[sources] + weights + backward[targets]
            expected_counts += np.bincount(
                pieces, np.exp(edge_log_counts), len(expected_counts)
            )
        return expected_counts

    def _edges(self, segment_start: int) -> _Edges:
        """Return the edges that start in a segment, caching only the most recent segment."""
        if segment_start not in self._at_hand:
            word_indices = owners(
                np.clip(self._bounds - segment_start, 0, _MAX_SEGMENT_BYTES)
            )
            starts = segment_start + np.arange(len(word_indices))
            matches = self._model.matches(
                self._data, starts, self._bounds[word_indices + 1] - starts
            )
            start_indices, lengths, pieces = map(np.concatenate, zip(*matches))
            offsets = (starts - self._bounds[word_indices])[start_indices]
            order = np.argsort(
                offsets.astype(np.min_scalar_type(offsets.max())), kind="stable"
            )
            sources = (starts + word_indices)[start_indices[order]]
            steps = run_bounds(offsets[order])
            edges = _Edges(sources, sources + lengths[order], pieces[order], steps)
            self._at_hand = {segment_start: edges}
        return self._at_hand[segment_start]
