"""Merge sort of suffixes using polynomial hashes for comparison (Karp and Rabin, 1987).

Prefix hashes give the hash of any substring in constant time. A binary search over them finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from perkmill.llm.arrays import segment_positions

HASH_BASE = 0xD6E8FEB86659FD93

Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Polynomial substring hashes of a byte array, modulo 2**64. The base must be odd."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE) -> None:
        powers = np.full(len(data), base, np.uint64).cumprod()
        self._prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers * data, out=self._prefix[1:])
        self._unshift = np.full(
            len(data) + 1, pow(base, -1, 1 << 64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the hashes of the substrings with the given start offsets and lengths."""
        return (self._prefix[starts + lengths] - self._prefix[starts]) * self._unshift[
            starts
        ]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hashes of all substrings of a positive `length`, indexed by start offset."""
        return (self._prefix[length:] - self._prefix[:-length]) * self._unshift[
            :-length
        ]


class SuffixArray(NamedTuple):
    """Suffix ranks and the LCP array (`shared`, indexed by rank), where -1 marks a group start."""

    ranks: np.ndarray
    shared: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return each suffix's equivalence class id, based on its group and first `length` bytes."""
        return np.cumsum(self.shared < length)[self.ranks]


class Suffixes:
    """A collection of suffixes `data[start:end]`, identified by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        base: int = HASH_BASE,
    ) -> None:
        self._starts = starts
        self._lengths = ends - starts
        self._longest = int(self._lengths.max(initial=0))
        self._data = np.pad(data, (0, self._longest + 1))
        self._hashes = PrefixHashes(data, base)

    def sort(self, group_bounds: np.ndarray) -> SuffixArray:
        """Sort the suffixes within each group. Groups must be non-empty.

        Adjacent suffixes in the result are compared byte by byte to verify both the order and the
        LCP lengths. If a hash collision caused the merge to misplace or drop a suffix, the sort is
        retried without hashes.
        """
        for lcp_func in (self._hashed_extension, self._bytewise_extension):
            order = self._mergesort(group_bounds, lcp_func)
            previous = np.roll(order, 1)
            lcp = self._bytewise_extension(previous, order)
            out_of_order = self._difference(previous, order, lcp) > 0
            lcp[group_bounds[:-1]], out_of_order[group_bounds[:-1]] = -1, False
            if (
                not out_of_order.any()
                and np.bincount(order, minlength=len(order)).all()
            ):
                break
        return SuffixArray(np.argsort(order), lcp)

    def _mergesort(self, group_bounds: np.ndarray, lcp_func: Extension) -> np.ndarray:
        """Run a bottom-up merge sort, placing each suffix by binary search in the other run."""
        order = np.arange(group_bounds[-1])
        positions = segment_positions(group_bounds)
        sizes = np.diff(group_bounds)
        group_start = order - positions
        group_size = np.repeat(sizes, sizes)
        for level in range(int(sizes.max(initial=1) - 1).bit_length()):
            width = 1 << level
            run_starts = positions >> level << level
            active = np.flatnonzero(run_starts ^ width < group_size)
            own_start = run_starts[active]
            other_start = run_starts[active] ^ width
            low = other_start.copy()
            high = np.minimum(other_start + width, group_size[active])
            while len(pending := np.flatnonzero(low < high)):
                middle = (low[pending] + high[pending]) // 2
                pair = (
                    order[group_start[active[pending]] + middle],
                    order[active[pending]],
                )
                difference = self._difference(*pair, lcp_func(*pair))
                precedes = (difference < 0) | (difference == 0) & (
                    other_start < own_start
                )[pending]
                low[pending[precedes]] = middle[precedes] + 1
                high[pending[~precedes]] = middle[~precedes]
            order[active + low - np.maximum(own_start, other_start)] = order[active]
        return order

    def _hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(self._longest.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_lcp)
            is_match = self._hashes.of(left_starts, candidate_lcp) == self._hashes.of(
                right_starts, candidate_lcp
            )
            lcp = np.where(is_match, candidate_lcp, lcp)
        return lcp

    def _bytewise_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self._data, self._longest + 1)
        mismatches = windows[self._starts[left]] != windows[self._starts[right]]
        mismatches[:, -1] = True
        return np.minimum.reduce(
            [mismatches.argmax(axis=1), self._lengths[left], self._lengths[right]]
        )

    def _difference(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare the first bytes after the common prefix; negative means `left` sorts first."""

        def get_next_byte(suffix: np.ndarray) -> np.ndarray:
            byte = self._data[self._starts[suffix] + lcp].astype(np.int16)
            return np.where(lcp < self._lengths[suffix], byte, -1)

        return get_next_byte(left) - get_next_byte(right)
