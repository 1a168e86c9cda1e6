"""Anchor selection, which limits the suffixes that must be sorted to find all long repeats.

A window is any `length`-byte substring of a text. Its anchor is the leftmost minimum-hash substring
of a quarter of that length (winnowing; Schleimer et al., 2003). Equal windows have the same anchor
at the same offset. Consecutive windows that share an anchor form a context.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from perkmill.llm.arrays import unpack_strings
from perkmill.llm.suffix_sort import PrefixHashes, Suffixes

_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class AnchorContexts(NamedTuple):
    """Anchor hashes, text indices and byte offsets into the concatenated texts, per context."""

    keys: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray


def find_contexts(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> Iterator[AnchorContexts]:
    """Assign each window to one context and yield the contexts in order, in bounded chunks."""
    anchor_length = max(length // 4, 1)
    text_edges = np.union1d(bounds, bounds - length + 1)
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        chunk = data[base : base + _WINDOWS_PER_CHUNK + length - 1]
        hashes = PrefixHashes(chunk).of_all(anchor_length)
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(sort_keys, length - anchor_length + 1)
        is_edge = np.concatenate(([True], min_keys[1:] != min_keys[:-1], [True]))
        in_chunk = slice(*np.searchsorted(text_edges, [base, base + len(min_keys)]))
        is_edge[text_edges[in_chunk] - base] = True
        edges = np.flatnonzero(is_edge)
        starts = base + edges[:-1]
        ends = base + edges[1:] + length - 1
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        anchors = (min_keys[edges[:-1]] & _POSITION_MASK).view(np.int64)
        fields = hashes[anchors].view(np.int64), text_idx, starts, base + anchors, ends
        in_one_text = ends <= bounds[text_idx + 1]
        yield AnchorContexts(*(field[in_one_text] for field in fields))


def find_repeated_spans(
    contexts: pa.Array, anchor_offsets: np.ndarray, groups: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each context's windows that repeat within its group, or zeros.

    `anchor_offsets` gives each anchor's byte offset within its context. One suffix array sorts the
    bytes from each anchor onwards, and another sorts the preceding bytes in reverse. Two windows
    that start `offset` bytes before their anchors are equal when they fall in the same interval of
    both arrays. All windows of a context overlap, so the repeated ones form one contiguous span.
    """
    data, bounds = unpack_strings(contexts)
    anchors = bounds[:-1] + anchor_offsets
    after = Suffixes(data, anchors, bounds[1:]).sort(groups)
    before = Suffixes(data[::-1], len(data) - anchors, len(data) - bounds[:-1]).sort(
        groups
    )
    min_offsets = length - (bounds[1:] - anchors)
    starts, ends = np.zeros((2, len(anchor_offsets)), np.int32)
    for offset in range(min_offsets.min(), anchor_offsets.max() + 1):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= anchor_offsets))
        window_keys = (
            before.classes(offset)[rows] << 32 | after.classes(length - offset)[rows]
        )
        rows = rows[pd.Index(window_keys).duplicated(keep=False)]
        starts[rows] = anchor_offsets[rows] - offset
        ends[rows] = np.maximum(ends[rows], starts[rows] + length)
    return starts, ends


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered += shift
    return values
