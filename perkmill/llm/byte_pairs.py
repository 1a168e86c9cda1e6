"""Batched byte-level byte-pair encoding (BPE), with exact concatenation of encoded parts.

A marked text is UTF-8 with a `BOUNDARY_MARKER` byte wherever the pre-tokenizer or a special token
prevents a merge. Encoding it only requires applying merges, so it can be split at any position.
A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair
of tokens (Berglund and van der Merwe, 2023), which guarantees that concatenation is correct.
"""

import json
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, pre_tokenizers

from perkmill.llm.arrays import (
    bounds_from_sizes,
    to_list_array,
    owners,
    pack_strings,
    run_bounds,
    slice_by_bytes,
    unpack_strings,
)

# The pre-tokenization pattern implicit in all byte-level tokenizer files.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BOUNDARY_MARKER = b"\xff"

# Bytes 0xF5-0xFF never occur in UTF-8. All but 0xFF start two-byte placeholders for special tokens.
_FIRST_PRIVATE_BYTE = 0xF5
_MAX_SPECIAL_TOKENS = (BOUNDARY_MARKER[0] - _FIRST_PRIVATE_BYTE) * 128
# Merging takes one pass per distinct merge, so longer segments are recursively halved first.
_MAX_SEGMENT_BYTES = 256
_MERGE_BATCH_SIZE = 1 << 17


def split_recursively(marked: bytes, max_bytes: int) -> list[bytes]:
    """Recursively split marked text in half until no part exceeds `max_bytes`."""
    if len(marked) <= max_bytes:
        return [marked]
    middle = len(marked) // 2
    return split_recursively(marked[:middle], max_bytes) + split_recursively(
        marked[middle:], max_bytes
    )


class BytePairCodec:
    """Byte-level BPE encoder and decoder loaded from a file in the `tokenizer.json` format."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config, path)
        vocab = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._size = max([*vocab.values(), *special.values()]) + 1
        self._stand_ins = {
            content: bytes([_FIRST_PRIVATE_BYTE + i // 128, i % 128])
            for i, content in enumerate(special)
        }
        self._special = (
            regex.compile(r"(\L<tokens>)", tokens=list(special)) if special else None
        )
        regular = {
            vocab[token]: token.translate(alphabet).encode("latin-1") for token in vocab
        }
        decoded = regular | {idx: content.encode() for content, idx in special.items()}
        marked = regular | {
            idx: self._stand_ins[content] for content, idx in special.items()
        }
        marked |= {
            self._size + 255 - b: bytes([b]) for b in range(_FIRST_PRIVATE_BYTE, 256)
        }
        self._decoded = pa.array(
            [decoded.get(idx, b"") for idx in range(self._size + 1)]
        )
        self._marked = pa.array(
            [marked.get(idx, b"") for idx in range(max(marked) + 1)]
        )
        byte_to_id = {token[0]: idx for idx, token in marked.items() if len(token) == 1}
        self._symbols = np.array([byte_to_id[byte] for byte in range(256)])
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = {
            vocab[left] << 32 | vocab[right]: vocab[left + right]
            for left, right in pairs
        }
        for content, (first, second) in self._stand_ins.items():
            merges[byte_to_id[first] << 32 | byte_to_id[second]] = special[content]
        self._pairs = pd.Index(list(merges))
        self._merged = np.array(list(merges.values()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, recognizing special tokens. Invalid UTF-8 becomes U+FFFD."""

        def encode_words(words: pa.Array) -> pa.ListArray:
            mask = pc.invert(pc.match_substring_regex(words, r"\A ?[A-Za-z]*\z"))
            marked = pa.array(
                map(self.mark, words.filter(mask).to_pylist()), pa.binary()
            )
            return self.unmark(
                self._encode_stretches(pc.replace_with_mask(words, mask, marked))
            )

        # The pre-tokenizer always splits before a space adjacent to a visible ASCII character.
        data, bounds = unpack_strings(texts)
        is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
        is_word_start = (data == 0x20) & (is_visible[:-2] | is_visible[2:])
        return _encode_distinct_parts(data, bounds, is_word_start, encode_words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of ids, skipping unknown and null ids. A null list gives an empty string."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._size), flat_ids, self._size
        )
        data, token_bounds = unpack_strings(self._decoded.take(lookup_ids))
        texts = pack_strings(
            data,
            token_bounds[
                bounds_from_sizes(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def mark(self, text: bytes) -> bytes:
        """Insert boundary markers and replace special tokens with their placeholders."""
        decoded = text.decode(errors="replace")
        segments = []
        for part in self._special.split(decoded) if self._special else [decoded]:
            placeholder = self._stand_ins.get(part)
            segments += (
                [placeholder] if placeholder else map(str.encode, _pretokenize(part))
            )
        return BOUNDARY_MARKER.join(segments)

    def encode_marked(self, parts: pa.Array) -> pa.ListArray:
        """Encode arbitrary parts of marked texts, emitting a token for each boundary marker."""
        data, bounds = unpack_strings(parts)
        return _encode_distinct_parts(
            data, bounds, data == BOUNDARY_MARKER[0], self._encode_stretches
        )

    def unmark(self, tokens: pa.ListArray) -> pa.ListArray:
        """Remove boundary marker tokens from the encodings of complete marked texts."""
        flat_ids = tokens.flatten().to_numpy()
        non_marker_idx = np.flatnonzero(flat_ids < self._size)
        bounds = bounds_from_sizes(tokens.value_lengths().to_numpy())
        return to_list_array(
            flat_ids[non_marker_idx], np.searchsorted(non_marker_idx, bounds)
        )

    def concatenate(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """Combine the encoded parts of a marked text into its full encoding by tree reduction."""
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self._join(
            self.concatenate(parts[:middle]), self.concatenate(parts[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Re-encode a window around the split, doubling it until its outer tokens are unchanged."""
        radius = 4
        while True:
            old = np.concatenate((left[-radius:], right[:radius]))
            data, _ = unpack_strings(self._marked.take(old))
            new = self._merge(
                pack_strings(data, np.array([0, len(data)]))
            ).values.to_numpy()
            left_stable = radius >= len(left) or new[0] == old[0]
            right_stable = radius >= len(right) or new[-1] == old[-1]
            if left_stable and right_stable:
                return np.concatenate((left[:-radius], new, right[radius:]))
            radius *= 2

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(segments).to_numpy() > _MAX_SEGMENT_BYTES
        short = segments.filter(~is_long)
        encoded = [
            self._merge(short[part])
            for part in slice_by_bytes(short, _MERGE_BATCH_SIZE)
        ]
        for segment in segments.filter(is_long).to_pylist():
            parts = self._encode_stretches(
                pa.array(split_recursively(segment, _MAX_SEGMENT_BYTES))
            )
            tokens = self.concatenate([part.values.to_numpy() for part in parts])
            encoded.append(to_list_array(tokens, np.array([0, len(tokens)])))
        order = (
            np.where(is_long, len(short) + np.cumsum(is_long), np.cumsum(~is_long)) - 1
        )
        return pa.concat_arrays(encoded).take(order)

    def _merge(self, segments: pa.Array) -> pa.ListArray:
        """Apply each segment's lowest-rank merge in vectorized passes until no merges remain."""
        data, bounds = unpack_strings(segments)
        tokens = np.full(len(data), -1, np.int32)
        symbols = self._symbols[data]
        seg_ids = owners(bounds)
        pos = np.arange(len(data))
        ranks = self._ranks(symbols, seg_ids, pos)
        while len(pos):
            edges = run_bounds(seg_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, edges[:-1]), np.diff(edges)
            )
            is_active = min_ranks < len(self._pairs)
            finished = np.flatnonzero(~is_active)
            tokens[pos[finished]] = symbols[finished]
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            keep = np.flatnonzero(is_active)
            symbols = symbols[keep]
            seg_ids = seg_ids[keep]
            pos = pos[keep]
            ranks = ranks[keep]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(symbols, seg_ids, stale)
        starts = np.flatnonzero(tokens >= 0)
        return to_list_array(tokens[starts], np.searchsorted(starts, bounds))

    def _ranks(
        self, symbols: np.ndarray, seg_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each pair starting at `left`, or `len(self._pairs)` if none."""
        right = np.minimum(left + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(symbols[left] << 32 | symbols[right])
        can_merge = (ranks >= 0) & (left < right) & (seg_ids[left] == seg_ids[right])
        return np.where(can_merge, ranks, len(self._pairs))


def _pretokenize(text: str) -> list[str]:
    """Split text into pre-tokens.

    Regex engines disagree on recently added Unicode letters, so text with non-printable characters
    other than whitespace falls back to the engine in the `tokenizers` library.
    """
    if "".join(text.split()).isprintable():
        return PRETOKENIZE_PATTERN.findall(text)
    pre_tokenizer = pre_tokenizers.Split(Regex(PRETOKENIZE_PATTERN.pattern), "isolated")
    return [segment for segment, _ in pre_tokenizer.pre_tokenize_str(text)]


def _encode_distinct_parts(
    data: np.ndarray,
    bounds: np.ndarray,
    is_part_start: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Split texts at boundaries that no merge can cross, and encode each distinct part once."""
    is_edge = np.append(is_part_start, True)
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    parts = pack_strings(data, edges).dictionary_encode()
    tokens = encode(parts.dictionary).take(parts.indices)
    return to_list_array(
        tokens.values, tokens.offsets.to_numpy()[np.searchsorted(edges, bounds)]
    )


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other merge, from the left, in each run of consecutive positions (e.g. `aaaa`)."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 up back to bytes. Visible Latin-1 bytes represent themselves."""
    invisible = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(invisible, 0x100))


def _require_plain_byte_level(config: dict, path: str) -> None:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_tokens_supported = all(
        regex.fullmatch(r"\S*[^\sA-Za-z]\S*", token["content"])
        and not any(token[flag] for flag in ("single_word", "lstrip", "rstrip"))
        for token in config["added_tokens"]
    )
    if not (
        (model["type"], splitter.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(map(model.get, unsupported))
        and special_tokens_supported
        and len(config["added_tokens"]) <= _MAX_SPECIAL_TOKENS
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
