"""Find benchmark items inside documents, by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity, so containment is searched for
directly: each of an item's lowest shingle hashes is in the document with the containment as its
probability. Items are partitioned by size, as in LSH Ensemble (Zhu et al., 2016). A partition's
largest size sets the length of its sketches, to more shingles than a match may lack, so that no
match is missed. Candidates are then verified on the shingles themselves.

A small benchmark is sent to every task as one index. A larger one is sketched by tasks, each item
to the length that its own size needs, and the documents' shingle hashes are joined to the sketches.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.llm.arrays import (
    bounds_from_sizes,
    to_list_array,
    owners,
    concat_ranges,
    run_bounds,
    slice_by_bytes,
    segment_value_counts,
)
from perkmill.llm.tasks import (
    MIB,
    Batches,
    fingerprint,
    map_batches,
    materialize_with_row_ids,
    apply_text_udf,
    stored,
    to_utf8_bytes,
)
from perkmill.llm.words import (
    PUNCTUATION_TRANSLATION,
    Words,
    shingle_hashes,
    shingle_set,
    split_words,
)
from perkmill.operators.joins import join_lookup

MAX_INDEX_BYTES = 16 * MIB

# Hashes beyond the number a match may miss, so one common phrase does not produce a candidate.
_EXTRA_SKETCH_HASHES = 3
_BYTES_PER_ITEM = 64
_ITEMS_PER_SALT = 256
_POSTINGS_SCHEMA = "hash bigint, item_no bigint, width bigint, hits_needed bigint"
_MATCHES_TYPE = "array<struct<item_id: bigint, containment: double>>"
_MATCH_ARROW_TYPE = pa.struct({"item_id": pa.int64(), "containment": pa.float64()})


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return `doc_id` and `matches`, a sorted array of (item_id, containment), for each input row.

    An item (`item_id`, `text`) matches when at least `percent` percent of its distinct shingles
    occur anywhere in the document. Words are split on ASCII whitespace and punctuation, and A-Z is
    lowercased. An item shorter than one shingle must occur in full. If the items fit within
    `max_index_bytes`, they are sent to every task and no documents are shuffled. Otherwise they are
    joined, which takes three passes over the documents.

    Documents and items with null text or no words never match. Duplicate items count once, and ids
    are only passed through. Other columns are ignored. With no items, every array is empty.
    """
    matched = _with_matches(
        docs, F.col("doc_id"), items, shingle_words, percent, max_index_bytes
    )
    return matched.select(
        F.col("row").alias("doc_id"), F.sort_array("matches").alias("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop the rows for which `find_contamination` finds a match, preserving all columns."""
    matched = _with_matches(
        docs, F.struct("*"), items, shingle_words, percent, max_index_bytes
    )
    return matched.where(F.size("matches") == 0).select("row.*")


def _with_matches(
    docs: DataFrame,
    row: Column,
    items: DataFrame,
    width: int,
    percent: int,
    max_bytes: int,
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive and percent within 1 to 100")
    text = F.col("text")
    items = items.select(
        F.col("item_id").cast("bigint"), to_utf8_bytes(text).alias("text")
    ).distinct()
    index_bytes = items.agg(F.sum(F.length(text) + _BYTES_PER_ITEM)).first()[0]
    num_shards = ceil((index_bytes or 1) / max_bytes)
    if num_shards == 1:
        index = ItemIndex(items.toArrow(), width, percent)
        matches = apply_text_udf(index.search, text, _MATCHES_TYPE)
        return docs.select(row.alias("row"), matches.alias("matches"))
    digest = fingerprint(text).alias("digest")
    texts = docs.select(digest, to_utf8_bytes(text).alias("text"))
    items = materialize_with_row_ids(items, "item_no")
    pairs = _find_candidate_pairs(texts, items, width, percent, max_bytes)
    verified = _verify_candidate_pairs(pairs, texts, items, width, percent, num_shards)
    return join_lookup(
        docs.select(row.alias("row"), digest), verified, "digest"
    ).select(
        "row", F.coalesce("matches", F.array().cast(_MATCHES_TYPE)).alias("matches")
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, width: int, percent: int, max_bytes: int
) -> DataFrame:
    """Return the (`digest`, `item_no`) pairs where the text contains enough of the item's sketch.

    The join key is salted so that a phrase shared by many items does not skew a single task.
    """
    postings = stored(
        map_batches(items, partial(_sketch_items, width, percent), _POSTINGS_SCHEMA)
    )
    widths = postings.agg(F.collect_set("width")).first()[0]
    probe = partial(_probe_texts, widths, _build_hash_bitmap(postings, max_bytes))
    probes = map_batches(texts, probe, "hash bigint, digest binary").distinct()
    salts = postings.groupBy("hash").agg(
        F.ceil(F.count("*") / _ITEMS_PER_SALT).alias("salts")
    )
    item_salt = F.pmod(F.xxhash64("item_no"), "salts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    salted_postings = join_lookup(postings, salts, "hash", "inner").withColumn(
        "salt", item_salt
    )
    salted_probes = join_lookup(probes, salts, "hash", "inner").withColumn(
        "salt", all_salts
    )
    return stored(
        salted_probes.join(salted_postings, ["hash", "salt"])
        .groupBy("digest", "item_no", "hits_needed")
        .count()
        .where(F.col("count") >= F.col("hits_needed"))
        .select("digest", "item_no")
    )


def _verify_candidate_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    items: DataFrame,
    width: int,
    percent: int,
    num_shards: int,
) -> DataFrame:
    """Return the verified `matches` per `digest`, checking one shard of items at a time."""
    item_shards = (
        join_lookup(pairs, items, "item_no", "inner")
        .groupBy(
            "digest", F.pmod(F.xxhash64("item_no"), F.lit(num_shards)).alias("shard")
        )
        .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    )
    candidates = join_lookup(
        texts, pairs.select("digest").distinct(), "digest", "semi"
    ).distinct()
    verify = partial(_verify_texts, width, percent)
    schema = f"digest binary, matches {_MATCHES_TYPE}"
    return stored(
        map_batches(
            item_shards.join(candidates, "digest"), partial(map, verify), schema
        )
        .groupBy("digest")
        .agg(F.flatten(F.collect_list("matches")).alias("matches"))
    )


def _build_hash_bitmap(postings: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a bitmap of the sketch hashes to filter out most other hashes before the shuffle."""
    bitmap = np.zeros(ceil(max_bytes / 8), np.int64)
    cell = F.pmod(F.shiftright("hash", 6), F.lit(len(bitmap))).alias("cell")
    bit = F.expr("shiftleft(1L, int(hash & 63))")
    cell_bits = postings.groupBy(cell).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return bitmap


def _sketch_items(
    width: int, percent: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        words = split_words(batch["text"], PUNCTUATION_TRANSLATION)
        for item_width, item_idx, hashes, bounds in _hash_items_by_width(words, width):
            sizes = np.diff(bounds)[item_idx]
            max_missing = sizes * (100 - percent) // 100
            lengths = np.minimum(sizes, max_missing + _EXTRA_SKETCH_HASHES)
            columns = {
                "hash": hashes[concat_ranges(bounds[item_idx], lengths)].view(np.int64),
                "item_no": batch["item_no"].take(np.repeat(item_idx, lengths)),
                "width": np.full(lengths.sum(), item_width),
                "hits_needed": np.repeat(lengths - max_missing, lengths),
            }
            yield pa.record_batch(columns)


def _probe_texts(
    widths: list[int], bitmap: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        words = split_words(batch["text"], PUNCTUATION_TRANSLATION)
        for width in widths:
            hashes, bounds = shingle_hashes(words, width)
            hashes = hashes.view(np.int64)
            hits = np.flatnonzero(
                bitmap[(hashes >> 6) % len(bitmap)] >> (hashes & 63) & 1
            )
            distinct, _, bounds = segment_value_counts(
                hashes[hits], np.searchsorted(hits, bounds)
            )
            digests = batch["digest"].take(owners(bounds))
            yield pa.record_batch({"hash": distinct, "digest": digests})


def _verify_texts(width: int, percent: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    matches = [
        _find_contained_items(
            text.as_py(), map(dict.values, items.as_py()), width, percent
        )
        for text, items in zip(batch["text"], batch["items"])
    ]
    columns = {
        "digest": batch["digest"],
        "matches": pa.array(matches, pa.list_(_MATCH_ARROW_TYPE)),
    }
    return pa.record_batch(columns)


def _slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"], MIB)
    )


def _hash_items_by_width(
    words: Words, width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each shingle width in use, its item indices and all items' sorted hashes and bounds."""
    widths = np.minimum(np.diff(words.bounds), width)
    for item_width in np.unique(widths[widths > 0]).tolist():
        hashes, _, bounds = segment_value_counts(*shingle_hashes(words, item_width))
        yield item_width, np.flatnonzero(widths == item_width), hashes, bounds


def _find_contained_items(
    text: bytes, items: Iterable[tuple[int, bytes]], width: int, percent: int
) -> list[tuple[int, float]]:
    """Return the id and containment of each matching item. Items must have at least one word."""
    get_text_shingles = cache(
        partial(shingle_set, text, folding=PUNCTUATION_TRANSLATION)
    )
    matches = []
    for item_id, item_text in items:
        item_shingles = shingle_set(item_text, width, PUNCTUATION_TRANSLATION)
        item_width = len(next(iter(item_shingles)))
        overlap = len(item_shingles & get_text_shingles(item_width))
        if 100 * overlap >= percent * len(item_shingles):
            matches.append((item_id, overlap / len(item_shingles)))
    return matches


class _IndexPartition:
    """Inverted index over the bottom-k MinHash sketches of similarly sized items."""

    def __init__(
        self, item_idx: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, percent: int
    ) -> None:
        sizes = np.diff(bounds)[item_idx]
        max_missing = sizes * (100 - percent) // 100
        lengths = np.minimum(sizes, max_missing.max() + _EXTRA_SKETCH_HASHES)
        sketches = hashes[concat_ranges(bounds[item_idx], lengths)]
        order = np.argsort(sketches)
        self._items = item_idx
        self._hits_needed = lengths - max_missing
        self._postings = np.repeat(np.arange(len(item_idx)), lengths)[order]
        self._posting_bounds = run_bounds(sketches[order])
        self._hashes = pd.Index(sketches[order][self._posting_bounds[:-1]])

    def candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return (text, item) index pairs where the text contains enough of the item's sketch."""
        in_range = np.flatnonzero(hashes <= self._hashes[-1])
        slots = self._hashes.get_indexer(hashes[in_range])
        text_idx = np.searchsorted(bounds, in_range[slots >= 0], "right") - 1
        text_idx, slots = np.divmod(
            np.unique(text_idx << 32 | slots[slots >= 0]), 1 << 32
        )
        starts = self._posting_bounds[slots]
        ends = self._posting_bounds[slots + 1]
        pairs = (
            np.repeat(text_idx, ends - starts) << 32
            | self._postings[concat_ranges(starts, ends - starts)]
        )
        pairs, hit_counts = np.unique(pairs, return_counts=True)
        text_idx, local_idx = np.divmod(pairs, 1 << 32)
        qualifies = hit_counts >= self._hits_needed[local_idx]
        return list(
            zip(
                text_idx[qualifies].tolist(), self._items[local_idx[qualifies]].tolist()
            )
        )


class ItemIndex:
    """Index of benchmark items, partitioned by shingle width and power-of-two size bucket."""

    def __init__(self, items: pa.Table, width: int, percent: int) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._texts = items["text"].combine_chunks()
        self._percent = percent
        self._partitions = defaultdict(list)
        words = split_words(self._texts, PUNCTUATION_TRANSLATION)
        for item_width, item_idx, hashes, bounds in _hash_items_by_width(words, width):
            buckets = np.ceil(np.log2(np.diff(bounds)[item_idx]))
            for bucket in np.unique(buckets):
                partition = _IndexPartition(
                    item_idx[buckets == bucket], hashes, bounds, percent
                )
                self._partitions[item_width].append(partition)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the verified matches for each text."""
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        results = [[] for _ in range(len(texts))]
        for width, partitions in self._partitions.items():
            shingles = shingle_hashes(words, width)
            candidates = defaultdict(list)
            for partition in partitions:
                for text_idx, item_idx in partition.candidates(*shingles):
                    candidates[text_idx].append(item_idx)
            for text_idx, item_indices in candidates.items():
                items = (
                    (self._ids[i].as_py(), self._texts[i].as_py()) for i in item_indices
                )
                results[text_idx] += _find_contained_items(
                    texts[text_idx].as_py(), items, width, self._percent
                )
        flat = pa.array(
            [match for matches in results for match in matches], _MATCH_ARROW_TYPE
        )
        return to_list_array(
            flat, bounds_from_sizes([len(matches) for matches in results])
        )
