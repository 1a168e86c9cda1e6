"""Remove long duplicate substrings from a corpus using a distributed sparse suffix sort.

1. Extract the anchors of each distinct text (see `anchors`). An anchor that occurs only once
   cannot be part of a repeat.
2. Shuffle the contexts of the remaining anchors by anchor key and suffix-sort each group.
3. Handle hot keys (`crowded`), which have too many contexts for one task. Identical contexts are
   marked as repeats directly, and the distinct contexts are split and repartitioned by keys that
   cover more of their bytes.

Hashes are only used to group candidates; every removal is verified by a byte comparison.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.llm.anchors import find_contexts, find_repeated_spans
from perkmill.llm.arrays import (
    bounds_from_sizes,
    to_list_array,
    pack_strings,
    run_bounds,
    to_struct_array,
    segment_value_counts,
    unpack_strings,
)
from perkmill.llm.tasks import (
    Batches,
    fingerprint,
    map_batches,
    map_groups,
    materialize_with_row_ids,
    apply_text_udf,
    stored,
    to_utf8_bytes,
)
from perkmill.operators.joins import join_lookup

_CONTEXTS_SCHEMA = "key bigint, crowded boolean, text_no bigint, start int, lead int, context binary, echo_end int"
_SPANS_SCHEMA = "text_no bigint, start int, end int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, group_limit: int = 1_024
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    Returns one row per input row: `doc_id`, the UTF-8 length `n_bytes`, the maximal removed `spans`
    (end-exclusive) and the `kept` bytes, which may be cut mid-character. All occurrences are
    removed, including overlapping ones and those within a single text. Matches never cross text
    boundaries. `group_limit` caps how many contexts are sorted together and does not affect the
    result.

    Null text is treated as empty. Rows with the same text are duplicates regardless of their ids,
    which are passed through. Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    text = F.col("text")
    hashed_docs = docs.select(
        "doc_id", to_utf8_bytes(text).alias("text"), fingerprint(text).alias("digest")
    )
    texts = _deduplicate_texts(hashed_docs, min_bytes)
    contexts = _fetch_shared_contexts(hashed_docs, texts, min_bytes, group_limit)
    span_dfs = [
        _select_spans(texts.where(F.col("copies") > 1), F.lit(0), F.col("size")),
        _select_spans(
            contexts.where(F.col("echo_end") > 0), F.col("start"), F.col("echo_end")
        ),
        *_iter_repeated_spans(contexts, min_bytes, group_limit),
    ]
    spans_by_digest = stored(
        reduce(DataFrame.union, span_dfs)
        .groupBy("text_no")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
        .join(texts, "text_no")
        .select("digest", "cuts")
    )
    docs_with_spans = join_lookup(hashed_docs, spans_by_digest, "digest").select(
        F.col("doc_id").cast("bigint"), "text", "cuts"
    )
    return map_batches(docs_with_spans, partial(map, _remove_spans), _RESULT_SCHEMA)


def _deduplicate_texts(docs: DataFrame, length: int) -> DataFrame:
    """Deduplicate texts of at least `length` bytes, giving each a row id, a `doc_id` and anchors."""
    anchors = apply_text_udf(
        partial(_list_anchors, length),
        F.col("text"),
        "array<struct<key: bigint, n: bigint>>",
    )
    return materialize_with_row_ids(
        docs.where(F.length("text") >= length)
        .select(
            "doc_id", "digest", F.length("text").alias("size"), anchors.alias("anchors")
        )
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("anchors").alias("anchors"),
        ),
        "text_no",
    )


def _fetch_shared_contexts(
    docs: DataFrame, texts: DataFrame, length: int, group_limit: int
) -> DataFrame:
    """Fetch the context bytes around each anchor that occurs more than once.

    The join fetches every duplicate that also shares its `doc_id`, so all duplicates count towards
    the hot key threshold.
    """
    join_key = F.struct("doc_id", "digest").alias("holder")
    anchors = texts.select("text_no", "copies", F.inline("anchors"))
    repeated_anchors = stored(
        _keep_repeated_keys(
            anchors, F.col("n"), F.col("n") * F.col("copies"), group_limit
        )
        .groupBy("text_no")
        .agg(F.collect_list(F.struct("key", "crowded")).alias("wanted"))
        .join(texts.select("text_no", join_key), "text_no")
    )
    docs_with_anchors = (
        docs.select(join_key, "text").join(repeated_anchors, "holder").drop("holder")
    )
    return stored(
        map_batches(
            docs_with_anchors, partial(_extract_contexts, length), _CONTEXTS_SCHEMA
        )
    )


def _keep_repeated_keys(
    df: DataFrame, occurrences: Column, load: Column, group_limit: int
) -> DataFrame:
    """Keep rows with a repeated `key`, flagging it `crowded` if its total load exceeds the limit."""
    key_stats = df.groupBy("key").agg(
        (F.sum(occurrences) > 1).alias("recurs"),
        (F.sum(load) > group_limit).alias("crowded"),
    )
    return join_lookup(df, key_stats.where("recurs").drop("recurs"), "key", "inner")


def _iter_repeated_spans(
    contexts: DataFrame, length: int, group_limit: int
) -> Iterator[DataFrame]:
    """Yield repeated spans, progressively splitting the contexts of hot keys into single windows."""
    for windows_per_split in (isqrt(length), 1, None):
        regular_contexts = contexts.where(~F.col("crowded")).drop("crowded", "echo_end")
        yield map_groups(
            regular_contexts,
            "key",
            partial(_find_spans_in_groups, length),
            _SPANS_SCHEMA,
        )
        hot_contexts = contexts.where("crowded")
        if hot_contexts.isEmpty():
            return
        distinct_contexts = stored(
            hot_contexts.groupBy("context", "lead")
            .agg(
                F.count("*").alias("copies"),
                F.min(F.struct("text_no", "start")).alias("first"),
            )
            .select("context", "lead", "copies", "first.*")
        )
        duplicate_contexts = distinct_contexts.where(F.col("copies") > 1).select(
            "context"
        )
        full_span = F.col("start"), F.col("start") + F.length("context")
        yield _select_spans(
            hot_contexts.join(duplicate_contexts, "context", "left_semi"), *full_span
        )
        if windows_per_split:
            subcontexts = _split_contexts(distinct_contexts, length, windows_per_split)
            contexts = stored(
                _keep_repeated_keys(subcontexts, F.lit(1), F.lit(1), group_limit)
            )


def _split_contexts(contexts: DataFrame, length: int, step: int) -> DataFrame:
    """Split contexts every `step` offsets from the anchor, keying each by its windows' overlap."""
    lead, floor = F.col("lead"), F.col("floor")
    min_lead = lead + length - F.length("context")
    floors = F.sequence(min_lead - min_lead % step, lead, F.lit(step))
    high = F.least(lead, floor + step - 1)
    low = F.greatest(min_lead, floor)
    overlap = F.substring("context", lead - floor + 1, length - step + 1)
    return contexts.withColumn("floor", F.explode(floors)).select(
        F.xxhash64(floor, overlap).alias("key"),
        "text_no",
        (F.col("start") + lead - high).alias("start"),
        high.alias("lead"),
        F.substring("context", lead - high + 1, length + high - low).alias("context"),
    )


def _select_spans(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.select("text_no", start.alias("start"), end.alias("end"))


def _list_anchors(length: int, texts: pa.Array) -> pa.Array:
    keys = [np.zeros(0, np.int64)]
    anchors_per_text = np.zeros(len(texts), np.int64)
    for contexts in find_contexts(*unpack_strings(texts), length):
        keys.append(contexts.keys)
        np.add.at(anchors_per_text, contexts.texts, 1)
    distinct_keys, key_counts, bounds = segment_value_counts(
        np.concatenate(keys), bounds_from_sizes(anchors_per_text)
    )
    return to_list_array(to_struct_array(key=distinct_keys, n=key_counts), bounds)


def _extract_contexts(length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = unpack_strings(batch["text"])
        raw_bytes = data.tobytes()
        keys, is_hot_key = batch["wanted"].flatten().flatten()
        distinct_keys, first_idx = np.unique(keys.to_numpy(), return_index=True)
        key_lookup = pd.Index(distinct_keys)
        for contexts in find_contexts(data, bounds, length):
            key_idx = key_lookup.get_indexer(contexts.keys)
            key, text_idx, start, anchor, end = (
                field[key_idx >= 0] for field in contexts
            )
            if len(key):
                columns = {
                    "key": key,
                    "crowded": is_hot_key.take(first_idx[key_idx[key_idx >= 0]]),
                    "text_no": batch["text_no"].take(text_idx),
                    "start": (start - bounds[text_idx]).astype(np.int32),
                    "lead": (anchor - start).astype(np.int32),
                    "context": [
                        raw_bytes[low:high]
                        for low, high in zip(start.tolist(), end.tolist())
                    ],
                }
                yield _collapse_periodic_contexts(
                    pa.record_batch(columns), text_idx, end - bounds[text_idx]
                )


def _collapse_periodic_contexts(
    batch: pa.RecordBatch, texts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Collapse each run of identical contexts in periodic text to its first row and end offset.

    Only adjacent or overlapping contexts are collapsed, since the bytes in a gap may be unique.
    """
    is_duplicate = pc.equal(batch["context"][1:], batch["context"][:-1]).to_numpy(
        zero_copy_only=False
    )
    is_contiguous = (texts[1:] == texts[:-1]) & (
        batch["start"].to_numpy()[1:] <= ends[:-1]
    )
    run_offsets = np.flatnonzero(
        np.concatenate(([True], ~(is_duplicate & is_contiguous), [True]))
    )
    run_ends = np.where(np.diff(run_offsets) > 1, ends[run_offsets[1:] - 1], 0)
    return batch.take(run_offsets[:-1]).append_column(
        "echo_end", pa.array(run_ends, pa.int32())
    )


def _find_spans_in_groups(length: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    group_bounds = run_bounds(batch["key"].to_numpy())
    context_starts = batch["start"].to_numpy()
    starts, ends = find_repeated_spans(
        batch["context"], batch["lead"].to_numpy(), group_bounds, length
    )
    columns = {
        "text_no": batch["text_no"],
        "start": context_starts + starts,
        "end": context_starts + ends,
    }
    return pa.record_batch(columns).filter(ends > 0)


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's sorted spans where adjacent or overlapping, and remove their bytes."""
    data, bounds = unpack_strings(batch["text"])
    text_idx = pc.list_parent_indices(batch["cuts"]).to_numpy()
    starts, ends = (
        field.to_numpy() + bounds[text_idx]
        for field in batch["cuts"].flatten().flatten()
    )
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts) + 1, bool)
    is_new_span[1:-1] = (starts[1:] > running_max_end[:-1]) | (
        text_idx[1:] != text_idx[:-1]
    )
    run_offsets = np.flatnonzero(is_new_span)
    text_idx, starts, ends = (
        text_idx[run_offsets[:-1]],
        starts[run_offsets[:-1]],
        running_max_end[run_offsets[1:] - 1],
    )
    span_bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
    segment_sizes = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    spans = to_struct_array(
        start=(starts - bounds[text_idx]).astype(np.int32),
        end=(ends - bounds[text_idx]).astype(np.int32),
    )
    columns = {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(bounds),
        "spans": to_list_array(spans, span_bounds),
        "kept": pack_strings(
            data[keep_mask], bounds - bounds_from_sizes(ends - starts)[span_bounds]
        ),
    }
    return pa.record_batch(columns)
