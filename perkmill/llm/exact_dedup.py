"""Exact deduplication that avoids shuffling the largest duplicate groups.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty.
Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly and their
survivors are broadcast, so their rows are never shuffled. All other rows are shuffled by digest.
"""

import hashlib
import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.llm.tasks import (
    Batches,
    first_row_per_key,
    map_batches,
    materialize_with_row_ids,
    apply_text_udf,
    stored,
)
from perkmill.session import get_shuffle_partitions

COUNTERS_PER_PARTITION = 8
MIN_COUNTERS = 4_096


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the SHA-256 `digest` for each input row.

    Exactly one row per duplicate group is kept, even among identical rows: one with the largest id,
    reported as `keep_id`. Null ids sort lowest. Other columns are ignored, and empty input gives
    empty output. `counters` sets the summary size (see `resolve_heavy_hitters`) and does not affect
    the result.
    """
    digests = _hash_documents(docs)
    heavy_hitters = F.broadcast(resolve_heavy_hitters(digests, counters))
    window = Window.partitionBy("digest")
    frequent_rows = digests.join(heavy_hitters, "digest")
    remaining_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": _survivor_key().over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return frequent_rows.unionByName(remaining_rows).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_no") == F.col("winner.row_no")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns regardless of name."""
    heavy_hitters = F.broadcast(resolve_heavy_hitters(_hash_documents(docs), counters))
    doc_id = F.col("row.doc_id")
    survivor = F.col("winner")
    candidates = (
        docs.select(F.struct("*").alias("row"), _text_digest())
        .join(heavy_hitters, "digest", "left")
        .filter(survivor.isNull() | doc_id.eqNullSafe(survivor["doc_id"]))
    )
    return first_row_per_key(candidates, "digest", doc_id.desc_nulls_last())


def resolve_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Compute the exact `winner` and `group_size` for at most `counters` frequent digests.

    Summaries of n rows undercount by at most n / (counters + 1), and at most `counters` digests can
    exceed that threshold, so every group larger than twice the threshold is included. By default,
    any remaining group is at most a quarter of the size of an average shuffle partition.
    """
    num_partitions = get_shuffle_partitions(digests.sparkSession)
    counters = counters or max(MIN_COUNTERS, COUNTERS_PER_PARTITION * num_partitions)
    summarize = partial(misra_gries, counters)
    candidates = (
        map_batches(
            digests.select("digest"), summarize, "digest binary, at_least bigint"
        )
        .groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .filter(F.col("at_least") > max(digests.count() // (counters + 1), 1))
    )
    return stored(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(_survivor_key().alias("winner"), F.count("*").alias("group_size"))
    )


def misra_gries(counters: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield lower bounds on the counts of at most `counters` digests (Misra and Gries, 1982)."""
    summary = Counter()
    for batch in batches:
        summary.update(batch["digest"].to_pylist())
        if len(summary) > counters:
            decrement = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {key: n - decrement for key, n in summary.items() if n > decrement}
            )
    schema = pa.schema({"digest": pa.binary(), "at_least": pa.int64()})
    yield pa.record_batch([list(summary), list(summary.values())], schema=schema)


def _hash_documents(docs: DataFrame) -> DataFrame:
    return materialize_with_row_ids(docs.select("doc_id", _text_digest()), "row_no")


def _text_digest() -> Column:
    def hash_texts(texts: pa.Array) -> pa.Array:
        hashes = (hashlib.sha256(text.lower()) for text in texts.to_pylist())
        return pa.array([h.digest() for h in hashes], pa.binary())

    return apply_text_udf(hash_texts, F.col("text"), "binary").alias("digest")


def _survivor_key() -> Column:
    return F.max(F.struct("doc_id", "row_no"))
