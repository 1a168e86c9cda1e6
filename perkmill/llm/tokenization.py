"""Encode documents as token ids and decode them, distributing each long text across tasks."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.llm.arrays import bounds_from_sizes, to_list_array
from perkmill.llm.byte_pairs import BytePairCodec, split_recursively
from perkmill.llm.tasks import (
    MIB,
    fingerprint,
    apply_text_udf,
    apply_arrow_udf,
    to_utf8_bytes,
)

_TOKEN_IDS_TYPE = "array<int>"
# Large enough for most words to repeat within a slice, while using only tens of MB of memory.
_SLICE_BYTES = 3 * MIB


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, leaf_bytes: int = 32_768
) -> DataFrame:
    """Tokenize documents, returning `doc_id` and the full text's token `ids` for each input row.

    Texts of up to `leaf_bytes` are encoded without a shuffle. Longer texts are recursively halved,
    at arbitrary byte offsets, until every leaf fits that limit. The leaves are shuffled and encoded
    in parallel, then merged bottom-up by re-encoding a growing window around each split boundary.
    The ids match those from encoding the whole text at once, regardless of `leaf_bytes`.

    Null text produces no tokens. Document ids are passed through and duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    if leaf_bytes < 1:
        raise ValueError("leaf_bytes must be positive")
    df = docs.select("doc_id", "text")
    text = F.col("text")
    is_long = F.length(to_utf8_bytes(text)) > leaf_bytes
    token_ids = apply_text_udf(codec.encode, text, _TOKEN_IDS_TYPE, _SLICE_BYTES)
    encoded_short_docs = df.filter(~is_long).select("doc_id", token_ids.alias("ids"))
    return encoded_short_docs.union(
        _encode_long_documents(df.filter(is_long), codec, leaf_bytes)
    )


def decode(token_ids: Column, codec: BytePairCodec) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Unknown and null ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    return apply_arrow_udf(codec.decode, token_ids, "string")


def _encode_long_documents(
    docs: DataFrame, codec: BytePairCodec, leaf_bytes: int
) -> DataFrame:
    """Encode long texts by leaf, deduplicating per input partition and then restoring duplicates."""
    text = F.col("text")
    key_columns = ("doc_id", "digest", "origin")
    text_leaves = apply_text_udf(
        partial(_split_into_leaves, codec, leaf_bytes), text, "array<binary>"
    )
    leaves = (
        docs.select(
            "doc_id", fingerprint(text).alias("digest"), text_leaves.alias("leaves")
        )
        .withColumn("origin", F.spark_partition_id())
        .select(*key_columns, F.posexplode_outer("leaves").alias("place", "leaf"))
        .groupBy(*key_columns, "place", "leaf")
        .agg(F.count("*").alias("copies"))
    )
    leaf_tokens = apply_text_udf(
        codec.encode_marked, F.col("leaf"), _TOKEN_IDS_TYPE, _SLICE_BYTES
    )
    token_ids = apply_arrow_udf(
        partial(_merge_encoded_leaves, codec), F.col("leaves.tokens"), _TOKEN_IDS_TYPE
    )
    return (
        leaves.select(
            *key_columns,
            "copies",
            F.struct("place", leaf_tokens.alias("tokens")).alias("leaf"),
        )
        .groupBy(*key_columns, "copies")
        .agg(F.sort_array(F.collect_list("leaf")).alias("leaves"))
        .select("doc_id", "copies", token_ids.alias("ids"))
        .select("doc_id", "ids", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "ids")
    )


def _split_into_leaves(
    codec: BytePairCodec, leaf_bytes: int, texts: pa.Array
) -> pa.Array:
    leaves = [
        split_recursively(codec.mark(text), leaf_bytes) for text in texts.to_pylist()
    ]
    return pa.array(leaves, pa.list_(pa.binary()))


def _merge_encoded_leaves(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
    merged = [
        codec.concatenate([leaf.values.to_numpy() for leaf in text.values])
        for text in texts
    ]
    return codec.unmark(
        to_list_array(
            np.concatenate(merged), bounds_from_sizes([len(ids) for ids in merged])
        )
    )
