"""Test whole-text and chunked byte-pair encoding against the tokenizers library."""

import hashlib
import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perkmill.llm import queries
from perkmill.llm.byte_pairs import BytePairCodec, split_recursively
from perkmill.llm.tables import BYTE_PAIR_FILE, resolve_vocabulary_path
from perkmill.llm.tokenization import decode, encode_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    binary,
    documents,
    sort_rows,
    read_shared_table,
)
from tests.support import data_folder, make_df, collect_sorted, to_tuples

FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|end",
        "'s",
        "'ll",
        "'",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x1c",
    ),
    *(
        "the",
        "The",
        "a",
        "aaaaaaa",
        "ing",
        "0",
        "2025",
        "....",
        "=" * 9,
        "é",
        "中文",
        "🚴",
        "\0",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
    "".join
)


@cache
def codec():
    return BytePairCodec(resolve_vocabulary_path(BYTE_PAIR_FILE))


@cache
def library():
    return Tokenizer.from_file(resolve_vocabulary_path(BYTE_PAIR_FILE))


def ids_of(text):
    return library().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=4))
def test_encoding_matches_reference_and_round_trips(texts):
    ids = codec().encode(binary(texts))
    assert ids.to_pylist() == list(map(ids_of, texts))
    assert codec().decode(ids).to_pylist() == texts


@settings(deadline=None, max_examples=200)
@given(TEXTS.filter(bool), st.integers(1, 20))
def test_chunked_encoding_is_independent_of_split_points(text, leaf_bytes):
    leaves = codec().encode_marked(
        pa.array(split_recursively(codec().mark(text.encode()), leaf_bytes))
    )
    merged_ids = codec().concatenate([leaf.values.to_numpy() for leaf in leaves])
    assert codec().unmark(pa.array([merged_ids])).to_pylist() == [ids_of(text)]


def test_pretokenization_matches_reference_across_unicode_versions():
    code_points = [
        *range(0x2200),
        *range(0x2200, 0xD800, 37),
        *range(0xE000, 0x34000, 37),
    ]
    texts = [f"{chr(code_point)}'s 1{chr(code_point)} " for code_point in code_points]
    assert codec().encode(binary(texts)).to_pylist() == list(map(ids_of, texts))


def test_invalid_utf8_is_replaced():
    assert codec().encode(pa.array([b"a\xff \xf5\0"])).to_pylist() == [
        ids_of("a\ufffd \ufffd\0")
    ]


@pytest.mark.parametrize("leaf_bytes", [32_768, 1_001])
def test_round_trips_edge_cases_and_long_unsplit_texts(spark, leaf_bytes):
    letters = "".join(random.Random(1).choices("etaoinshr", k=40_000))
    texts = [letters, "=" * 33_333, " " * 5_001 + "x", "<|endoftext|>é" * 3_000]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        (None, letters),
        (None, letters),
        (0, letters[1:]),
    ]
    encoded = encode_documents(documents(spark, rows), codec(), leaf_bytes)
    result = collect_sorted(
        encoded.select("doc_id", decode(F.col("ids"), codec()), "ids")
    )
    assert result == sort_rows(
        (doc_id, text or "", ids_of(text)) for doc_id, text in rows
    )


def test_decoding_invalid_ids_matches_reference(spark):
    invalid_ids = [[8582], [8582, 248, 64], [50256, 60_000, 64], [187, 186]]
    df = make_df(
        spark,
        "n int, ids array<int>",
        enumerate([*invalid_ids, None, [], [None, -1, 64]]),
    )
    expected = [library().decode(ids, skip_special_tokens=False) for ids in invalid_ids]
    decoded = collect_sorted(df.select("n", decode(F.col("ids"), codec())))
    assert [text for _, text in decoded] == [*expected, "", "", "a"]


def test_accepts_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert collect_sorted(encode_documents(documents(spark, []), codec())) == []
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairCodec(resolve_vocabulary_path("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark):
    expected = []
    for doc_id, text in sorted(
        to_tuples(read_shared_table("documents", "doc_id", "text"))
    ):
        ids = ids_of(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        collect_sorted(queries.hash_token_round_trips(spark, data_folder("sf0.01")))
        == expected
    )
