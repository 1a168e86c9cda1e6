"""Test suffix sorting against Python's sort and span removal against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perkmill.llm import queries
from perkmill.llm.anchors import find_contexts
from perkmill.llm.arrays import unpack_strings
from perkmill.llm.repeated_spans import remove_repeated_spans
from perkmill.llm.suffix_sort import HASH_BASE, Suffixes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    binary,
    documents,
    replace_words,
    sort_rows,
    random_text,
    read_shared_table,
)
from tests.support import data_folder, collect_sorted, to_tuples


def brute_force_remove_spans(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(text):
        return [
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        ]

    counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    for doc_id, text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                keep_mask[start : start + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        starts, ends = ([span[i] for span in spans] for i in (0, 1))
        yield doc_id, len(text), bytes(compress(text, keep_mask)), starts, ends


def assert_spans_removed(spark, rows, length, **options):
    result = remove_repeated_spans(documents(spark, rows), length, **options)
    columns = ("doc_id", "n_bytes", "kept", "spans.start", "spans.end")
    assert collect_sorted(result, *columns) == sort_rows(
        brute_force_remove_spans(rows, length)
    )


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1], ids=["real hashes", "colliding hashes"]
)
@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\0ab\xff"), min_size=2, max_size=60).map(bytes),
    st.data(),
)
def test_suffixes_are_sorted_within_their_groups(base, text, data):
    group_bounds = np.array([0, data.draw(st.integers(1, len(text) - 1)), len(text)])
    starts = np.arange(len(text))
    ends = np.full(len(text), len(text))
    suffix_array = Suffixes(np.frombuffer(text, np.uint8), starts, ends, base).sort(
        group_bounds
    )
    suffixes = [text[start:] for start in np.argsort(suffix_array.ranks)]
    for low, high in pairwise(group_bounds):
        assert suffixes[low:high] == sorted(text[start:] for start in range(low, high))
        lcp_lengths = [len(commonprefix(pair)) for pair in pairwise(suffixes[low:high])]
        assert suffix_array.shared[low:high].tolist() == [-1, *lcp_lengths]


def test_contexts_are_sparse_and_cover_each_window_exactly_once():
    texts = [
        random_text(seed, n_words)
        for seed, n_words in enumerate([30, 0, 25_000, 34, 400])
    ]
    data, bounds = unpack_strings(binary(texts))
    batches = find_contexts(data, bounds, 200)
    contexts = [pair for batch in batches for pair in zip(batch.starts, batch.ends)]
    covered = [window for start, end in contexts for window in range(start, end - 199)]
    assert covered == [
        window for a, b in pairwise(bounds) for window in range(a, b - 199)
    ]
    assert len(contexts) < len(data) / 60


@pytest.mark.parametrize(
    ("length", "limit"), [(1, 1_024), (13, 1_024), (17, 3), (40, 2)]
)
def test_two_letter_alphabet_matches_brute_force(
    spark, with_its_siblings, length, limit
):
    def check(length, limit):
        rng = random.Random(length)
        rows = [
            (n, "".join(rng.choices("aab", k=rng.randrange(150)))) for n in range(30)
        ]
        rows += [
            (n + 30, text[n:] + rows[n - 1][1][: 3 * n] + "z" * (n == 1))
            for n, text in rows
        ]
        assert_spans_removed(spark, rows, length, group_limit=limit)

    with_its_siblings(check)


@pytest.mark.parametrize("limit", [1_024, 4], ids=["sorted whole", "crowded"])
def test_repeated_passages_and_edge_cases_match_brute_force(
    spark, with_its_siblings, limit
):
    passage = random_text("passage", 120)
    other_passage = random_text("other", 80)
    texts = [
        *(
            f"{random_text(n, n)}{passage[n % 7 * 30 :]}{random_text(-n, 9)}"
            for n in range(40)
        ),
        *(replace_words(passage, n, 2) for n in range(20)),
        *(f"{marker}{other_passage[:199]}{marker}" for marker in "12"),
        *(f"{marker}{other_passage[200:400]}{marker}" for marker in "34"),
        f"{random_text('inside', 50)}|{random_text('inside', 50)}",
        *(
            random_text("across", 90)[part]
            for part in (slice(150), slice(150, 300), slice(300))
        ),
        *("é" * 100, "ü" * 101, "q" * 200, "r" * 201, f"<{'xyz' * 500}>"),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    with_its_siblings(
        lambda limit: assert_spans_removed(spark, rows, 200, group_limit=limit)
    )


@pytest.mark.parametrize("limit", [1_024, 4], ids=["sorted whole", "crowded"])
def test_preserves_unique_text_between_repeated_character_runs(
    spark, with_its_siblings, limit
):
    sentence = "\nThis sentence occurs only once.\n"
    rows = [
        (1, "-" * 250 + sentence + "-" * 250),
        (2, "0" * 200 + "1" + "0" * 200),
        (3, (" " * 300).join(["", "left", "right", ""])),
    ]
    assert next(brute_force_remove_spans(rows, 200)) == (
        1,
        533,
        sentence.encode(),
        [0, 283],
        [250, 533],
    )
    with_its_siblings(
        lambda limit: assert_spans_removed(spark, rows, 200, group_limit=limit)
    )


def test_empty_input(spark):
    assert_spans_removed(spark, [], 200)


def test_query_matches_brute_force(spark):
    rows = to_tuples(read_shared_table("documents", "doc_id", "text"))
    assert collect_sorted(
        queries.remove_repeated_passages(spark, data_folder("sf0.01"))
    ) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, kept_bytes, starts, _ in sorted(
            brute_force_remove_spans(rows, 200)
        )
    ]
