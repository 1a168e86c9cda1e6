"""Test near-duplicate detection against an all-pairs comparison, and check sketch properties."""

from itertools import combinations

import numpy as np
import pytest

from perkmill.llm import near_dedup, queries
from perkmill.llm.arrays import bounds_from_sizes
from perkmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from perkmill.llm.sketches import SimilarityConfig, fast_similarity_sketches
from perkmill.llm.words import mix64
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    random_text,
    words_of,
)
from tests.support import data_folder, collect_sorted, to_tuples


def make_edge_case_texts():
    """Return borderline duplicates, a transitive chain, shared passages and exact 80% matches."""
    base = random_text("base", 100)
    passage = random_text("passage", 80)
    chain = [random_text("chain", 100)]
    for step in range(25):
        chain.append(replace_words(chain[-1], step, 2))
    letters = "a b c d e f g h i j k l".split()
    return [
        *(replace_words(base, seed, 1 + seed % 7) for seed in range(90)),
        *chain,
        *(f"{passage} {random_text(seed, 2 + seed)}" for seed in range(40)),
        *(" ".join(letters[:size]) for size in (5, 6, 9, 12)),
        *("go ba go", "BA go\nba", base, base.upper()),
    ]


ROWS = [
    *enumerate(make_edge_case_texts()),
    *EDGE_CASE_ROWS,
    (None, random_text("chain", 100)),
    (-2, ""),
]


def brute_force_near_duplicates(rows, width):
    shingle_sets = [corpus.make_shingles(words_of(text), width) for _, text in rows]
    components = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if min_size and 5 * min_size >= 4 * max_size:
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 100 * overlap >= 80 * (min_size + max_size - overlap):
                components = [
                    components[i] if c == components[j] else c for c in components
                ]
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        ids = [
            n for (n, _), c in zip(rows, components) if c == component and n is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


@pytest.mark.parametrize("unit", [1, 10, 400])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(unit):
    n_pairs, sketch_size = 200, 128
    starts = (np.arange(n_pairs)[:, None] * 10 * unit + [0, unit]).ravel()
    hashes = mix64((starts[:, None] + np.arange(2 * unit)).ravel())
    sketches = fast_similarity_sketches(
        hashes, bounds_from_sizes([2 * unit] * 2 * n_pairs), sketch_size
    )
    assert (sketches >> 48 < 2 * sketch_size).all()
    estimates = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() < 1.1 * np.sqrt(2 / 9 / sketch_size)


def test_union_sketch_is_elementwise_minimum():
    hashes = mix64(np.r_[0:1, 1:300, 0:300])
    left, right, union = fast_similarity_sketches(
        hashes, bounds_from_sizes([1, 299, 300]), 64
    )
    assert union.tolist() == np.minimum(left, right).tolist()


@pytest.mark.parametrize(("width", "block_size"), [(2, 256), (2, 4), (5, 16)])
def test_connected_components_match_brute_force(
    spark, with_its_siblings, width, block_size
):
    def check(width, block_size):
        result = find_near_duplicates(
            documents(spark, ROWS), SimilarityConfig(width), block_size
        )
        assert collect_sorted(result) == sort_rows(
            brute_force_near_duplicates(ROWS, width)
        )

    with_its_siblings(check)


def test_keeps_one_row_per_component_with_all_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row
        for row, (*_, is_kept) in zip(ROWS, brute_force_near_duplicates(ROWS, 5))
        if is_kept
    }
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_large_cluster_shuffles_few_rows_per_document(spark, monkeypatch):
    row_counts = []
    original_map_groups = near_dedup.map_groups

    def spy_map_groups(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(near_dedup, "map_groups", spy_map_groups)
    base = random_text("hot", 200)
    rows = [(doc_id, replace_words(base, doc_id, 2)) for doc_id in range(3_000)]
    result = find_near_duplicates(documents(spark, rows), block_size=64)
    assert collect_sorted(result.groupBy("component_id").count()) == [(0, 3_000)]
    assert sum(row_counts) < 2 * len(rows)


def test_empty_input(spark):
    assert collect_sorted(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark):
    expected = brute_force_near_duplicates(
        to_tuples(corpus.read_shared_table("documents", "doc_id", "text")), 2
    )
    assert collect_sorted(
        queries.group_near_duplicates(spark, data_folder("sf0.01"))
    ) == sorted(expected)
