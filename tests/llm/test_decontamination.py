"""Test the containment search against a brute-force comparison of all item-document pairs."""

import re
from string import punctuation

import pytest
from pyspark.sql import functions as F

from perkmill.llm import queries
from perkmill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    random_text,
    make_shingles,
)
from tests.support import data_folder, executed_plan, make_df, collect_sorted, to_tuples

SIZES = (3, 5, 9, 14, 24, 33, 54, 70, 104, 300)
ITEMS = [
    *((size, random_text(("item", size), size, "qa wo ce ty zu vi")) for size in SIZES),
    *((1, None), (2, " ?! "), (None, "Été\xa0à zürich"), (4, "ONE"), (4, "ONE")),
]
TEXTS = [
    f"{random_text(size, 40 * num_edits)} {replace_words(item, num_edits, num_edits)}{suffix}"
    for size, item in ITEMS[: len(SIZES)]
    for num_edits in range(min(size, 6))
    for suffix in ("", f"%%% {random_text(num_edits, 300)}")
]
ROWS = [
    *enumerate(TEXTS),
    *EDGE_CASE_ROWS,
    (None, ITEMS[4][1].upper().replace(" ", ",\n")),
    (
        900,
        f"{random_text('haystack', 100_000)} {ITEMS[2][1]} {random_text('more', 100)} {ITEMS[5][1]}",
    ),
    (901, " ".join(ITEMS[3][1].split()[:12])),
    (902, " ".join(ITEMS[3][1].split()[:11])),
]


def benchmark(spark, items):
    return corpus.with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


def brute_force_contamination(rows, items):
    def tokenize(text):
        return corpus.words_of(re.sub(f"[{re.escape(punctuation)}]", " ", text or ""))

    tokenized_items = [(item_id, tokenize(text)) for item_id, text in set(items)]
    item_shingles = [
        (item_id, min(len(words), 5), make_shingles(words, 5))
        for item_id, words in tokenized_items
        if words
    ]
    for doc_id, text in rows:
        doc_shingles = {
            width: make_shingles(tokenize(text), width)
            for width in {item[1] for item in item_shingles}
        }
        scores = [
            (item_id, len(shingles & doc_shingles[width]) / len(shingles))
            for item_id, width, shingles in item_shingles
        ]
        matches = sort_rows(match for match in scores if match[1] >= 0.8)
        yield doc_id, [score for _, score in matches], [
            item_id for item_id, _ in matches
        ]


@pytest.mark.parametrize(
    "max_index_bytes", [10**6, 2_000], ids=["one shard", "several shards"]
)
def test_matches_brute_force_near_threshold_across_item_sizes(spark, max_index_bytes):
    docs_df = documents(spark, ROWS)
    items_df = benchmark(spark, ITEMS)
    expected = list(brute_force_contamination(ROWS, ITEMS))
    assert expected[-3:] == [(900, [1, 1], [9, 33]), (901, [0.8], [14]), (902, [], [])]
    result_df = find_contamination(docs_df, items_df, max_index_bytes=max_index_bytes)
    assert collect_sorted(
        result_df, "doc_id", "matches.containment", "matches.item_id"
    ) == sort_rows(expected)
    clean_df = drop_contaminated(docs_df, items_df, max_index_bytes=max_index_bytes)
    assert clean_df.columns == docs_df.columns
    expected_clean = [row for row, (_, scores, _) in zip(ROWS, expected) if not scores]
    assert collect_sorted(clean_df, "doc_id", "text") == sort_rows(expected_clean)


def test_large_benchmark_avoids_driver_collect_and_extra_scans(spark, monkeypatch):
    boilerplate = "which of the following statements about this text is true"
    items = [
        (n, f"{boilerplate} {random_text(('item', n), n % 9)}") for n in range(600)
    ]
    rows = [
        (1, boilerplate),
        (2, f"so {items[8][1]}"),
        (3, random_text("clean", 50)),
        (4, boilerplate),
    ]
    read_count = spark.sparkContext.accumulator(0)
    collected_dfs = []
    count_reads = F.udf(lambda text: read_count.add(1) or text).asNondeterministic()
    docs_df = documents(spark, rows).withColumn("text", count_reads("text"))
    to_arrow = type(docs_df).toArrow
    monkeypatch.setattr(
        type(docs_df), "toArrow", lambda df: collected_dfs.append(df) or to_arrow(df)
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, items), max_index_bytes=20_000
    )
    expected = sort_rows(brute_force_contamination(rows, items))
    assert (
        collect_sorted(result_df, "doc_id", "matches.containment", "matches.item_id")
        == expected
    )
    assert read_count.value <= 3 * len(rows)
    assert not any("text" in df.columns for df in collected_dfs)


def test_large_benchmark_handles_no_words_or_no_documents(spark):
    docs_df = documents(spark, [(1, "a")])
    wordless_items_df = benchmark(spark, [(1, None), (2, "?!")])
    assert collect_sorted(
        find_contamination(docs_df, wordless_items_df, max_index_bytes=100)
    ) == [(1, [])]
    empty_docs_df = documents(spark, [])
    items_df = benchmark(spark, ITEMS)
    assert (
        collect_sorted(
            find_contamination(empty_docs_df, items_df, max_index_bytes=2_000)
        )
        == []
    )


def test_handles_empty_tables(spark):
    assert (
        collect_sorted(
            find_contamination(documents(spark, []), benchmark(spark, ITEMS))
        )
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert collect_sorted(result_df) == [(1, [])]


def test_query_matches_brute_force_without_shuffle(spark):
    rows = to_tuples(corpus.read_shared_table("documents", "doc_id", "text"))
    result_df = queries.find_benchmark_contamination(spark, data_folder("sf0.01"))
    expected = sorted(
        brute_force_contamination(
            rows, to_tuples(corpus.read_shared_table("benchmark"))
        )
    )
    assert collect_sorted(result_df) == [
        (
            doc_id,
            bool(item_ids),
            len(item_ids),
            max(scores, default=0),
            ",".join(map(str, item_ids)),
        )
        for doc_id, scores, item_ids in expected
    ]
    assert any(item_ids for *_, item_ids in expected)
    assert "Exchange" not in executed_plan(result_df)
