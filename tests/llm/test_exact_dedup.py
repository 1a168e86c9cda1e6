"""Test exact deduplication against a dict-based reference, and the Misra-Gries error bound."""

import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perkmill.llm import exact_dedup, queries, sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    lowered,
    read_shared_table,
    query_sorted_rows,
)
from tests.support import data_folder, collect_sorted, to_tuples

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "Hot text" if n % 3 else f"text {n % 100}") for n in range(600)),
    *[(600, "HOT TEXT")] * 3,
    *[(None, "no id at all")] * 300,
    *((700, "É"), (701, "é"), (702, "é "), (None, "é")),
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"a", b"a", b"b", b"c", b"d", b"e", b"f"]))
    )
)
def test_misra_gries_undercount_is_bounded(batches):
    arrow_batches = [
        pa.record_batch({"digest": pa.array(batch, pa.binary())}) for batch in batches
    ]
    summary = dict(
        to_tuples(pa.Table.from_batches(exact_dedup.misra_gries(2, arrow_batches)))
    )
    counts = Counter(digest for batch in batches for digest in batch)
    assert len(summary) <= 2
    assert all(
        n - counts.total() / 3 <= summary.get(key, 0) <= n for key, n in counts.items()
    )


@pytest.mark.parametrize(
    "counters", [1, 8, None], ids=["none heavy", "two heavy", "all heavy"]
)
def test_deduplication_keeps_one_row_with_largest_id(spark, counters):
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text in ROWS:
        ids_by_text[lowered(text)].append((doc_id,))
    for text, ids in ids_by_text.items():
        ids, digest = sort_rows(ids)[::-1], hashlib.sha256(text.encode()).digest()
        expected += [
            (*id_row, *ids[0], len(ids), not rank, digest)
            for rank, id_row in enumerate(ids)
        ]
    docs_df = documents(spark, ROWS)
    assert collect_sorted(
        exact_dedup.find_exact_duplicates(docs_df, counters)
    ) == sort_rows(expected)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df, counters)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (lowered(text), doc_id)
        for doc_id, text in collect_sorted(deduplicated_df, "doc_id", "text")
    ) == sorted((text, *sort_rows(ids)[-1]) for text, ids in ids_by_text.items())


def test_heavy_hitter_is_detected_and_counted_exactly(spark):
    digest = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    columns = {
        "doc_id": F.col("id"),
        "row_no": F.col("id"),
        "digest": digest.cast("binary"),
    }
    digests_df = spark.range(0, 90_000, 1, 6).withColumns(columns)
    heavy_hitters_df = exact_dedup.resolve_heavy_hitters(digests_df, counters=10)
    assert collect_sorted(
        heavy_hitters_df, "digest", "winner.doc_id", "group_size"
    ) == [(b"hot", 89_997, 30_000)]


def test_handles_empty_table(spark):
    assert collect_sorted(exact_dedup.find_exact_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark):
    result = collect_sorted(
        queries.group_exact_duplicates(spark, data_folder("sf0.01"))
    )
    assert result == query_sorted_rows(
        sql.EXACT_DUPLICATES_SQL, documents=read_shared_table("documents")
    )
