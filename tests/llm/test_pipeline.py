"""Test the pipeline on a synthetic corpus with one injected case per stage."""

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from perkmill.llm.tasks import stored
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    random_text,
)
from tests.support import arrow_table, collect_sorted

BENCHMARK_ITEM = random_text("benchmark item", 30)
CLEAN = {doc_id: random_text(doc_id, 150) for doc_id in range(100)}
TOXIC = {
    doc_id: f"{random_text(doc_id, 90)} vrelt! vrelt, scuzzwad"
    for doc_id in range(100, 130)
}
PLANTED = {
    200: CLEAN[0].upper(),
    201: replace_words(CLEAN[1], 1, 1),
    202: f"{random_text(202, 500)} {BENCHMARK_ITEM}",
}
TEXTS = CLEAN | TOXIC | PLANTED


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(20, 125)]
    tables = {
        "documents": arrow_table("doc_id bigint, text string", TEXTS.items()),
        "labels": arrow_table("doc_id bigint, toxic int", labels),
        "benchmark": arrow_table("item_id bigint, text string", [(1, BENCHMARK_ITEM)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def test_filters_injected_cases_and_tokenizes_remaining_documents(spark, folder):
    result = collect_sorted(corpus_pipeline.run(spark, folder))
    assert [row[0] for row in result] == [*range(1, 100), 200]
    for doc_id, n_tokens, ids, decoded_hash in result:
        assert n_tokens == len(ids) > 150
        assert decoded_hash == hashlib.sha256(TEXTS[doc_id].encode()).hexdigest()


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_edge_cases_and_empty_input(
    spark, folder, with_its_siblings, name
):
    dropped_by_stage = {
        "exact_dedup": [(None, None), (-2, ""), (-5, "oNE"), EDGE_CASE_ROWS[8]],
        "near_dedup": [(-4, "One"), EDGE_CASE_ROWS[8]],
    }

    def check(name):
        stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
        docs = documents(spark, EDGE_CASE_ROWS)
        expected = list(EDGE_CASE_ROWS)
        for row in dropped_by_stage.get(name, []):
            expected.remove(row)
        result = stored(stage(spark, docs, folder))
        assert collect_sorted(result, "doc_id") == sort_rows(
            row[:1] for row in expected
        )
        if name != "bpe_encoding":
            assert result.dtypes == docs.dtypes
            assert collect_sorted(result, "doc_id", "text") == sort_rows(expected)
        assert collect_sorted(stored(stage(spark, documents(spark, []), folder))) == []

    with_its_siblings(check)
