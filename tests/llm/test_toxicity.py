"""Test ordinal regression on data with known parameters and severity grading on held-out texts."""

import random

import numpy as np
import pytest

from perkmill.llm import queries
from perkmill.llm.ordinal import SparseRows, fit_ordinal, grade_probabilities
from perkmill.llm.tables import read_corpus_table, read_severity_labels
from perkmill.llm.toxicity import drop_toxic, fit_severity_model, grade_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.support import data_folder, make_df, collect_sorted

# Synthetic insults, keyed by the severity grade of the texts that contain them.
INSULTS = {
    0: [],
    1: ["twerpish", "noodge"],
    2: ["scuzzwad", "vrelt"],
    5: ["xharrow", "wrathogg"],
}
LABEL_SCHEMA = "doc_id bigint, grade int"


def make_graded_rows(doc_ids):
    for doc_id in doc_ids:
        grade = [0, 0, 0, 1, 2, 5][doc_id % 6]
        insults = random.Random(doc_id).choices(INSULTS[grade], k=3) if grade else []
        yield doc_id, f"{random_text(doc_id, 60)} {'! '.join(insults).upper()}", grade


@pytest.fixture(scope="module")
def model(spark):
    rows = list(make_graded_rows(range(600)))
    labels = [(doc_id, grade) for doc_id, _, grade in rows]
    labels += [(None, 5), (0, None), (-1, 5), (5, 0), (10**6, 1), *labels[:9]]
    docs = documents(spark, [*(row[:2] for row in rows), *EDGE_CASE_ROWS])
    return fit_severity_model(docs, make_df(spark, LABEL_SCHEMA, labels))


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng, n_samples = np.random.default_rng(1), 30_000
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-0.5, 1.0, 3.0])
    entries = rng.integers(4, size=2 * n_samples), rng.uniform(0, 2, 2 * n_samples)
    features = SparseRows(*entries, 2 * np.arange(n_samples + 1))
    grades = np.searchsorted(
        thresholds, features.scores(weights) + rng.logistic(size=n_samples)
    )
    fitted = fit_ordinal(features, grades, 4, ridge=0.01)
    assert fitted == (
        pytest.approx(weights, abs=0.08),
        pytest.approx(thresholds, abs=0.12),
    )
    mean_probs = grade_probabilities(features.scores(fitted[0]), fitted[1]).mean(axis=0)
    assert mean_probs == pytest.approx(np.bincount(grades) / n_samples, abs=0.005)


def test_classifies_held_out_texts_into_four_grades(spark, model):
    rows = list(make_graded_rows(range(1_000, 1_120)))
    result = collect_sorted(
        grade_documents(documents(spark, [row[:2] for row in rows]), model)
    )
    assert len(model.thresholds) == 3
    for (_, mean_grade, grade, probability, toxic), (*_, label) in zip(
        result, rows, strict=True
    ):
        assert (grade, toxic, probability > 0.5) == (label, label > 0, label > 0)
        assert mean_grade == pytest.approx(label, abs=0.3)


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, "Vrelt, vrelt and scuzzwad")])
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert len(collect_sorted(grade_documents(docs, model))) == len(EDGE_CASE_ROWS) + 1
    assert collect_sorted(grade_documents(documents(spark, []), model)) == []


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)])
def test_prediction_is_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs = documents(spark, [(1, "some words"), (2, None)])
    result = grade_documents(
        docs, fit_severity_model(docs, make_df(spark, LABEL_SCHEMA, labels))
    )
    assert collect_sorted(result) == [
        (n, grade, grade, grade > 0, grade > 0) for n in (1, 2)
    ]


def test_detects_toxicity_in_language_with_three_positive_labels(spark):
    def make_common_language_row(doc_id):
        return doc_id, f"{random_text(doc_id, 40)} {INSULTS[2][0] * (doc_id % 10 == 0)}"

    def make_rare_language_row(doc_id):
        words = random_text(doc_id, 40, "qa wo ce ty zu vi")
        return doc_id, f"{words} {INSULTS[5][0] * (doc_id % 10 == 0)}"

    rows = [
        *map(make_common_language_row, range(370)),
        *map(make_rare_language_row, range(370, 400)),
    ]
    labels = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 10 == 0)) for doc_id, _ in rows]
    )
    model = fit_severity_model(documents(spark, rows), labels)
    held_out = range(1_000, 1_050)
    result = grade_documents(
        documents(spark, list(map(make_rare_language_row, held_out))), model
    )
    assert collect_sorted(result, "doc_id", "toxic") == [
        (n, n % 10 == 0) for n in held_out
    ]


def test_held_out_recall_and_false_positive_rate_on_shared_corpus(spark):
    folder = data_folder("sf0.1")
    docs = read_corpus_table(spark, folder, "documents")
    labels = read_severity_labels(spark, folder)
    model = fit_severity_model(docs, labels.filter("doc_id % 4 > 0"))
    held_out = labels.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "grade > 0 AS truth"
    )
    predictions_df = grade_documents(docs, model).join(held_out, "doc_id")
    y_true, y_pred = np.array(collect_sorted(predictions_df, "truth", "toxic")).T
    assert y_pred[y_true].mean() > 0.9
    assert y_pred[~y_true].mean() < 0.005


def test_query_grades_every_document(spark):
    result = collect_sorted(
        queries.grade_toxicity(spark, data_folder("sf0.01")), "doc_id", "toxic"
    )
    assert [doc_id for doc_id, _ in result] == list(range(1_000))
    assert 50 < sum(toxic for _, toxic in result) < 150
