"""Test CRF inference against brute-force enumeration, and language ID accuracy on held-out text."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from perkmill.llm import queries
from perkmill.llm.chains import forward_backward
from perkmill.llm.language_id import fit_language_tagger, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    binary,
    documents,
    random_text,
    read_shared_table,
)
from tests.support import data_folder, collect_sorted, to_tuples

# Three synthetic languages that share two syllables.
SYLLABLES = {
    "ba": "ba de fi go ku la me ni po ru",
    "ze": "zä scho tür wei ich la me",
    "ки": "ки то ву ща ре la me",
}


def make_labelled_documents(spark, rows):
    return documents(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def tagger(spark):
    doc_counts = {"ba": 900, "ze": 60, "ки": 15}
    rows = [
        (n, random_text(n, 80, SYLLABLES[lang]), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    rows += [
        (None, None, "none"),
        (1, "123 !", "digits"),
        (2, "unlabelled", None),
        *rows[:1] * 500,
    ]
    return fit_language_tagger(
        make_labelled_documents(spark, rows), max_rows=90, steps=40
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(0, 2, (11, 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        positions = np.arange(start, end)
        weights = [
            np.exp(scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum())
            for p in paths
        ]
        for path, probability in zip(paths, weights / np.sum(weights)):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    result = forward_backward(scores, transitions, bounds)
    assert result == (pytest.approx(marginals), pytest.approx(transition_counts))


def test_learns_rare_languages_and_favours_self_transitions(tagger):
    assert tagger.languages == list(SYLLABLES)
    assert tagger.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_duplicates_do_not_dominate_training_sample(spark):
    rows = [
        (n, random_text(n, 80, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(10)
    ]
    rows += [(1, "404", "ки"), (2, None, "ze")] * 20_000
    tagger = fit_language_tagger(
        make_labelled_documents(spark, rows), max_rows=30, steps=40
    )
    held_out_texts = [
        random_text("unseen", 20, syllables) for syllables in SYLLABLES.values()
    ]
    assert tagger.tag(binary(held_out_texts)).field("lang").to_pylist() == list(
        SYLLABLES
    )


def test_tags_code_switched_text_per_word(tagger):
    spans = [("ba", 30), ("ze", 12), ("ки", 9), ("ba", 20), ("ки", 15)]
    texts = [
        " ".join(random_text((n, span), span[1], SYLLABLES[span[0]]) for span in spans)
        for n in range(20)
    ]
    true_labels = np.array(
        [lang for lang, num_words in spans for _ in range(num_words)]
    )
    predictions = tagger.tag(binary(texts)).to_pylist()
    predicted_labels = [
        [run["lang"] for run in pred["runs"] for _ in range(run["words"])]
        for pred in predictions
    ]
    assert np.mean(predicted_labels == true_labels) > 0.97
    assert all(
        pred["lang"] == "ba" and abs(pred["score"] - 50 / 86) < 0.08
        for pred in predictions
    )


def test_ambiguous_word_is_tagged_from_context(tagger):
    texts = [f"{word} {word} lame {word} {word}" for word in ("türwei", "кито")]
    runs = tagger.tag(binary(texts)).field("runs").to_pylist()
    assert runs == [
        [{"lang": lang, "first_word": 0, "words": 5}] for lang in ("ze", "ки")
    ]


def test_handles_edge_case_rows(spark, tagger):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 🚴 …")]
    result = collect_sorted(
        identify_languages(documents(spark, rows), tagger), "doc_id", "lang", "score"
    )
    assert len(result) == len(rows)
    undetermined = [(doc_id, score) for doc_id, lang, score in result if lang == "und"]
    assert undetermined == [(doc_id, 0) for doc_id in (None, -3, -2, -1, 1)]
    assert {lang for doc_id, lang, _ in result if doc_id in (-7, -8, -(2**63))} == {
        "ba"
    }
    assert all(0 <= score <= 1 for *_, score in result)
    assert tagger.tag(binary([None, "7"])).field("runs").to_pylist() == [[], []]


def test_handles_empty_tables(spark, tagger):
    assert collect_sorted(identify_languages(documents(spark, []), tagger)) == []
    untrained_tagger = fit_language_tagger(make_labelled_documents(spark, []))
    result_df = identify_languages(documents(spark, [(1, "ba")]), untrained_tagger)
    assert collect_sorted(result_df) == [(1, "und", 0, [])]


def test_query_accuracy_on_held_out_documents(spark):
    true_labels = dict(to_tuples(read_shared_table("documents", "doc_id", "lang")))
    result = collect_sorted(
        queries.detect_document_languages(spark, data_folder("sf0.01"))
    )
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(true_labels)
    ]
    assert [row[:2] for row in result] == expected_split
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, *_ in result
                if held_out
            ]
        )
        > 0.97
    )
