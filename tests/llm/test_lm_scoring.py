"""Test lattice scores against brute-force segmentation and word-count scores against SQL."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from perkmill.llm import queries, sql
from perkmill.llm.lattice import PieceModel
from perkmill.llm.lm_scoring import fit_language_model, load_pieces, score_documents
from perkmill.llm.tables import PIECE_FILE, resolve_vocabulary_path
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    binary,
    documents,
    sort_rows,
    random_text,
    words_of,
)
from tests.support import data_folder, collect_sorted

SPELLINGS = (" ", " a", " ab", "a", "b", "ab", "ba", "aba", "é", " ba", "de", "fi")
PIECES = PieceModel(
    {piece.encode(): -1.5 - rank / 3 for rank, piece in enumerate(SPELLINGS)}
)


def enumerate_segmentations(suffix: bytes):
    if not suffix:
        yield ()
    for piece_id, piece in enumerate(PIECES.spellings):
        if suffix and suffix.startswith(piece):
            yield from (
                (piece_id, *tail)
                for tail in enumerate_segmentations(suffix[len(piece) :])
            )


def test_forward_backward_matches_brute_force():
    words = ["ababa", "é", "zab", "\n", "b"]
    counts = np.array([3, 1, 2, 5, 1])
    log_probs = []
    piece_counts = np.zeros(len(PIECES.weights))
    for word, count in zip(words, counts):
        paths = [list(path) for path in enumerate_segmentations(f" {word}".encode())]
        path_probs = [math.exp(PIECES.weights[path].sum()) for path in paths]
        log_probs.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            np.add.at(piece_counts, path, count * prob / sum(path_probs))
    assert PIECES.log_probabilities(binary(words)) == pytest.approx(log_probs)
    assert PIECES.expected_uses(binary(words), counts) == pytest.approx(piece_counts)


def test_long_word_is_scored_across_chunks_without_underflow():
    # No piece spans a `z`, so each additional repeat contributes the same amount.
    words = [binary(["zababa" * repeats]) for repeats in (1, 2, 30_001)]
    for metric in (
        PIECES.log_probabilities,
        lambda word: PIECES.expected_uses(word, np.ones(1)),
    ):
        once, twice, repeated = map(metric, words)
        assert repeated == pytest.approx(
            once + 30_000 * (twice - once), rel=1e-4, abs=1e-4
        )


@pytest.mark.parametrize("frequent_words", [0, 50])
def test_edge_case_scores_are_independent_of_frequent_word_limit(spark, frequent_words):
    train_rows = EDGE_CASE_ROWS[1:12]
    model = fit_language_model(documents(spark, train_rows), PIECES, 1, frequent_words)
    assert frequent_words / 10 <= len(model.frequent) <= frequent_words
    counts = Counter(
        token for _, text in train_rows for token in [*words_of(text), "\n"]
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        tokens = [*words_of(text), "\n"]
        baseline = sum(
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in tokens
        )
        score = model.pieces.log_probabilities(binary(tokens)).sum() / math.log(10)
        expected.append(
            (doc_id, len(tokens), sum(t in counts for t in tokens), baseline, score)
        )
    scored = collect_sorted(score_documents(documents(spark, EDGE_CASE_ROWS), model))
    for row, expected_row in zip(scored, sort_rows(expected), strict=True):
        assert row[:3] == expected_row[:3]
        assert row[3:] == pytest.approx(expected_row[3:], rel=1e-9)


def test_empty_input_preserves_vocabulary_weights(spark):
    model = fit_language_model(documents(spark, []), PIECES)
    assert model.pieces.weights == pytest.approx(PIECES.weights)
    assert collect_sorted(score_documents(documents(spark, []), model)) == []
    assert collect_sorted(score_documents(documents(spark, [(1, "ab")]), model))[0][
        :4
    ] == (1, 2, 0, 0)


def test_adaptation_favors_held_out_text_over_scrambled_words(spark):
    pieces = load_pieces(resolve_vocabulary_path(PIECE_FILE))
    train_df = documents(
        spark, [(doc_id, random_text(doc_id, 2_000)) for doc_id in range(30)]
    )
    adapted = fit_language_model(train_df, pieces).pieces
    assert adapted.spellings == pieces.spellings
    assert np.exp(adapted.weights).sum() == pytest.approx(1)
    held_out = random_text("held out", 200).split()
    scrambled = [
        "".join(random.Random(word).sample(word, len(word))) for word in held_out
    ]
    before, after = (
        model.log_probabilities(binary(held_out)).sum() for model in (pieces, adapted)
    )
    assert after > 0.7 * before
    assert adapted.log_probabilities(binary(scrambled)).sum() < 1.5 * after


def test_query_matches_reference_sql(spark):
    docs = corpus.read_shared_table("documents")
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in docs["doc_id"]]
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    expected = corpus.query_sorted_rows(
        sql.WORD_COUNT_SCORES_SQL, documents=docs, folds=folds
    )
    scored = collect_sorted(
        queries.score_document_likelihood(spark, data_folder("sf0.01"))
    )
    assert [row[:-1] for row in scored] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    assert all(-math.inf < row[-1] < 0 for row in scored)
