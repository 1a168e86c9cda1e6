"""Score document likelihood with a subword lattice model and a word-count baseline.

A low per-token likelihood usually indicates low-quality text. Texts are tokenized by splitting on
ASCII whitespace, lowercasing A-Z and appending one end token.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from perkmill.llm.arrays import to_list_array, to_struct_array, segment_sums
from perkmill.llm.lattice import END_TOKEN, PieceModel
from perkmill.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    materialize_with_row_ids,
    apply_text_udf,
    stored,
    to_utf8_bytes,
)
from perkmill.llm.words import Words, split_words
from perkmill.operators.joins import join_lookup

MAX_FREQUENT_WORD_BYTES = 32

_PARTIAL_SCORES_SCHEMA = "n_tokens bigint, score double, n_known bigint, log_counts double, other_words array<binary>"


@dataclass(frozen=True)
class LanguageModel:
    """Piece weights and training token counts, the latter split into `frequent` and the rest."""

    pieces: PieceModel
    frequent: pa.Table
    other_counts: DataFrame
    n_tokens: int
    n_distinct: int


def load_pieces(path: str) -> PieceModel:
    """Load the pieces and scores of a SentencePiece vocabulary.

    Unigram scores are log probabilities. BPE scores are integer ranks, which are converted to
    probabilities using Zipf's law.
    """
    vocabulary = SentencePieceProcessor(model_file=path)
    special_checks = (vocabulary.is_control, vocabulary.is_unknown, vocabulary.is_byte)
    scores = {
        vocabulary.id_to_piece(piece_id)
        .replace("▁", " ")
        .encode(): vocabulary.get_score(piece_id)
        for piece_id in range(len(vocabulary))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        ranked = sorted(scores, key=scores.get, reverse=True)
        scores = {piece: -math.log(rank) for rank, piece in enumerate(ranked, 1)}
    return PieceModel(scores)


def fit_language_model(
    docs: DataFrame,
    pieces: PieceModel,
    n_iterations: int = 2,
    max_frequent_words: int = 1 << 18,
) -> LanguageModel:
    """Count the tokens in the corpus and fit the piece weights to them.

    Each iteration is an expectation-maximisation step over the distinct words, with the original
    scores as the prior. With zero iterations or empty input, those scores are used unchanged. The
    set of pieces is fixed. Null texts are treated as empty, and duplicate rows are all counted.
    """
    partial_counts = map_batches(
        docs.select(to_utf8_bytes(F.col("text"))),
        _count_tokens,
        "word binary, n bigint",
    )
    counts = stored(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_tokens, n_distinct, min_frequent_count = _compute_token_stats(
        counts, max_frequent_words
    )
    is_frequent = (F.col("n") >= min_frequent_count) & (
        F.length("word") <= MAX_FREQUENT_WORD_BYTES
    )
    prior = np.exp(pieces.weights) * len(pieces.weights)
    for _ in range(n_iterations):
        pieces = _reestimate_weights(pieces, counts, prior)
    frequent = counts.filter(is_frequent).toArrow()
    return LanguageModel(
        pieces, frequent, counts.filter(~is_frequent), n_tokens, n_distinct
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the text's log10 probability, marginalised over all segmentations into pieces.
    `base_score` is its log10 probability under add-one smoothed token counts, and `n_known` is the
    number of its tokens seen in training. Frequent words would skew a join, so they are looked up
    within each task. All other words are joined to their counts.

    A null or blank text has only the end token. Ids are passed through, so null or duplicate ids do
    not affect the scores. Other columns are ignored, and empty input gives empty output.
    """
    score_batch = partial(_score_texts, model.pieces, model.frequent)
    scores = apply_text_udf(
        score_batch, F.col("text"), _PARTIAL_SCORES_SCHEMA, BATCH_BYTES
    )
    partial_scores = materialize_with_row_ids(
        docs.select("doc_id", scores.alias("s")).select("doc_id", "s.*"), "row"
    )
    other_words = partial_scores.select("row", F.explode("other_words").alias("word"))
    other_scores = (
        join_lookup(other_words, model.other_counts, "word", "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("more_logs"),
        )
    )
    log_normalizer = F.col("n_tokens") * math.log10(
        model.n_tokens + model.n_distinct + 1
    )
    return partial_scores.join(other_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        (F.col("log_counts") + F.zeroifnull("more_logs") - log_normalizer).alias(
            "base_score"
        ),
        "score",
    )


def _compute_token_stats(
    counts: DataFrame, max_frequent_words: int
) -> tuple[int, int, int]:
    """Return the total token count, the distinct token count and the frequent-word threshold.

    At most `max_frequent_words` words reach the threshold. The values come from a log-scale
    histogram with four bins per doubling of the count, so at most 256 rows are collected.
    """
    bins = (
        counts.groupBy(F.floor(4 * F.log2("n")))
        .agg(
            F.min("n").alias("least"),
            F.count("*").alias("words"),
            F.sum("n").alias("tokens"),
        )
        .collect()
    )
    n_tokens = sum(row.tokens for row in bins)
    n_distinct, min_frequent_count = 0, n_tokens + 1
    for row in sorted(bins, reverse=True):
        n_distinct += row.words
        if n_distinct <= max_frequent_words:
            min_frequent_count = row.least
    return n_tokens, n_distinct, min_frequent_count


def _reestimate_weights(
    pieces: PieceModel, counts: DataFrame, prior: np.ndarray
) -> PieceModel:
    def compute_expected_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(pieces.weights))
        for batch in batches:
            piece_counts += pieces.expected_uses(batch["word"], batch["n"].to_numpy())
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    expected_counts = map_batches(
        counts, compute_expected_counts, "piece bigint, uses double"
    )
    totals = expected_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    smoothed = prior.copy()
    smoothed[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    updated_model = copy.copy(pieces)
    updated_model.weights = np.log(smoothed / smoothed.sum())
    return updated_model


def _tokenize(texts: pa.Array) -> Words:
    vocabulary, codes, bounds = split_words(texts)
    return Words(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN])]),
        np.insert(codes, bounds[1:], len(vocabulary)),
        bounds + np.arange(len(bounds)),
    )


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = _tokenize(batch[0])
        yield pa.record_batch(
            {"word": tokens.vocabulary, "n": np.bincount(tokens.codes)}
        )


def _score_texts(pieces: PieceModel, frequent: pa.Table, texts: pa.Array) -> pa.Array:
    vocabulary, codes, bounds = _tokenize(texts)
    counts = (
        frequent["n"]
        .take(pc.index_in(vocabulary, frequent["word"]))
        .fill_null(0)
        .to_numpy()
    )
    other_positions = np.flatnonzero((counts == 0)[codes])
    other_bounds = np.searchsorted(other_positions, bounds)
    return to_struct_array(
        n_tokens=np.diff(bounds),
        score=segment_sums(pieces.log_probabilities(vocabulary)[codes], bounds)
        / math.log(10),
        n_known=np.diff(bounds - other_bounds),
        log_counts=segment_sums(np.log10(counts + 1)[codes], bounds),
        other_words=to_list_array(
            vocabulary.take(codes[other_positions]), other_bounds
        ),
    )
