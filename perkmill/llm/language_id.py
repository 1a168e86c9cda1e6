"""Word-level language identification with a linear-chain conditional random field (CRF).

Each line of a text is one sequence. A word's features are its prefixes and suffixes, its byte
n-grams and its membership in each language's lexicon. Learned transitions resolve ambiguous words
from their neighbours, while a run of foreign words still gets its own label. Training needs only
document-level labels: code-switched sequences are synthesised from spans of different documents.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.llm.arrays import (
    bounds_from_sizes,
    to_list_array,
    owners,
    concat_ranges,
    to_struct_array,
    segment_sums,
    segment_value_counts,
    unpack_strings,
)
from perkmill.llm.chains import forward_backward
from perkmill.llm.tasks import BATCH_BYTES, MIB, lot, apply_text_udf
from perkmill.llm.words import Words, hash_strings, mix64, split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_AFFIX_BYTES = (1, 2, 3, 4, 5)
_NGRAM_BYTES = (1, 2, 3, 4)
_MIN_LEXICON_DOCUMENTS = 3
_CHAIN_WORDS = 32
_MAX_RUN_WORDS = 40
_RUNS_PER_STEP = 200
_LEARNING_RATE = 0.1
_LABELS_SCHEMA = "lang string, score double, runs array<struct<lang: string, first_word: int, words: int>>"


class LanguageTagger:
    """A CRF language tagger. The weights cover hashed features, followed by lexicon features."""

    def __init__(self, languages: list[str], words: Words, labels: np.ndarray) -> None:
        """Initialise zero weights and a lexicon per language from words in several of its texts."""
        self.languages = languages
        n_languages = len(languages)
        self.weights = np.zeros(
            (n_languages, (1 << _FEATURE_BITS) + n_languages), np.float32
        )
        self.transitions = np.zeros((n_languages, n_languages))
        codes, _, bounds = segment_value_counts(words.codes, words.bounds)
        doc_counts = np.zeros((len(words.vocabulary), n_languages), np.int32)
        np.add.at(doc_counts, (codes, labels[owners(bounds)]), 1)
        in_lexicon = doc_counts >= _MIN_LEXICON_DOCUMENTS
        in_any_lexicon = in_lexicon.any(axis=1)
        self._lexicon = pd.Index(hash_strings(words.vocabulary)[in_any_lexicon])
        self._listed = np.pad(in_lexicon[in_any_lexicon], ((0, 1), (0, 0)))

    def train(self, words: Words, labels: np.ndarray, steps: int) -> None:
        """Maximise the log likelihood with AdaGrad, sampling new synthetic sequences each step."""
        rng = np.random.default_rng(0)
        parameters = self.weights, self.transitions
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for _ in range(steps):
            text_indices = rng.integers(len(labels), size=_RUNS_PER_STEP)
            sizes = np.diff(words.bounds)[text_indices]
            lengths = np.minimum(
                rng.integers(1, _MAX_RUN_WORDS + 1, len(text_indices)), sizes
            )
            starts = words.bounds[text_indices] + rng.integers(sizes - lengths + 1)
            unique_codes, codes = np.unique(
                words.codes[concat_ranges(starts, lengths)], return_inverse=True
            )
            bounds = np.append(np.arange(0, len(codes), _CHAIN_WORDS), len(codes))
            sequences = Words(words.vocabulary.take(unique_codes), codes, bounds)
            gradients = self.gradients(
                sequences, np.repeat(labels[text_indices], lengths)
            )
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)

    def gradients(
        self, sequences: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients (observed - expected) for the weights and transitions."""
        features = list(self._features(sequences.vocabulary))
        probabilities, expected = self._infer(sequences, features)
        residuals = np.zeros((len(sequences.vocabulary), len(self.languages)))
        np.add.at(
            residuals,
            sequences.codes,
            np.eye(len(self.languages))[labels] - probabilities,
        )
        feature_ids = np.concatenate([ids for ids, _ in features])
        word_indices = np.concatenate([owners(bounds) for _, bounds in features])
        weight_grad = [
            np.bincount(feature_ids, residual[word_indices], self.weights.shape[1])
            for residual in residuals.T
        ]
        non_initial = np.setdiff1d(np.arange(len(labels)), sequences.bounds)
        observed = np.zeros_like(expected)
        np.add.at(observed, (labels[non_initial - 1], labels[non_initial]), 1)
        return np.array(weight_grad, np.float32), observed - expected

    def tag(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language, its score and the same-language word runs of each text."""
        lines = pc.split_pattern(texts, "\n")
        sequences = split_words(lines.flatten())
        bounds = sequences.bounds[lines.offsets.to_numpy()]
        probabilities, _ = self._infer(sequences, self._features(sequences.vocabulary))
        has_letter = pc.match_substring_regex(
            sequences.vocabulary.view(pa.string()), r"\pL"
        )
        vote_mask = has_letter.to_numpy(zero_copy_only=False)[sequences.codes]
        votes = segment_sums(probabilities.T * vote_mask, bounds)
        total_votes = votes.sum(axis=0)
        language_names = pa.array([*self.languages, UNDETERMINED])
        labels = probabilities.argmax(axis=1)
        run_offsets = np.union1d(bounds, np.flatnonzero(np.diff(labels)) + 1)
        run_bounds = np.searchsorted(run_offsets, bounds)
        runs = to_struct_array(
            lang=language_names.take(labels[run_offsets[:-1]]),
            first_word=(run_offsets[:-1] - bounds[owners(run_bounds)]).astype(np.int32),
            words=np.diff(run_offsets).astype(np.int32),
        )
        is_determined = total_votes > 0
        return to_struct_array(
            lang=language_names.take(
                np.where(is_determined, votes.argmax(axis=0), len(self.languages))
            ),
            score=votes.max(axis=0) / np.where(is_determined, total_votes, 1),
            runs=to_list_array(
                runs.filter(is_determined[owners(run_bounds)]),
                bounds_from_sizes(np.diff(run_bounds) * is_determined),
            ),
        )

    def _infer(self, sequences: Words, features) -> tuple[np.ndarray, np.ndarray]:
        scores = sum(
            segment_sums(self.weights.take(ids, axis=1), bounds)
            for ids, bounds in features
        )
        emissions = scores.take(sequences.codes, axis=1).T
        return forward_backward(emissions, self.transitions, sequences.bounds)

    def _features(
        self, vocabulary: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the feature ids and per-word bounds for each feature type."""
        data, bounds = unpack_strings(vocabulary)
        sizes = np.diff(bounds)
        padded = np.pad(data, (0, 8))
        byte_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

        def hash_features(
            feature_type: int, starts: np.ndarray, length: int
        ) -> np.ndarray:
            keys = byte_windows[starts] << 64 - 8 * length | feature_type << 4 | length
            return (mix64(keys) >> 64 - _FEATURE_BITS).view(np.int64)

        for length in _AFFIX_BYTES:
            has_affix = sizes >= length
            prefixes = hash_features(0, bounds[:-1][has_affix], length)
            suffixes = hash_features(1, bounds[1:][has_affix] - length, length)
            yield np.column_stack((prefixes, suffixes)).ravel(), bounds_from_sizes(
                2 * has_affix
            )
        for length in _NGRAM_BYTES:
            counts = np.maximum(sizes - length + 1, 0)
            yield hash_features(
                2, concat_ranges(bounds[:-1], counts), length
            ), bounds_from_sizes(counts)
        in_lexicon = self._listed[self._lexicon.get_indexer(hash_strings(vocabulary))]
        yield (1 << _FEATURE_BITS) + np.nonzero(in_lexicon)[1], bounds_from_sizes(
            in_lexicon.sum(axis=1)
        )


def fit_language_tagger(
    docs: DataFrame, max_rows: int = 3_000, max_bytes: int = 8 * MIB, steps: int = 150
) -> LanguageTagger:
    """Train a tagger on the `text` and `lang` columns of a sample stratified by language.

    The sample holds whole texts and is capped at `max_rows` rows and `max_bytes` bytes, split into
    equal quotas per language. Rows with no language or no letters are skipped, as are texts larger
    than their language's byte quota. Duplicates count once.
    """
    sample = _sample_by_language(docs, max_rows, max_bytes).toArrow().sort_by("lot")
    labels = sample["lang"].combine_chunks()
    languages = pc.unique(labels).sort()
    labels = pc.index_in(labels, languages).to_numpy()
    words = split_words(sample["text"].combine_chunks())
    tagger = LanguageTagger(languages.to_pylist(), words, labels)
    if len(words.codes):
        tagger.train(words, labels, steps)
    return tagger


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Return `doc_id`, `lang`, `score` and `runs` for each input row, without a shuffle.

    `runs` covers every word as (lang, first_word, words); words are split on ASCII whitespace and
    indexed from zero. `lang` is the language with the largest expected share of the words that
    contain a letter, and `score` is that share. Ties go to the first language by name.

    A null text, a text with no letters, or a tagger fitted on no labelled rows gives `und`, a zero
    score and no runs. Ids are passed through, other columns are ignored, and empty input gives
    empty output.
    """
    return docs.select("doc_id", _predict_languages(tagger).alias("labels")).select(
        "doc_id", "labels.*"
    )


def _predict_languages(tagger: LanguageTagger) -> Column:
    if not tagger.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_LABELS_SCHEMA}>"
        )
    return apply_text_udf(
        tagger.tag, F.col("text"), _LABELS_SCHEMA, BATCH_BYTES // len(tagger.languages)
    )


def _sample_by_language(docs: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample the texts with the lowest hash values (`lot`) in each language.

    A prefilter limits the shuffle to a few times each language's quota. Duplicates hash to the same
    value, so the sampling fraction is based on the number of distinct texts.
    """
    labelled = docs.select("lang", "text").dropna()
    distinct_counts = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = distinct_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    row_quota, byte_quota = (
        limit // max(len(counts), 1) for limit in (max_rows, max_bytes)
    )
    count_by_lang = F.create_map(*(F.lit(value) for row in counts for value in row))
    fraction = 3 * row_quota / count_by_lang.cast("map<string, bigint>")[F.col("lang")]
    text_bytes = F.octet_length("text")
    window = Window.partitionBy("lang").orderBy("lot")
    within_quota = (F.row_number().over(window) <= row_quota) & (
        F.sum(text_bytes).over(window) <= byte_quota
    )
    return (
        labelled.withColumn("lot", lot("lang", "text"))
        .where(
            (F.col("lot") < fraction)
            & (text_bytes <= byte_quota)
            & F.col("text").rlike(r"\p{L}")
        )
        .distinct()
        .withColumn("fits", within_quota)
        .where("fits")
    )
