"""Score document toxicity using ordinal regression on sparse word features.

Terms are words and their stems, split on ASCII whitespace and punctuation, with A-Z lowercased.
Spark counts the terms in the labelled documents and selects those associated with higher grades as
features (`cues`). The regression (see `ordinal`) then fits a weight per feature, applying stronger
regularization to features with weaker evidence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.llm.arrays import (
    bounds_from_sizes,
    to_list_array,
    owners,
    to_struct_array,
    segment_value_counts,
)
from perkmill.llm.ordinal import SparseRows, fit_ordinal, grade_probabilities
from perkmill.llm.tasks import (
    Batches,
    bounded_sample,
    map_batches,
    apply_text_udf,
    stored,
    to_utf8_bytes,
)
from perkmill.llm.words import PUNCTUATION_TRANSLATION, Words, hash_strings, split_words

# Features at or above this likelihood ratio statistic (p of about 1e-5) are not scaled down.
EVIDENCE_SATURATION = 18.0

_STEM_BYTES = (4, 5, 6)
_FEATURES_TYPE = "array<struct<feature: int, value: float>>"
_SEVERITY_SCHEMA = "expected_severity double, grade int, toxic_probability double"


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: feature weights, the grades seen in training and their thresholds."""

    cues: pd.Index
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's mean grade, median grade and probability of a grade above zero."""
        scores = _build_feature_matrix(self.cues, texts).scores(self.weights)
        probabilities = grade_probabilities(scores, self.thresholds)
        return to_struct_array(
            expected_severity=probabilities @ self.grades,
            grade=self.grades[np.searchsorted(self.thresholds, scores)].astype(
                np.int32
            ),
            toxic_probability=np.clip(probabilities @ (self.grades > 0), 0, 1),
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_features: int = 4_096,
    l2_penalty: float = 0.01,
) -> SeverityModel:
    """Fit a model on `labels` (`doc_id`, `grade`), where 0 is non-toxic and higher is more severe.

    Training samples at most `max_rows` labelled ids, each with its full text. Only their counts
    for at most `max_features` terms are collected to the driver. Null texts and labels with a null
    id or grade are dropped. Duplicate ids resolve to their highest grade and their last text in
    byte order. With no labels, the model predicts every document as non-toxic.
    """
    valid_labels = labels.select("doc_id", F.col("grade").cast("int")).dropna()
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade")), max_rows
    )
    sample = stored(
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max(to_utf8_bytes(F.col("text"))).alias("text"))
    )
    feature_terms, llr = _select_features(sample, max_features)
    features = apply_text_udf(
        partial(_build_feature_lists, feature_terms), F.col("text"), _FEATURES_TYPE
    )
    table = (
        sample.select("doc_id", "grade", features.alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = table["row"].combine_chunks()
    matrix = SparseRows(
        *(field.to_numpy() for field in feature_lists.flatten().flatten()),
        bounds_from_sizes(feature_lists.value_lengths().to_numpy()),
    )
    grades, ranks = np.unique(table["grade"].to_numpy(), return_inverse=True)
    # Downscaling raises a feature's effective L2 penalty. With a uniform one, noise terms dominate.
    feature_scales = np.minimum(llr / EVIDENCE_SATURATION, 1) ** 2
    scaled_matrix = matrix._replace(
        values=matrix.values * feature_scales[matrix.features]
    )
    weights, thresholds = fit_ordinal(
        scaled_matrix, ranks, len(feature_terms), l2_penalty
    )
    return SeverityModel(
        feature_terms,
        weights * feature_scales,
        grades if len(grades) else np.zeros(1),
        thresholds,
    )


def grade_documents(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `expected_severity`, `grade`, `toxic_probability` and `toxic` for each row.

    `grade` is the median predicted grade, with ties going to the lower one. A document is `toxic`
    when the probability of a grade above zero exceeds `threshold`. No shuffle is required.

    Null or blank text is scored like any text with no matching features. Ids are passed through,
    other columns are ignored, and empty input produces empty output.
    """
    predictions = docs.select("doc_id", _predict_severity(model).alias("s")).select(
        "doc_id", "s.*"
    )
    return predictions.withColumn("toxic", F.col("toxic_probability") > threshold)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `grade_documents` classifies as toxic, preserving all columns."""
    return docs.where(_predict_severity(model)["toxic_probability"] <= threshold)


def _predict_severity(model: SeverityModel) -> Column:
    return apply_text_udf(model.predict, F.col("text"), _SEVERITY_SCHEMA)


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Select the terms most significantly overrepresented in toxic documents, adjusting for length.

    Returns the terms and their Dunning log-likelihood ratios (LLR), using the toxic documents'
    share of all terms as the baseline. Weak terms are included, since a language with few labels
    has no strong ones.
    """
    texts = sample.select("text", (F.col("grade") > 0).alias("is_toxic"))
    term_counts = stored(
        map_batches(texts, _count_terms, "term bigint, toxic bigint, total bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    base_rate = term_counts.agg(F.sum("toxic") / F.sum("total")).first()[0]
    if base_rate in (None, 0, 1):
        return pd.Index([], np.int64), np.zeros(0)
    toxic, total = F.col("toxic"), F.col("total")

    def llr_component(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    llr = llr_component(toxic, total * base_rate) + llr_component(
        total - toxic, total * (1 - base_rate)
    )
    candidates = term_counts.where(toxic > total * base_rate).select(
        "term", llr.alias("evidence")
    )
    top_terms = (
        candidates.orderBy(F.desc("evidence"), "term").limit(max_features).toArrow()
    )
    return pd.Index(top_terms["term"].to_numpy()), top_terms["evidence"].to_numpy()


def _terms(words: Words) -> np.ndarray:
    """Return one row per distinct word with the hashes of the word and its stems."""
    stems = [pc.binary_slice(words.vocabulary, 0, length) for length in _STEM_BYTES]
    term_groups = enumerate([words.vocabulary, *stems])
    return np.column_stack(
        [hash_strings(terms) + salt for salt, terms in term_groups]
    ).view(np.int64)


def _count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"], PUNCTUATION_TRANSLATION)
        is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
        for hashes in _terms(words).T:
            terms, word_to_term = np.unique(hashes, return_inverse=True)
            doc_terms, _, bounds = segment_value_counts(
                word_to_term.astype(np.int32)[words.codes], words.bounds
            )
            toxic_counts = np.bincount(
                doc_terms[is_toxic[owners(bounds)]], minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "total": np.bincount(doc_terms)}
            )


def _build_feature_matrix(cues: pd.Index, texts: pa.Array) -> SparseRows:
    """Build a sparse feature matrix with values sqrt(term count / sqrt(text length in words))."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    terms = _terms(words)
    word_to_features = cues.get_indexer(terms.ravel()).reshape(terms.shape)
    match_idx = np.flatnonzero((word_to_features >= 0).any(axis=1)[words.codes])
    feature_idx = word_to_features[words.codes[match_idx]]
    positions = match_idx[np.nonzero(feature_idx >= 0)[0]]
    features, counts, bounds = segment_value_counts(
        feature_idx[feature_idx >= 0], np.searchsorted(positions, words.bounds)
    )
    text_lengths = np.diff(words.bounds)[owners(bounds)]
    return SparseRows(features, np.sqrt(counts / np.sqrt(text_lengths)), bounds)


def _build_feature_lists(cues: pd.Index, texts: pa.Array) -> pa.Array:
    features, values, bounds = _build_feature_matrix(cues, texts)
    entries = to_struct_array(
        feature=features.astype(np.int32), value=values.astype(np.float32)
    )
    return to_list_array(entries, bounds)
