"""Queries that run the corpus operators with production settings on tables in a data directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.llm.byte_pairs import BytePairCodec
from perkmill.llm.decontamination import find_contamination
from perkmill.llm.exact_dedup import find_exact_duplicates
from perkmill.llm.language_id import fit_language_tagger, identify_languages
from perkmill.llm.lm_scoring import fit_language_model, load_pieces, score_documents
from perkmill.llm.near_dedup import find_near_duplicates
from perkmill.llm.repeated_spans import remove_repeated_spans
from perkmill.llm.sketches import SimilarityConfig
from perkmill.llm.tables import (
    BYTE_PAIR_FILE,
    PIECE_FILE,
    read_corpus_table,
    read_severity_labels,
    resolve_vocabulary_path,
)
from perkmill.llm.tasks import apply_arrow_udf
from perkmill.llm.tokenization import decode, encode_documents
from perkmill.llm.toxicity import fit_severity_model, grade_documents
from perkmill.llm.url_rules import RULES_SCHEMA, apply_url_rules
from perkmill.sources.frames import literal_rows

CRAWL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def score_document_likelihood(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under a model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(7)
    pieces = load_pieces(resolve_vocabulary_path(PIECE_FILE, vocabulary_dir))
    model = fit_language_model(docs.filter(~held_out), pieces)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and summarise the result for each document."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and code-switch count, training on three of four folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(4)
    return identify_languages(docs, fit_language_tagger(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.greatest(F.size("runs") - 1, F.lit(0)).cast("bigint").alias("n_switches"),
    )


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity with a model trained on the labelled documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return grade_documents(
        docs, fit_severity_model(docs, read_severity_labels(spark, data_dir))
    )


def apply_crawl_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the crawl rules allow each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(pages, literal_rows(spark, CRAWL_RULES, RULES_SCHEMA))


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document gives away."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("bigint").alias("n_items"),
        F.zeroifnull(F.array_max("matches.containment")).alias("containment"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def hash_token_round_trips(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the text they decode to."""
    codec = BytePairCodec(resolve_vocabulary_path(BYTE_PAIR_FILE, vocabulary_dir))
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), codec
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        apply_arrow_udf(_hash_ids, F.col("ids"), "string").alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), codec), 256).alias("decoded_sha256"),
    )


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=2))


def _is_held_out(n_folds: int) -> Column:
    """Check whether a document is in the holdout fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def _hash_ids(ids: pa.Array) -> pa.Array:
    """Return the SHA-256 of each id list, encoded as little-endian uint32 values."""
    buffers = (id_list.values.to_numpy().astype("<u4") for id_list in ids)
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )
