"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the data directory containing the
labels and the benchmark. Filtering stages preserve all input columns. Null text is treated as
empty, null and duplicate ids are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.llm.byte_pairs import BytePairCodec
from perkmill.llm.decontamination import drop_contaminated
from perkmill.llm.exact_dedup import drop_exact_duplicates
from perkmill.llm.near_dedup import drop_near_duplicates
from perkmill.llm.tables import (
    BYTE_PAIR_FILE,
    read_corpus_table,
    read_severity_labels,
    resolve_vocabulary_path,
)
from perkmill.llm.tasks import stored
from perkmill.llm.tokenization import decode, encode_documents
from perkmill.llm.toxicity import drop_toxic, fit_severity_model


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labels in `sf_dir`; no-op without labels."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs, fit_severity_model(training_docs, read_severity_labels(spark, sf_dir))
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (80% word 5-gram overlap)."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that hold 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents into `doc_id`, `n_tokens`, `ids` and the decoded text's SHA-256."""
    codec = BytePairCodec(resolve_vocabulary_path(BYTE_PAIR_FILE))
    return encode_documents(docs, codec).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2(decode(F.col("ids"), codec), 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_leaks),
    ("bpe_encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared working directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
