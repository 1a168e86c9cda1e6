"""Read corpus tables and locate the vocabulary files used by the named queries.

| Table | Columns read |
| --- | --- |
| `documents` | `doc_id`, `text`, and `lang` if available |
| `labels` | `doc_id` and `toxic` (0 is non-toxic, higher values are more severe) |
| `benchmark` | `item_id` and `text` |
| `pages` | `page_id` and `url` |
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.sources.dataset import table_path

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_severity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table as `doc_id` and `grade`, treating each `toxic` value as a grade."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", F.col("toxic").alias("grade"))


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, falling back to `TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir) / name)
