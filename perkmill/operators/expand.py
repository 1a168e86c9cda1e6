"""Replicate rows according to a count column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.session import get_shuffle_partitions

# Maximum number of copies of a row to generate without repartitioning.
MAX_INLINE_EXPANSION = 256


def repeat_rows(rows: DataFrame, copies: Column, number: str) -> DataFrame:
    """Repeat each row a small number of times, numbered from 1. Drop rows with a count below 1."""
    return rows.withColumn(
        number, F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    )


def expand_rows(
    rows: DataFrame, copies: Column, number: str, chunk: int = 16_384
) -> DataFrame:
    """Repeat rows like `repeat_rows`, but for counts of any size.

    Large counts are split into chunks and repartitioned before exploding, so no single task has
    to generate a huge group.
    """
    count = F.col("_copies")
    chunk_start = F.col("_first")
    counted_df = rows.withColumn("_copies", copies.cast("bigint"))
    chunked_df = (
        counted_df.filter(count > MAX_INLINE_EXPANSION)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), count, F.lit(chunk))))
        .repartition(get_shuffle_partitions(rows.sparkSession))
        .withColumn(
            number,
            F.explode(F.sequence(chunk_start, F.least(chunk_start + chunk - 1, count))),
        )
    )
    inline_df = repeat_rows(
        counted_df.filter(count <= MAX_INLINE_EXPANSION), count, number
    )
    return inline_df.unionByName(chunked_df.drop("_first")).drop("_copies")
