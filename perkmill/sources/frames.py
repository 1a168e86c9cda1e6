"""Constant DataFrames, built in the JVM to avoid starting Python workers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_array(rows: Sequence[Sequence[object]], schema: str) -> Column:
    """Build an array of structs with the given DDL schema from a few literal rows."""
    structs = [F.struct(*(F.lit(value) for value in row)) for row in rows]
    return F.array(*structs).cast(f"array<struct<{schema}>>")


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small, possibly empty DataFrame with the given DDL schema from literal rows."""
    df = spark.range(1, numPartitions=1).select(F.inline(literal_array(rows, schema)))
    return df if rows else df.limit(0)
