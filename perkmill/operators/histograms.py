"""Exact order statistics from histograms.

Values such as days and minutes have low cardinality regardless of row count. Pre-aggregating by
value keeps each window partition small, even for a hot key that covers most of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, **extra_aggs: Column
) -> DataFrame:
    """Count `rows` and compute `extra_aggs` per key and value, then add cumulative counts."""
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"), *agg_exprs)
    return with_cumulative_counts(histogram, keys, value_col)


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each key's cumulative row count by value (`rows_up_to`) and total count (`key_rows`)."""
    key_window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "rows_up_to": F.sum("rows").over(key_window.orderBy(value_col)),
            "key_rows": F.sum("rows").over(key_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for a key's nearest-rank percentile."""
    return F.min(
        F.when(
            F.col("rows_up_to") * 100 >= F.col("key_rows") * percent, F.col(value_col)
        )
    )


def nth_smallest(value_col: str, n: int) -> Column:
    """Return an aggregate expression for a key's nth smallest value; null if fewer than n rows."""
    return F.min(F.when(F.col("rows_up_to") >= n, F.col(value_col)))


def nth_largest(value_col: str, n: int) -> Column:
    """Return an aggregate expression for a key's nth largest value; null if fewer than n rows."""
    rows_at_or_above = F.col("key_rows") - F.col("rows_up_to") + F.col("rows")
    return F.max(F.when(rows_at_or_above >= n, F.col(value_col)))
