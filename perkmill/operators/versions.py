"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version_col: str, **extra_aggs: Column
) -> DataFrame:
    """Return the highest-version row per key, preserving its nulls, plus any extra aggregates.

    Rows with the same key and version must be exact duplicates. This uses an aggregate instead of
    a window, so hot keys are reduced within each input partition before the shuffle. Pass only the
    required columns.
    """
    value_types = {name: dtype for name, dtype in rows.dtypes if name not in keys}
    if "string" in value_types.values():
        # String columns rule out a hash aggregate, and a sort aggregate is faster with one buffer.
        latest = F.max_by(F.struct(*value_types), version_col)
    else:
        latest = F.struct(
            *(F.max_by(name, version_col).alias(name) for name in value_types)
        )
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    aggregated = rows.groupBy(*keys).agg(latest.alias("_newest"), *agg_exprs)
    return aggregated.select("*", "_newest.*").select(*rows.columns, *extra_aggs)
