"""Column profiling and headcount reconciliation for source tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from perkmill.functions.money import total
from perkmill.functions.text import is_blank


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null, blank and exact distinct counts and maximum string length.

    Each column is read and grouped by value separately. On a columnar table this reads no more
    than a single scan, and it avoids expanding every row once per column, as multiple distinct
    counts in one aggregation would.
    """

    def profile_column(table_name: str, field: StructField) -> DataFrame:
        value, frequency = F.col("value"), F.col("count")
        is_string = isinstance(field.dataType, StringType)
        blank_count = (
            total(F.when(is_blank(value), frequency))
            if is_string
            else F.lit(None).cast("bigint")
        )
        max_length = F.max(F.length(value)) if is_string else F.lit(None).cast("int")
        value_counts = (
            tables[table_name].groupBy(F.col(field.name).alias("value")).count()
        )
        return value_counts.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            total(frequency).alias("row_count"),
            total(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            blank_count.alias("blank_count"),
            max_length.alias("max_length"),
        )

    profiles = (
        profile_column(name, field)
        for name, df in tables.items()
        for field in df.schema
    )
    return reduce(DataFrame.union, profiles)


def reconcile_headcounts(tables: Mapping[str, DataFrame], master: str) -> DataFrame:
    """Count each table's rows and distinct employee ids, and reconcile the ids against `master`."""
    tagged_dfs = (
        df.select("employee_id", F.lit(name).alias("source"))
        for name, df in tables.items()
    )
    counts_by_id = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("employee_id")
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in tables))
    )
    has_id = F.col("employee_id").isNotNull()
    in_master = F.col(master) > 0

    def reconcile_source(name: str) -> Column:
        in_source = F.col(name) > 0
        return F.struct(
            F.lit(name).alias("source_name"),
            total(name).alias("row_count"),
            F.count_if(in_source).alias("distinct_ids"),
            total(F.when(~has_id, F.col(name))).alias("null_id_rows"),
            F.count_if(has_id & in_source & ~in_master).alias("unknown_ids"),
            F.count_if(has_id & in_master & ~in_source).alias("absent_ids"),
        )

    return counts_by_id.agg(
        F.array(*map(reconcile_source, tables)).alias("sources")
    ).select(F.inline("sources"))
