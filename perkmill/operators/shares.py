"""Share-of-total calculations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.money import safe_divide
from perkmill.sources.scratch import materialize


def with_share_of_total(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each row's share of the `value_col` total, or null if the total is zero.

    The input is materialized first, so it is computed once and no single task processes all rows.
    """
    materialized = materialize(df)
    return materialized.withColumn(
        output_col,
        safe_divide(F.col(value_col), materialized.agg(F.sum(value_col)).scalar()),
    )
