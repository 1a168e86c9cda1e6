"""Conform source columns to the schema a job expects, without reading the source data."""

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def rename_by_header(
    df: DataFrame,
    normalize: Callable[[Column], Column],
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Rename columns whose normalized header is in `column_mapping`. Raise on name collisions."""
    columns = df.columns
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    (normalized,) = single_row_df.select(F.transform(F.lit(columns), normalize)).first()
    renamed = [
        column_mapping.get(header, name)
        for name, header in zip(columns, normalized, strict=True)
    ]
    if len(set(renamed)) < len(set(columns)):
        raise ValueError(
            f"Two columns stand for the same thing; columns found: {columns}"
        )
    return df.toDF(*renamed)


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return `df` if it has all required columns; otherwise raise with missing and actual names."""
    columns = df.columns
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks {missing}; columns found: {columns}")
    return df


def with_default_column(df: DataFrame, name: str, default: object) -> DataFrame:
    """Add a missing column with a default value and log a warning. Existing nulls are kept."""
    if name in df.columns:
        return df
    log.warning("No column %s; every row gets the default %s", name, default)
    return df.withColumn(name, F.lit(default))
