"""Quarantine rejected rows in a separate partition from valid rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.sources.filesystem import require_replaceable


class ValidationResult(NamedTuple):
    """The stored valid and quarantined rows of a table. Quarantined rows keep their `reasons`."""

    valid: DataFrame
    quarantined: DataFrame


def write_valid_and_quarantined(
    validated_df: DataFrame, folder: str
) -> ValidationResult:
    """Overwrite the `outcome=valid` and `outcome=quarantined` partitions, split on `reasons`.

    Rows with a non-empty `reasons` array are quarantined. A single write produces both partitions,
    so each row lands in exactly one and the input is read once.
    """
    spark = validated_df.sparkSession
    outcome = F.when(F.size("reasons") > 0, "quarantined").otherwise("valid")
    labeled_df = validated_df.withColumn("outcome", outcome)
    require_replaceable(spark, folder, partition="outcome")
    writer = labeled_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("outcome").parquet(folder)
    stored_df = spark.read.schema(labeled_df.schema).parquet(folder)
    return ValidationResult(
        valid=stored_df.filter(F.col("outcome") == "valid").drop("outcome", "reasons"),
        quarantined=stored_df.filter(F.col("outcome") == "quarantined").drop("outcome"),
    )
