"""Pre-load validation reports for delivered files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.headers import ascii_name, unicode_name
from perkmill.sources.csv_feeds import Delivery, raw_headers


def build_header_report(headers: DataFrame) -> DataFrame:
    """Return the normalized ASCII and Unicode names for each column of each file.

    `clash` flags columns in the same file that share an ASCII name, the form payroll uses.
    """
    name = F.get("names", "index")
    occurrences = F.size("names") - F.size(F.array_remove("names", name))
    return (
        headers.withColumn("fields", raw_headers())
        .withColumn("names", F.transform("fields", ascii_name))
        .select(
            "file_name", "names", F.posexplode("fields").alias("index", "raw_header")
        )
        .select(
            "file_name",
            (F.col("index") + 1).alias("column_no"),
            "raw_header",
            name.alias("ascii_name"),
            unicode_name(F.col("raw_header")).alias("unicode_name"),
            (occurrences > 1).alias("clash"),
        )
    )


def build_hr_acceptance_report(hr_delivery: Delivery) -> DataFrame:
    """Return each HR file's payroll validation result with the supporting record counts."""
    return hr_delivery.files.select(
        "file_name",
        "data_records",
        "short_records",
        "long_records",
        F.array_join("missing_columns", ",").alias("missing_columns"),
        F.col("position.commute_km").isNotNull().alias("has_distance"),
        "verdict",
    )
