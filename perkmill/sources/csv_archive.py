"""CSV files archived as a table of `file_name`, `record_no` and undecoded `raw_record`.

A file's header is the record with the lowest `record_no`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.csv_syntax import Dialect, decode, split_fields
from perkmill.session import get_shuffle_partitions
from perkmill.sources.csv_files import NAME_PART

# Keep parts large enough to avoid tiny files, but small enough for one task to sort.
MIN_RECORDS_PER_PART = 5_000
MAX_RECORDS_PER_PART = 200_000


def get_archived_headers(archive_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return the `header` fields for each `file_name`."""
    header = split_fields(decode(F.min_by("raw_record", "record_no"), dialect), dialect)
    return archive_df.groupBy("file_name").agg(header.alias("header"))


def restore_files(
    archive_df: DataFrame,
    folder: str,
    subfolder: Column | None = None,
    records_per_part: int | None = None,
) -> None:
    """Restore the archived files to a new folder, preserving their original encoding.

    Large files are written in parallel as parts that each repeat the header, and `read_files`
    reads them back as one file. File names can be arbitrary text, so the parts' folder is named
    by a hash and the name is stored in an extra part. `subfolder` is an optional expression over
    the file name that partitions the output into `subfolder=<value>` folders.
    """
    partition_cols = {} if subfolder is None else {"subfolder": subfolder}
    partition_cols |= {
        "delivery": F.left(F.sha2("file_name", 256), F.lit(32)),
        "part": F.col("part"),
    }
    # The reader treats a trailing carriage return as part of the line ending, so double it.
    text = F.col("raw_record").cast("string")
    line = F.when(text.endswith("\r"), F.concat(text, F.lit("\r"))).otherwise(text)
    (
        _split_into_parts(
            archive_df, records_per_part or _compute_part_size(archive_df)
        )
        .withColumns(partition_cols)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "record_no")
        .select(*partition_cols, line.alias("line"))
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(folder, compression="none", lineSep="\n")
    )


def _compute_part_size(archive_df: DataFrame) -> int:
    """Return the number of records per part, aiming for a few parts per task."""
    target_size = archive_df.count() // (
        4 * get_shuffle_partitions(archive_df.sparkSession)
    )
    return min(max(target_size, MIN_RECORDS_PER_PART), MAX_RECORDS_PER_PART)


def _split_into_parts(archive_df: DataFrame, part_size: int) -> DataFrame:
    """Split files into parts of up to `part_size` records, repeat headers and add name parts."""
    part = F.floor(F.col("record_no") / part_size).cast("string").alias("part")
    records_df = archive_df.select(
        "file_name", part, "record_no", F.col("raw_record").cast("string")
    )
    first_record = F.min_by(F.struct("record_no", "raw_record"), "record_no").alias(
        "first"
    )
    parts_df = (
        records_df.groupBy("file_name", "part")
        .agg(first_record)
        .withColumn("header", F.min("first").over(Window.partitionBy("file_name")))
    )
    needs_header = F.col("first.record_no") > F.col("header.record_no")
    return records_df.union(
        parts_df.select(
            "file_name",
            F.when(needs_header, F.col("part")).otherwise(NAME_PART),
            "header.record_no",
            F.when(needs_header, F.col("header.raw_record")).otherwise(
                F.hex("file_name")
            ),
        )
    )
