"""Incrementally update activity counts from a watched directory of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null
from perkmill.functions.rules import is_wellness_eligible
from perkmill.functions.text import normalize_key
from perkmill.plans.ingest.feeds import ACTIVITY_FEED
from perkmill.policy import Policy
from perkmill.session import run_concurrently
from perkmill.sources.csv_feeds import read_delivery
from perkmill.sources.csv_files import (
    NAME_PART,
    logical_file_path,
    extract_part_id,
    read_files,
)
from perkmill.sources.incremental import BatchLog, TotalsTable
from perkmill.streaming.job import StreamJob, build_file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILES_PER_BATCH = 2_000


class FileCounts(StreamJob):
    """Track each employee's count of activities with a non-null type and wellness eligibility.

    Files must land atomically, and all parts of a multipart file must land together. Backlogs are
    processed `FILES_PER_BATCH` files at a time. Spark ignores empty files and names starting with
    `_` or `.`, which can be used for in-progress uploads; `inspect` reports these files.
    """

    def __init__(self, spark: SparkSession, folder: str, policy: Policy) -> None:
        super().__init__(spark, folder, policy)
        counts_schema = "employee_id string, activity_count bigint, file_count bigint"
        rejected_schema = (
            "file_name string, verdict string, missing_columns array<string>, "
            "columns_found array<string>"
        )
        self.counts = TotalsTable(
            spark, f"{folder}/counts", counts_schema, ["employee_id"]
        )
        self.refused = BatchLog(spark, f"{folder}/refused", rejected_schema)

    def watch(self, *folders: str) -> list[DataFrame]:
        """Return streams of new file paths. A multipart file is detected by its `NAME_PART`."""
        reader = build_file_stream_reader(self.spark, _BINARY_FILE_SCHEMA).format(
            "binaryFile"
        )
        reader, path = reader.option("maxFilesPerTrigger", FILES_PER_BATCH), F.col(
            "path"
        )
        is_primary = extract_part_id(path).isin("", NAME_PART)
        return [
            reader.load(folder).filter(is_primary).select(logical_file_path(path))
            for folder in folders
        ]

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        paths = [path for (path,) in batch_df.collect()]
        if not paths:
            return
        files = read_files(batch_df.sparkSession, paths, ACTIVITY_FEED.dialect)
        delivery = read_delivery(files, ACTIVITY_FEED)
        counts = (
            delivery.rows.filter(all_not_null("employee_id"))
            .groupBy(normalize_key(F.col("employee_id")).alias("employee_id"))
            .agg(
                F.count("activity_type").alias("activity_count"),
                F.count_distinct("file_id").alias("file_count"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.refused.append(delivery.refused(), batch_id),
            lambda: self.counts.upsert(counts, batch_id),
        )

    def result(self) -> DataFrame:
        is_eligible = is_wellness_eligible("activity_count", self.policy)
        return self.counts.read().withColumn("wellness_eligible", is_eligible)
