"""Base class and helpers for checkpointed streaming jobs with exactly-once micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from perkmill.policy import Policy
from perkmill.session import is_local, settings, get_shuffle_partitions
from perkmill.sources.incremental import BatchLog
from perkmill.sources.scratch import scratch_space

# A streaming query copies the session config at startup, so these apply only to that query.
STREAM_SETTINGS = {
    # The default encoding has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory.

    On restart, Spark replays the unfinished batch with the same ID, and tables that have already
    committed it skip the write. Each job orders its writes so that the remaining ones produce the
    same output on replay.

    Attributes:
        sources: The schema of each input stream.
        output_mode: The streaming output mode, which determines the rows passed to `apply`.
    """

    sources: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str, policy: Policy) -> None:
        self.spark = spark
        self.policy = policy
        self.checkpoint = f"{folder}/checkpoint"

    def watch(self, *folders: str) -> list[DataFrame]:
        """Return a Parquet file stream for each source, given one directory per source."""
        return [
            build_file_stream_reader(self.spark, schema).parquet(folder)
            for folder, schema in zip(folders, self.sources, strict=True)
        ]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to its input stream or streams."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process and write one micro-batch. Its scratch files are deleted after this call."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the batches committed so far."""

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the stream, with a trigger such as `processingTime="1 minute"`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                self.apply(batch_df, str(batch_id))

        with settings(
            self.spark, STREAM_SETTINGS | _state_partition_settings(self.spark)
        ):
            writer = (
                self.prepare(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(process_batch)
            )
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last batch, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()


def build_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Build a file stream reader that includes files older than Spark's default one-week limit."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def lowest(batch_df: DataFrame, column: str) -> Column:
    """Return a literal at or just below the batch's minimum ID or timestamp, for data skipping."""
    lower_bound = batch_df.agg(F.min(column).cast("bigint")).first()[0]
    return F.lit(lower_bound).cast(batch_df.schema[column].dataType)


def append_unseen(
    table: BatchLog,
    batch_df: DataFrame,
    batch_id: str,
    keys: Sequence[str],
    sequence_col: str,
) -> DataFrame:
    """Deduplicate a batch, append rows whose keys are not in the table, and return them as stored.

    Duplicates are dropped map-side before the shuffle. `sequence_col` is the key column that
    increases over the stream. It is used to skip files whose values all precede the batch, while
    still detecting arbitrarily late duplicates.
    """
    new_df = batch_df.dropDuplicates(list(keys))
    if table.labels():
        existing_keys = (
            table.read()
            .filter(F.col(sequence_col) >= lowest(batch_df, sequence_col))
            .select(*keys)
        )
        new_df = new_df.join(existing_keys, list(keys), "anti")
    return table.append(new_df, batch_id)


def _state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Cap local shuffle partitions at one per core, as Spark never coalesces state partitions."""
    num_cores = spark.sparkContext.defaultParallelism
    is_overpartitioned = is_local(spark) and get_shuffle_partitions(spark) > num_cores
    return (
        {"spark.sql.shuffle.partitions": str(num_cores)} if is_overpartitioned else {}
    )
