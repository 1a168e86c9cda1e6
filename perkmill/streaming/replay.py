"""Backfill a streaming job's tables by replaying stored logs.

Each log is split into consecutive batches. Each batch is moved into a watched directory, and the
job resumes from its checkpoint to process it. The job can then continue on a live directory.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perkmill.operators.blocks import compute_quantile_boundaries
from perkmill.sources.csv_archive import restore_files
from perkmill.sources.filesystem import exists, make_folder, move
from perkmill.sources.scratch import scratch_space
from perkmill.streaming.job import StreamJob

BATCHES = 3


def replay_logs(
    job: StreamJob, *logs: tuple[DataFrame, str], batches: int = BATCHES
) -> None:
    """Replay logs in event-time order, given one (DataFrame, time column) pair per job source."""
    times_df = reduce(
        DataFrame.union,
        (df.select(F.col(time_col).alias("at")) for df, time_col in logs),
    )
    boundaries = compute_quantile_boundaries(times_df, F.col("at"), batches)
    with scratch_space(job.spark) as scratch_dir:
        source_dirs = [f"{scratch_dir}/log-{i}" for i in range(len(logs))]
        for (df, time_col), schema, source_dir in zip(
            logs, job.sources, source_dirs, strict=True
        ):
            batch_number = _assign_batch_number(F.col(time_col), boundaries).alias(
                "subfolder"
            )
            batched_df = df.select(*StructType.fromDDL(schema).names, batch_number)
            batched_df.write.partitionBy("subfolder").parquet(f"{source_dir}/waiting")
        _deliver_batches(job, source_dirs, len(boundaries) + 1)


def replay_files(job: StreamJob, archive_df: DataFrame, batches: int = BATCHES) -> None:
    """Replay the CSV files in an archive table without splitting a file across batches."""
    name_hash = F.crc32(F.col("file_name").cast("binary"))
    boundaries = compute_quantile_boundaries(
        archive_df.select("file_name").distinct(), name_hash, batches
    )
    with scratch_space(job.spark) as source_dir:
        restore_files(
            archive_df,
            f"{source_dir}/waiting",
            subfolder=_assign_batch_number(name_hash, boundaries),
        )
        _deliver_batches(job, [source_dir], len(boundaries) + 1)


def _assign_batch_number(sort_key: Column, boundaries: Sequence[float]) -> Column:
    return sum(
        (sort_key.cast("double") > boundary).cast("int") for boundary in boundaries
    )


def _deliver_batches(job: StreamJob, source_dirs: Sequence[str], batches: int) -> None:
    for source_dir in source_dirs:
        make_folder(job.spark, f"{source_dir}/inbox")
    streams = job.watch(*(f"{source_dir}/inbox" for source_dir in source_dirs))
    for batch_number in range(batches):
        for source_dir in source_dirs:
            partition_dir = f"{source_dir}/waiting/subfolder={batch_number}"
            if exists(job.spark, partition_dir):
                move(job.spark, partition_dir, f"{source_dir}/inbox/{batch_number}")
        job.catch_up(*streams)
