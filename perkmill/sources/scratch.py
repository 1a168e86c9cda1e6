"""Working storage in the shared folder that the cluster names in `spark.checkpoint.dir`.

A job's intermediate results are written there, so they outlive any executor. Everything of one
Spark application lies under `perkmill/<application id>`.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from perkmill.session import is_local
from perkmill.sources.filesystem import temporary_folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


class _ScratchSpace(NamedTuple):
    folder: str
    on_leaving: ExitStack


_current_space: ContextVar[_ScratchSpace | None] = ContextVar(
    "scratch_space", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="perkmill-"))
    return sc.getCheckpointDir()


def working_folder(spark: SparkSession) -> str:
    """Return the active scratch directory, or the application's directory if there is none."""
    if scratch := _current_space.get():
        return scratch.folder
    return f"{shared_folder(spark)}/perkmill/{spark.sparkContext.applicationId}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Create a scratch directory for intermediate files and delete it on exit.

    DataFrames created in this context may depend on those files, so write them out before exiting.
    """
    with ExitStack() as exit_stack:
        folder = exit_stack.enter_context(
            temporary_folder(spark, working_folder(spark))
        )
        exit_stack.callback(
            _current_space.reset, _current_space.set(_ScratchSpace(folder, exit_stack))
        )
        yield folder


def register_scratch_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the active scratch space exits. No-op if there is none."""
    if scratch := _current_space.get():
        scratch.on_leaving.callback(callback)


def materialize(df: DataFrame, **write_options: str) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    Like `checkpoint`, this truncates the lineage. It also gives the optimizer accurate size
    statistics, so downstream joins broadcast the result only if it is actually small.
    """
    spark = df.sparkSession
    path = f"{working_folder(spark)}/step_{uuid.uuid4().hex}"
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
