"""File and folder utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that Spark's file writers create at the top level of an output folder.
_WRITER_OUTPUT_PATTERN = re.compile(
    r"\.?(part-.*|_SUCCESS.*|_temporary|spark-staging-.*)"
)
# Spark's markers, checksums and staging folders, plus names with `=`, which Spark does not hide.
_SPARK_INTERNAL_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc|_.*=.*"
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise `FileNotFoundError` unless the path exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names directly inside a folder; none if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def url_to_path(url: Column) -> Column:
    """Decode a file URL reported by a Spark reader into a path."""
    without_empty_host = F.replace(url, F.lit(":///"), F.lit(":/"))
    return F.url_decode(F.replace(without_empty_host, F.lit("+"), F.lit("%2B")))


def relative_path(spark: SparkSession, folder: str, path: Column) -> Column:
    """Convert a fully qualified path inside `folder` to a path relative to that folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    depth = fs.makeQualified(hadoop_path).depth()
    return F.regexp_replace(path, rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/?", "")


def list_input_paths(df: DataFrame) -> DataFrame:
    """Return the URL of each of a DataFrame's input files as `path`, including empty files."""
    spark = df.sparkSession
    wrap_array = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
    return _paths_to_df(spark, wrap_array(df._jdf.inputFiles()))


def list_hidden_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list URLs of entries starting with `_` or `.` as `path`, except Spark's own."""
    hidden_urls = []
    for path in paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        glob_prefix = literal_path(path)
        while fs.isDirectory(hadoop_path) and fs.globStatus(
            _get_fs_and_path(spark, f"{glob_prefix}/*")[1]
        ):
            for status in fs.globStatus(
                _get_fs_and_path(spark, f"{glob_prefix}/[._]*")[1]
            ):
                if not _SPARK_INTERNAL_PATTERN.fullmatch(status.getPath().getName()):
                    hidden_urls.append(status.getPath().toUri().toString())
            glob_prefix += "/*"
    return _paths_to_df(spark, hidden_urls)


def _paths_to_df(spark: SparkSession, urls) -> DataFrame:
    """Build a DataFrame of paths in the JVM, which avoids copying JVM listings to Python."""
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    java_dataset = spark._jsparkSession.createDataset(urls, encoder)
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents unless they exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, *, keep_on_error: bool = False
) -> Iterator[str]:
    """Create a uniquely named folder under `parent`, and delete only that folder on exit."""
    folder = f"{parent}/scratch_{uuid.uuid4().hex}"
    make_folder(spark, folder)
    fs, temp_path = _get_fs_and_path(spark, folder)
    skip_cleanup = keep_on_error
    try:
        yield folder
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            fs.delete(temp_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}")


def require_replaceable(
    spark: SparkSession, folder: str, partition: str | None = None
) -> None:
    """Raise `FileExistsError` if the folder contains anything other than earlier Spark output.

    This prevents a mistyped output path from causing unrelated data to be overwritten.
    """
    unexpected_names = [
        name
        for name in list_names(spark, folder)
        if not _WRITER_OUTPUT_PATTERN.fullmatch(name)
        and not (partition and name.startswith(f"{partition}="))
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} is not an earlier output: it holds {unexpected_names[0]}"
        )
