"""Spark helpers for corpus operators: size-limited batches, materialization and bounded sampling."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkmill.llm.arrays import run_bounds, slice_by_bytes
from perkmill.session import settings
from perkmill.sources.scratch import materialize

MIB = 1 << 20
BATCH_BYTES = 8 * MIB

_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterable[pa.RecordBatch]


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def fingerprint(text: Column) -> Column:
    """Return the SHA-256 digest of a text, for use as a join or grouping key."""
    return F.unhex(F.sha2(to_utf8_bytes(text), 256))


def apply_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    slice_bytes: int = MIB,
) -> Column:
    """Apply `kernel` to a text column in slices of about `slice_bytes`, never splitting a text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[row_slice])
                for row_slice in slice_by_bytes(texts, slice_bytes)
            ]
        )

    return apply_arrow_udf(apply, to_utf8_bytes(text), return_type)


def apply_arrow_udf(
    kernel: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `kernel` as an Arrow UDF that is evaluated once, however often its result is used.

    Spark inlines a Python UDF into every other UDF that reads its result, unless it is marked
    nondeterministic. The kernels themselves are deterministic.
    """
    _limit_arrow_batch_size(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        result = kernel(values)
        # A task may chain several workers, and each would otherwise hold its peak memory while idle.
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def map_batches(
    rows: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run a kernel over the Arrow batches of each partition."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(kernel, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by an integer key and run `kernel` on batches of complete groups, in key order.

    This is much cheaper than one call per group. The caller must ensure group sizes are bounded.
    """

    def apply(batches: Batches) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_bounds(batch[key].to_numpy())[-2]
            if last_group_start:
                yield kernel(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        yield from map(kernel, pending)

    return map_batches(rows.repartition(key).sortWithinPartitions(key), apply, schema)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    with settings(rows.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(rows, compression="zstd")


def materialize_with_row_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row id and materialize the result, so that retries cannot change the ids."""
    return stored(rows.withColumn(id_column, F.monotonically_increasing_id()))


def lot(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample the `size` rows with the lowest hashes. Only about twice as many are shuffled."""
    fraction = (2 * size + 100) / max(rows.count(), 1)
    sample_key = lot(*rows.columns)
    return rows.filter(sample_key < fraction).orderBy(sample_key).limit(size)


def first_row_per_key(rows: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Return the first `row` struct for each key, expanded into columns.

    Ties are broken by content hash, so the result is deterministic. Spark applies the limit within
    each input partition before the shuffle, so a hot key costs one row per partition.
    """
    window = Window.partitionBy(key).orderBy(
        *order_by, F.xxhash64(F.col("row").cast("string"))
    )
    ranked = rows.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") == 1).select("row.*")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONF, BATCH_BYTES)
