"""Parquet tables with exactly-once ingestion of labeled batches.

Each batch is an ordinary Spark write to a new subfolder, and is committed once Spark writes its
`_SUCCESS` marker. Nothing is modified in place, so earlier batches remain readable after a failure
at any point. Writes are idempotent: a replayed batch is detected by its label and skipped.
Concurrent writers to the same folder are not supported.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perkmill.functions.flags import all_not_null
from perkmill.operators.joins import join_lookup
from perkmill.operators.versions import get_latest_records
from perkmill.sources.filesystem import exists, list_names
from perkmill.sources.frames import literal_rows

_PART_NAME = re.compile(r"(\d{8})-(full|batch)-([\w.-]+)")
_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_KEY_HASH = "_key_hash"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Batches with more keys than this use a full table scan instead of point lookups.
MAX_LOOKUPS = 512


class _Part(NamedTuple):
    path: str
    label: str
    is_full: bool


class BatchLog:
    """An append-only log of labeled batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._finished: dict[str, _Part] = {}

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [part.label for part in self._parts()]

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch unless its label is already committed, and return the stored batch."""
        if label not in self.labels():
            self._write(df, label, "batch")
        return self.read_batch(label)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._scan(self._parts())

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows stored under the given label."""
        return self._scan([part for part in self._parts() if part.label == label])

    def _parts(self) -> list[_Part]:
        for name in list_names(self.spark, self.folder):
            path = f"{self.folder}/{name}"
            match = _PART_NAME.fullmatch(name)
            if (
                match
                and name not in self._finished
                and exists(self.spark, f"{path}/_SUCCESS")
            ):
                self._finished[name] = _Part(path, match[3], match[2] == "full")
        return sorted(self._finished.values())

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return literal_rows(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        fields = StructType.fromDDL(self.schema).fields
        return df.select(*(F.col(field.name).cast(field.dataType) for field in fields))

    def _write(self, df: DataFrame, label: str, part_type: str) -> None:
        part_matches = filter(
            None, map(_PART_NAME.fullmatch, list_names(self.spark, self.folder))
        )
        name = f"{max((int(match[1]) for match in part_matches), default=0) + 1:08d}-{part_type}-{label}"
        if not _PART_NAME.fullmatch(name):
            raise ValueError(
                f"A batch name takes letters, digits, '_', '.' and '-', not {label!r}"
            )
        writer = self._writer(self._conform(df))
        writer.option(_MARK_SUCCESS_KEY, "true").parquet(f"{self.folder}/{name}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write


class MergeOnReadTable(BatchLog, ABC):
    """A table that merges upserted batches at read time.

    An upsert normally writes only its own rows, and readers merge them with the latest snapshot.
    Every `rewrite_every`-th upsert compacts the table into a new snapshot to keep reads fast.

    A table with a `key` is sorted by that column's hash and written with small pages. Parquet's
    page index then lets `read_matching` read one page per key and part, regardless of table size.
    """

    rewrite_every = 16

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: str | None = None
    ) -> None:
        super().__init__(spark, folder, schema)
        self.key, self._is_indexed = key, key is not None

    @abstractmethod
    def _merge(self, snapshot_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        """Return the snapshot with subsequent batches applied."""

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has a commit."""
        if not self.labels():
            self._write(df, "start", "full")

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert a batch unless its label is already committed."""
        if label in self.labels():
            return
        snapshot, batches = self._live_parts()
        if len(batches) + 1 < self.rewrite_every:
            self._write(df, label, "batch")
        else:
            pending_df = self._scan(batches).unionByName(self._conform(df))
            self._write(self._merge(self._scan(snapshot), pending_df), label, "full")

    def read(self) -> DataFrame:
        snapshot, batches = self._live_parts()
        return (
            self._merge(self._scan(snapshot), self._scan(batches))
            if batches
            else self._scan(snapshot)
        )

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read the stored, unmerged rows whose `key` appears in `keys`."""
        parts, keys = sum(self._live_parts(), []), keys.select(self.key).distinct()
        df = self._scan(parts)
        if parts and self._is_indexed:
            key_hash = F.xxhash64(F.col(self.key).cast(df.schema[self.key].dataType))
            hashes = [row[0] for row in keys.select(key_hash).take(MAX_LOOKUPS + 1)]
            if len(hashes) <= MAX_LOOKUPS:
                reader = self.spark.read.schema(f"{self.schema}, {_KEY_HASH} bigint")
                pruned_df = reader.parquet(*(part.path for part in parts)).filter(
                    _build_hash_predicate(hashes)
                )
                df = pruned_df.drop(_KEY_HASH)
        return join_lookup(df, keys, self.key, "semi")

    def superseded(self) -> list[str]:
        """Return the subfolders older than the latest snapshot, whose data is no longer read.

        Their `_SUCCESS` markers still record which batches have been committed.
        """
        snapshot, batches = self._live_parts()
        return [part.path for part in self._parts() if part not in snapshot + batches]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self._is_indexed:
            return df.write
        partitioned_df = df.withColumn(
            _KEY_HASH, F.xxhash64(self.key)
        ).repartitionByRange(_KEY_HASH)
        return partitioned_df.sortWithinPartitions(_KEY_HASH).write.options(
            **_SMALL_PAGE_OPTIONS
        )

    def _live_parts(self) -> tuple[list[_Part], list[_Part]]:
        """Return the latest snapshot, if any, and the batches committed after it."""
        parts = self._parts()
        batch_start = max(
            (index + 1 for index, part in enumerate(parts) if part.is_full), default=0
        )
        return parts[:batch_start][-1:], parts[batch_start:]


class AppendOnlyTable(MergeOnReadTable):
    """An append-only table that supports lookups by key."""

    def _merge(self, snapshot_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        return snapshot_df.unionByName(batches_df)


class TotalsTable(MergeOnReadTable):
    """Running aggregates per key. Columns are summed unless `folds` specifies another function."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        folds: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> None:
        super().__init__(spark, folder, schema)
        self.keys = keys
        self.folds = folds or {}

    def _merge(self, snapshot_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        value_cols = [name for name in snapshot_df.columns if name not in self.keys]
        aggregations = [
            self.folds.get(name, F.sum)(name).alias(name) for name in value_cols
        ]
        return (
            snapshot_df.unionByName(batches_df).groupBy(*self.keys).agg(*aggregations)
        )


class KeyedTable(MergeOnReadTable):
    """A CDC table that keeps the record with the highest `last_change_id` for each key.

    A batch has the table's columns, `last_change_id` and `is_deleted`. Deletes are kept as
    tombstones, so a late-arriving older change neither overwrites nor restores a row. The initial
    snapshot may contain duplicate keys; the first change to a key replaces all its rows. Sorting by
    key hash requires a shuffle, so it is only done for `indexed` tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        *,
        indexed: bool = False,
    ) -> None:
        super().__init__(
            spark, folder, f"{schema}, last_change_id bigint, is_deleted boolean", key
        )
        self._is_indexed = indexed

    def initialize(self, df: DataFrame) -> None:
        cdc_defaults = {"last_change_id": F.lit(None), "is_deleted": F.lit(False)}
        super().initialize(df.withColumns(cdc_defaults))

    def read(self) -> DataFrame:
        return super().read().filter(~F.col("is_deleted")).drop("is_deleted")

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the latest record for each given key found in the table, including tombstones."""
        versioned_df = self.read_matching(keys).withColumn(
            "_version", F.struct("last_change_id")
        )
        return get_latest_records(versioned_df, [self.key], "_version").drop("_version")

    def _merge(self, snapshot_df: DataFrame, batches_df: DataFrame) -> DataFrame:
        changed_keys_df = batches_df.select(self.key).distinct()
        existing_df = join_lookup(
            snapshot_df.filter(all_not_null("last_change_id")),
            changed_keys_df,
            self.key,
            "semi",
        )
        latest_df = get_latest_records(
            batches_df.unionByName(existing_df), [self.key], "last_change_id"
        )
        return join_lookup(snapshot_df, changed_keys_df, self.key, "anti").unionByName(
            latest_df
        )


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    """Build a balanced `OR` tree, since Parquet prunes a long `IN` list only by its min and max."""
    if len(hashes) <= 1:
        return f"{_KEY_HASH} = {hashes[0]}" if hashes else "false"
    middle = len(hashes) // 2
    return f"({_build_hash_predicate(hashes[:middle])} OR {_build_hash_predicate(hashes[middle:])})"
