"""Crash-safe overwrites for tables whose new rows can only be derived from their existing rows."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from perkmill.sources.filesystem import list_names, temporary_folder
from perkmill.sources.frames import literal_rows
from perkmill.sources.incremental import BatchLog
from perkmill.sources.tables import Table

log = logging.getLogger(__name__)

_DONE_SUFFIX = ".done"


class Journal:
    """A write-ahead log that makes overwrites of a set of named tables recoverable.

    New data is first staged in the journal's folder. Once staging completes, a journal entry is
    committed, after which `recover` can finish an interrupted overwrite. Each run deletes its own
    staging folder. One left by a failed run triggers a warning until it is removed manually.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: Mapping[str, Table]
    ) -> None:
        self.spark, self.tables = spark, tables
        self._stages = f"{folder}/stages"
        self._entries = BatchLog(spark, f"{folder}/entries", "table_name string")

    def replace(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables. Call `recover` before reading their existing rows."""
        with temporary_folder(
            self.spark, self._stages, keep_on_error=True
        ) as staging_folder:
            for table_name, df in dfs_by_table.items():
                df.write.parquet(f"{staging_folder}/{table_name}")
            label = staging_folder.rpartition("/")[2]
            self._enter(label, list(dfs_by_table))
            self._finish(label)

    def recover(self) -> None:
        """Complete an interrupted overwrite from an earlier run, if any."""
        labels = self._entries.labels()
        if labels and not labels[-1].endswith(_DONE_SUFFIX):
            self._finish(labels[-1])
        for name in list_names(self.spark, self._stages):
            log.warning(
                "A stopped run left %s/%s; it is no longer needed", self._stages, name
            )

    def _finish(self, label: str) -> None:
        for table_name in list_names(self.spark, f"{self._stages}/{label}"):
            staged_df = self.spark.read.parquet(f"{self._stages}/{label}/{table_name}")
            self.tables[table_name].replace(staged_df, stored=True)
        self._enter(label + _DONE_SUFFIX, [])

    def _enter(self, label: str, table_names: list[str]) -> None:
        entry_df = literal_rows(
            self.spark, [(name,) for name in table_names], self._entries.schema
        )
        self._entries.append(entry_df, label)
