"""Temporary output locations for named queries, which are not given target tables."""

import uuid

from pyspark.sql import SparkSession

from perkmill.sources.scratch import register_scratch_cleanup, working_folder
from perkmill.sources.tables import CatalogTable


class Workspace:
    """An isolated directory and catalog database in scratch storage for one run's outputs."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.spark = spark
        self.name = f"{prefix}_{uuid.uuid4().hex[:16]}"
        self.root = f"{working_folder(spark)}/{self.name}"

    def folder(self, name: str) -> str:
        """Return the path of a workspace subdirectory."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> CatalogTable:
        """Return a catalog table in the workspace's own database, which avoids name collisions."""
        database = f"perkmill_{self.name}"
        sql = self.spark.sql
        location = self.folder("tables").replace("\\", "\\\\").replace("'", "\\'")
        sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        register_scratch_cleanup(
            lambda: sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
        )
        return CatalogTable(f"{database}.{name}")
