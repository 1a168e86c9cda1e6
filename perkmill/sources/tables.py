"""A common interface for reading and overwriting catalog, Parquet and JDBC tables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

from perkmill.sources.filesystem import exists, list_names, require_replaceable
from perkmill.sources.scratch import materialize

DATABASE_PREFIX = "db:"
# Maps environment variables to JDBC options.
_DB_OPTIONS = (
    ("PERKMILL_DB_USER", "user"),
    ("PERKMILL_DB_PASSWORD", "password"),
    ("PERKMILL_DB_CONNECTIONS", "numPartitions"),
)
_SESSION_CATALOG = "spark_catalog"


class Table(Protocol):
    """A table that can be used as a source or a sink."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""

    def create_if_absent(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist."""

    def replace(self, rows: DataFrame, *, stored: bool = False) -> None:
        """Overwrite the table's data and schema with `rows`.

        Existing data is removed only after `rows` has been fully computed. Pass `stored=True` to
        skip the staging copy when `rows` is already materialized in separate files.
        """


@dataclass(frozen=True)
class CatalogTable:
    """A Spark catalog table that downstream queries can read by name."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def create_if_absent(self, rows: DataFrame) -> None:
        if not rows.sparkSession.catalog.tableExists(self.name):
            self.replace(rows)

    def replace(self, rows: DataFrame, *, stored: bool = False) -> None:
        spark = rows.sparkSession
        location = self._location(spark)
        if spark.catalog.tableExists(self.name):
            rows = rows if stored else materialize(rows)
        elif location:
            require_replaceable(spark, location["path"])
        rows.write.mode("overwrite").options(**location).saveAsTable(self.name)

    def _location(self, spark: SparkSession) -> dict[str, str]:
        """Return the table's default session catalog location as an explicit `path` option.

        An interrupted write leaves that directory behind without a catalog entry. Spark then
        refuses to create the table unless the path is set explicitly.
        """
        namespace, _, table_name = self.name.rpartition(".")
        database = spark.catalog.getDatabase(
            namespace or spark.catalog.currentDatabase()
        )
        if database.catalog != _SESSION_CATALOG or not table_name.isidentifier():
            return {}
        return {"path": f"{database.locationUri}/{table_name.lower()}"}


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file or directory."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def create_if_absent(self, rows: DataFrame) -> None:
        if all(name[0] in "._" for name in list_names(rows.sparkSession, self.path)):
            self.replace(rows)

    def replace(self, rows: DataFrame, *, stored: bool = False) -> None:
        require_replaceable(rows.sparkSession, self.path)
        output_df = (
            rows
            if stored or not exists(rows.sparkSession, self.path)
            else materialize(rows)
        )
        output_df.write.mode("overwrite").parquet(self.path)


@dataclass(frozen=True)
class JdbcTable:
    """A table in a relational database.

    `options` are Spark's JDBC options, such as `user`, `password`, and `numPartitions` for the
    number of connections.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table over parallel connections, range-partitioned on `partitionColumn`.

        The default is the first timestamp, date or integer column, in that order of preference,
        because partitioning a log by time causes less skew than partitioning it by ID.
        """
        df = self._load(spark)
        dtypes = (TimestampType, DateType, IntegralType)
        candidate_cols = (
            f.name
            for dtype in dtypes
            for f in df.schema
            if isinstance(f.dataType, dtype)
        )
        column = next(candidate_cols, None)
        if column is None or "partitionColumn" in self.options:
            return df
        bounds_query = f'(SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {self.name}) extent'
        bounds_df = self._load(spark, dbtable=bounds_query)
        lower, upper = bounds_df.select(
            *(F.col(name).cast("string") for name in bounds_df.columns)
        ).first()
        if lower is None:
            return df
        return self._load(
            spark, partitionColumn=column, lowerBound=lower, upperBound=upper
        )

    def create_if_absent(self, rows: DataFrame) -> None:
        rows.write.format("jdbc").options(**self._options()).mode("ignore").save()

    def replace(self, rows: DataFrame, *, stored: bool = False) -> None:
        """Drop, recreate and load the table, then validate the row count.

        If an executor is lost after committing but before reporting success, its partition is
        inserted twice. The full overwrite is retried when the counts do not match.
        """
        output_df = rows if stored else materialize(rows)
        expected_count = output_df.count()
        count_query = f"(SELECT COUNT(*) AS held FROM {self.name}) counted"
        for _attempt in range(3):
            output_df.write.format("jdbc").options(**self._options()).mode(
                "overwrite"
            ).save()
            if (
                self._load(rows.sparkSession, dbtable=count_query).first()[0]
                == expected_count
            ):
                return
        raise OSError(f"{self.name} does not hold the rows that were written to it")

    def _load(self, spark: SparkSession, **overrides: str) -> DataFrame:
        return spark.read.format("jdbc").options(**self._options() | overrides).load()

    def _options(self) -> dict[str, str]:
        defaults = {"fetchsize": "10000", "batchsize": "10000", "numPartitions": "16"}
        return {**defaults, **self.options, "url": self.url, "dbtable": self.name}


def open_table(spec: str, environment: Mapping[str, str] = os.environ) -> Table:
    """Resolve a command-line table spec to a `Table`.

    `db:NAME` is a table in the database at `PERKMILL_DB_URL`. Any other spec is a Parquet path if
    it contains a slash, and a catalog table name otherwise.
    """
    if not spec.startswith(DATABASE_PREFIX):
        return ParquetTable(spec) if "/" in spec else CatalogTable(spec)
    if "PERKMILL_DB_URL" not in environment:
        raise ValueError(
            f"Set PERKMILL_DB_URL to the JDBC address of the database with {spec}"
        )
    options = {
        option: environment[name] for name, option in _DB_OPTIONS if name in environment
    }
    return JdbcTable(
        environment["PERKMILL_DB_URL"], spec.removeprefix(DATABASE_PREFIX), options
    )


def publish(rows: DataFrame, target: Table) -> DataFrame:
    """Overwrite the target table and read it back."""
    target.replace(rows)
    return target.read(rows.sparkSession)
