"""Read raw tables from a data folder with one `<table>.parquet` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from perkmill.sources.schemas import TABLES


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table using its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several raw tables and return them in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
