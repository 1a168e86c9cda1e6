"""Steps that read, conform and write tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.plans.costs.build import QUALIFIED_MODEL
from perkmill.plans.costs.models import qualify_employees
from perkmill.plans.ingest import feeds
from perkmill.plans.ingest.loads import load_hr_files, read_folder
from perkmill.plans.ingest.queries import (
    read_feed_headers,
    file_header_cleaning,
    restore_feed_files,
    sport_catalog_or_default,
)
from perkmill.policy import YEAR_END_POLICY, Policy
from perkmill.sources.csv_export import read_csv, write_csv
from perkmill.sources.csv_feeds import Feed, raw_headers, with_layout
from perkmill.sources.dataset import read_table, table_path
from perkmill.sources.filesystem import qualified
from perkmill.sources.tables import open_table, publish
from perkmill.sources.workspace import Workspace

HR_FEED = feeds.build_hr_feed(YEAR_END_POLICY)


def hr_file_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the semicolon-delimited Latin-1 HR files as strings, before type casting."""
    return _read_feed_fields(spark, restore_feed_files(spark, data_dir, "hr"), HR_FEED)


def activity_file_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comma-delimited UTF-8 activity files as strings, before type casting."""
    return _read_feed_fields(
        spark, restore_feed_files(spark, data_dir, "activity"), feeds.ACTIVITY_FEED
    )


def roster_file_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read IDs and salaries from the HR files as strings, skipping records with extra fields."""
    return _read_feed_fields(
        spark, restore_feed_files(spark, data_dir, "hr"), feeds.ROSTER_FEED
    )


def raw_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw HR files as an external catalog table and read it by name."""
    table_name = Workspace(spark, "steps").table("employees").name
    spark.catalog.createTable(
        table_name, qualified(spark, table_path(data_dir, "employees")), "parquet"
    )
    return open_table(table_name).read(spark)


def qualified_by_status(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Publish the qualified model and query it by name for counts per status and eligibility."""
    model_table = Workspace(spark, "steps").table(QUALIFIED_MODEL)
    model_table.replace(
        qualify_employees(read_table(spark, data_dir, "employees"), policy)
    )
    return spark.sql(
        "SELECT commute_status, bonus_eligible, count(*) AS model_rows "
        "FROM IDENTIFIER(:model) GROUP BY ALL",
        {"model": model_table.name},
    )


def sport_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sports in use, flagging defaults used when the source is empty or missing."""
    return sport_catalog_or_default(spark, data_dir).select("sport", "is_default")


def replaced_hr_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a catalog table with the HR extract and read it back."""
    target_table = Workspace(spark, "steps").table("raw_hr")
    return publish(read_table(spark, data_dir, "employees"), target_table)


def exported_hr_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the HR extract as CSV files and read it back."""
    employees = read_table(spark, data_dir, "employees")
    export_dir = Workspace(spark, "steps").folder("employees")
    write_csv(employees, export_dir)
    return read_csv(spark, export_dir, employees.schema)


def ascii_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw header to the ASCII column name used by the payroll feeds."""
    return (
        file_header_cleaning(spark, data_dir)
        .select("raw_header", "ascii_name")
        .distinct()
    )


def unicode_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw header to the Unicode column name used by the lenient feeds."""
    return (
        file_header_cleaning(spark, data_dir)
        .select("raw_header", "unicode_name")
        .distinct()
    )


def hr_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source header of each target column per HR file, or null if it is missing."""
    source_headers = [
        F.get(raw_headers(), F.col("position")[field.name] - 1).alias(field.name)
        for field in HR_FEED.fields
    ]
    return with_layout(read_feed_headers(spark, data_dir, "hr"), HR_FEED).select(
        "file_name", *source_headers
    )


def hr_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing required columns and the columns found for each HR file."""
    return with_layout(read_feed_headers(spark, data_dir, "hr"), HR_FEED).select(
        "file_name",
        F.array_join("missing_columns", ",").alias("missing_columns"),
        F.array_join("columns_found", ",").alias("columns_found"),
    )


def defaulted_distances(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return HR records given the default distance because their file has no distance column."""
    hr_records = load_hr_files(
        spark, restore_feed_files(spark, data_dir, "hr"), policy
    ).rows
    return hr_records.filter("km_defaulted").select(
        "file_name", "employee_id", "commute_km"
    )


def _read_feed_fields(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    field_names = [field.name for field in feed.fields]
    return read_folder(spark, input_dir, feed).rows.select("file_name", *field_names)
