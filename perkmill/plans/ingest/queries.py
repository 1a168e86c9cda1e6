"""Ingestion queries over the deliveries archived in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.csv_syntax import COMMA_UTF8, SEMICOLON_LATIN1
from perkmill.plans.ingest import export, inspection, loads
from perkmill.plans.ingest.sport_catalog import build_sport_catalog
from perkmill.policy import YEAR_END_POLICY, Policy
from perkmill.sources.csv_archive import get_archived_headers, restore_files
from perkmill.sources.dataset import read_table, table_path
from perkmill.sources.tables import ParquetTable, publish
from perkmill.sources.workspace import Workspace

DIALECTS = {"hr": SEMICOLON_LATIN1, "activity": COMMA_UTF8, "sport": SEMICOLON_LATIN1}


def restore_feed_files(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Restore a feed's archived files into a fresh folder and return its path."""
    folder = Workspace(spark, "restored").folder(feed)
    restore_files(read_table(spark, data_dir, f"{feed}_csv_records"), folder)
    return folder


def read_feed_headers(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the header of each of a feed's archived files."""
    return get_archived_headers(
        read_table(spark, data_dir, f"{feed}_csv_records"), DIALECTS[feed]
    )


def hr_files_load(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Load the HR files into one typed raw table."""
    delivery = loads.load_hr_files(
        spark, restore_feed_files(spark, data_dir, "hr"), policy
    )
    return publish(delivery.rows, Workspace(spark, "hr_load").table("raw_hr"))


def activity_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the activity files into one typed raw table."""
    delivery = loads.load_activity_files(
        spark, restore_feed_files(spark, data_dir, "activity")
    )
    return publish(
        delivery.rows, Workspace(spark, "activity_load").table("raw_activities")
    )


def declared_sports_tolerant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sport questionnaire files, skipping records with too many fields."""
    return loads.load_declared_sports(
        spark, restore_feed_files(spark, data_dir, "sport")
    ).rows


def hr_roster_tolerant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct employee ids in the HR files, tolerating malformed records."""
    return loads.load_roster(spark, restore_feed_files(spark, data_dir, "hr"))


def file_header_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the normalized ASCII and Unicode names for every column of every file."""
    reports = (
        inspection.build_header_report(read_feed_headers(spark, data_dir, feed)).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed in DIALECTS
    )
    return reduce(DataFrame.unionByName, reports)


def hr_file_acceptance(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Validate every HR file before a payroll run."""
    delivery = loads.load_hr_files(
        spark, restore_feed_files(spark, data_dir, "hr"), policy
    )
    return inspection.build_hr_acceptance_report(delivery)


def activities_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the activity log as CSV and read the exported files back."""
    folder = Workspace(spark, "export").folder("activities")
    export.export_activities(read_table(spark, data_dir, "activities"), folder)
    return export.read_export(spark, folder)


def sport_catalog_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the declared sports, falling back to the defaults if there are none."""
    return build_sport_catalog(
        spark, ParquetTable(table_path(data_dir, "declared_sports"))
    )
