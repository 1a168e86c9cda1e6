"""Load folders of delivered files into typed DataFrames."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.parsing import (
    parse_date,
    parse_integer,
    parse_money,
    parse_number,
)
from perkmill.functions.text import normalize_key, numeric_key
from perkmill.plans.ingest.feeds import (
    ACTIVITY_FEED,
    ROSTER_FEED,
    SPORT_FEED,
    build_hr_feed,
)
from perkmill.policy import Policy
from perkmill.session import run_concurrently
from perkmill.sources.csv_feeds import Delivery, Feed, read_delivery
from perkmill.sources.csv_files import read_files
from perkmill.sources.filesystem import require_path
from perkmill.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReadOptions:
    """Options for parsing values in delivered files.

    Attributes:
        missing_values: Additional tokens to treat as null.
        numeric_ids: Whether all-digit ids are compared numerically, so that `007 ` matches `7`.
    """

    missing_values: tuple[str, ...] = ()
    numeric_ids: bool = False

    def employee_id(self) -> Column:
        """Return `employee_id` normalized for use as a join key."""
        normalize = numeric_key if self.numeric_ids else normalize_key
        return normalize(F.col("employee_id")).alias("employee_id")


def read_folder(
    spark: SparkSession, folder: str, feed: Feed, reading: ReadOptions = ReadOptions()
) -> Delivery:
    """Read a feed's fields as strings from a folder's files. Raise if the folder is missing."""
    require_path(spark, folder)
    feed = replace(feed, missing_values=(*feed.missing_values, *reading.missing_values))
    return read_delivery(read_files(spark, [folder], feed.dialect), feed)


def load_hr_files(
    spark: SparkSession,
    folder: str,
    policy: Policy,
    reading: ReadOptions = ReadOptions(),
) -> Delivery:
    """Load the accepted HR files. `km_defaulted` flags rows from files with no distance column."""
    delivery = read_folder(spark, folder, build_hr_feed(policy), reading)
    return replace(
        delivery, rows=delivery.rows.select("file_name", *typed_hr_fields(reading))
    )


def typed_hr_fields(reading: ReadOptions) -> list[Column | str]:
    """Return the column expressions that parse HR feed fields into their target types."""
    return [
        reading.employee_id(),
        parse_money(F.col("gross_salary")).alias("gross_salary"),
        "home_address",
        "commute_mode",
        parse_number(F.col("commute_km")).alias("commute_km"),
        F.col("position.commute_km").isNull().alias("km_defaulted"),
    ]


def load_activity_files(
    spark: SparkSession, folder: str, reading: ReadOptions = ReadOptions()
) -> Delivery:
    """Load the accepted activity files. Values that fail to parse become null."""
    delivery = read_folder(spark, folder, ACTIVITY_FEED, reading)
    rows = delivery.rows.select(
        "file_name",
        "activity_id",
        reading.employee_id(),
        parse_date(F.col("activity_date")).alias("activity_date"),
        "activity_type",
        parse_integer(F.col("duration_min")).alias("duration_min"),
        parse_number(F.col("distance_km")).alias("distance_km"),
        parse_integer(F.col("calories_kcal")).alias("calories_kcal"),
        "description",
    )
    return replace(delivery, rows=rows)


def load_payroll_files(
    spark: SparkSession,
    hr_folder: str,
    activity_folder: str,
    policy: Policy,
    reading: ReadOptions = ReadOptions(),
) -> list[Delivery]:
    """Check that both folders exist, then load the HR and activity files concurrently."""
    require_path(spark, hr_folder)
    require_path(spark, activity_folder)
    return run_concurrently(
        spark,
        lambda: load_hr_files(spark, hr_folder, policy, reading),
        lambda: load_activity_files(spark, activity_folder, reading),
    )


def load_declared_sports(
    spark: SparkSession, folder: str, reading: ReadOptions = ReadOptions()
) -> Delivery:
    """Load the raw sport questionnaire responses, skipping records with too many fields."""
    delivery = read_folder(spark, folder, SPORT_FEED, reading)
    rows = delivery.rows.select("file_name", "employee_id", "declared_sport")
    return replace(delivery, rows=rows)


def load_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct raw employee ids in the HR files, with record and file counts.

    Malformed records are tolerated, so this includes employees from files payroll would reject.
    """
    roster = materialize(
        read_folder(spark, folder, ROSTER_FEED)
        .rows.groupBy("employee_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )
    log.info("%d distinct staff ids in %s", roster.count(), folder)
    return roster
