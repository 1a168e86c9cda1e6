"""Payroll runs that overwrite the payroll table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.money import total
from perkmill.plans.ingest.loads import ReadOptions, load_payroll_files
from perkmill.plans.payroll.benefits import payroll
from perkmill.plans.payroll.notice import Sender, send_summary, summarize_payroll
from perkmill.policy import Policy
from perkmill.sources.csv_feeds import ACCEPTED, Delivery
from perkmill.sources.tables import Table, publish

log = logging.getLogger(__name__)


class RejectedFilesError(ValueError):
    """Raised when input files are rejected in strict mode."""


@dataclass(frozen=True)
class PayrollRun:
    """The result of a monthly payroll run.

    Attributes:
        payroll: The published payroll table.
        refused_files: The rejected files, with the rejection reason.
        hr_rows: Number of records read from the accepted HR files.
        activity_rows: Number of records read from the accepted activity files.
        summary: The notification metrics; `employee_count` is the number of rows written.
    """

    payroll: DataFrame
    refused_files: DataFrame
    hr_rows: int
    activity_rows: int
    summary: Row


def run_monthly_payroll(
    spark: SparkSession,
    hr_folder: str,
    activity_folder: str,
    target: Table,
    policy: Policy,
    *,
    strict: bool = False,
    reading: ReadOptions = ReadOptions(),
    sender: Sender | None = None,
) -> PayrollRun:
    """Load the HR and activity CSV files, overwrite the payroll table and send a summary.

    The run fails without modifying the target if a folder is missing, or if `strict` is set and
    any file is rejected. Empty and hidden files count as rejected.
    """
    hr, activities = load_payroll_files(
        spark, hr_folder, activity_folder, policy, reading
    )
    hr_stats = _collect_load_stats(hr)
    activity_stats = _collect_load_stats(activities)
    rejected_count = hr_stats.refused + activity_stats.refused
    log.info(
        "Read %d HR rows and %d activity rows; %d files refused",
        hr_stats.rows,
        activity_stats.rows,
        rejected_count,
    )
    if strict and rejected_count:
        raise RejectedFilesError(
            f"{rejected_count} files were refused; see the warnings"
        )
    payroll_df = publish(payroll(hr.rows, activities.rows, policy), target)
    summary = send_summary(summarize_payroll(payroll_df), sender)
    log.info("Wrote %d rows to %s", summary.employee_count, target)
    rejected_files = hr.refused().unionByName(activities.refused())
    return PayrollRun(
        payroll_df, rejected_files, hr_stats.rows, activity_stats.rows, summary
    )


def refresh_payroll(
    spark: SparkSession,
    employees: Table,
    activities: Table,
    target: Table,
    policy: Policy,
    sender: Sender | None = None,
) -> DataFrame:
    """Rebuild the payroll table from the two raw tables, send a summary and return the table."""
    payroll_df = publish(
        payroll(employees.read(spark), activities.read(spark), policy), target
    )
    send_summary(summarize_payroll(payroll_df), sender)
    return payroll_df


def _collect_load_stats(delivery: Delivery) -> Row:
    is_accepted = F.col("verdict") == ACCEPTED
    return delivery.files.agg(
        total(F.when(is_accepted, F.col("data_records"))).alias("rows"),
        F.count_if(~is_accepted).alias("refused"),
    ).first()
