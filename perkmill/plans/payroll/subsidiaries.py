"""Payroll for a group whose subsidiaries each deliver one HR file, and succeed or fail alone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.plans.common import with_typed_count
from perkmill.plans.ingest.feeds import build_hr_feed
from perkmill.plans.ingest.loads import (
    ReadOptions,
    load_activity_files,
    read_folder,
    typed_hr_fields,
)
from perkmill.plans.payroll.benefits import compute_payroll_from_counts
from perkmill.plans.payroll.notice import (
    Sender,
    bonus_aggregates,
    send_notification,
    with_message,
)
from perkmill.policy import Policy
from perkmill.session import run_concurrently
from perkmill.sources.csv_feeds import ACCEPTED
from perkmill.sources.filesystem import relative_path
from perkmill.sources.journal import Journal
from perkmill.sources.scratch import materialize
from perkmill.sources.tables import ParquetTable, Table

PUBLISHED = "published"
METRIC_COLUMNS = (
    "employee_count",
    "activity_total",
    "wellness_count",
    "bonus_count",
    "bonus_total",
)


def run_subsidiaries(
    spark: SparkSession,
    hr_folder: str,
    activity_folder: str,
    target: Table,
    policy: Policy,
    *,
    run_folder: str,
    reading: ReadOptions = ReadOptions(),
    sender: Sender | None = None,
) -> DataFrame:
    """Run payroll for every HR file against all activity files, and return one row per run.

    A subsidiary is identified by its file's path relative to `hr_folder`. Its run status is
    `published`, `empty` or `refused`. A published run overwrites that subsidiary's rows in the
    target and sends one notification; all other rows are preserved. The runs share a single pass
    over the files. `run_folder` holds the `Journal` used to recover the target, and the `verdicts`
    table with each input file's validation status.
    """
    hr, activities = run_concurrently(
        spark,
        lambda: read_folder(spark, hr_folder, build_hr_feed(policy), reading),
        lambda: load_activity_files(spark, activity_folder, reading),
    )
    file_statuses = hr.verdicts().withColumn("feed", F.lit("hr"))
    file_statuses = file_statuses.union(
        activities.verdicts().withColumn("feed", F.lit("activity"))
    )
    ParquetTable(f"{run_folder}/verdicts").replace(file_statuses)

    subfolder = F.regexp_replace(
        relative_path(spark, hr_folder, F.col("file_id")), r"[^/]*\z", ""
    )
    subsidiary = F.concat(subfolder, "file_name").alias("subsidiary")
    employees = hr.rows.select(subsidiary, *typed_hr_fields(reading))
    with_counts = with_typed_count(employees, activities.rows, "activity_count")
    payroll_df = materialize(
        compute_payroll_from_counts(with_counts, policy, "subsidiary")
    )
    runs = materialize(
        _with_run_metrics(hr.files.select(subsidiary, _run_status()), payroll_df)
    )
    published_runs = runs.filter(F.col("status") == PUBLISHED)

    journal = Journal(spark, f"{run_folder}/journal", {"payroll": target})
    journal.recover()
    target.create_if_absent(payroll_df.limit(0))
    unchanged_df = target.read(spark).join(published_runs, "subsidiary", "anti")
    journal.replace({"payroll": unchanged_df.unionByName(payroll_df)})
    for notification in with_message(
        published_runs, F.col("subsidiary")
    ).toLocalIterator():
        send_notification(notification.message, sender)
    return runs


def _run_status() -> Column:
    no_header = F.col("header").isNull() | (F.col("header") == F.array(F.lit("")))
    is_empty = no_header & (F.col("data_records") == 0) & ~F.col("is_hidden")
    status = F.when(is_empty, "empty").when(F.col("verdict") == ACCEPTED, PUBLISHED)
    return status.otherwise("refused").alias("status")


def _with_run_metrics(runs: DataFrame, payroll_df: DataFrame) -> DataFrame:
    metrics_df = payroll_df.groupBy("subsidiary").agg(
        F.count("*").alias("employee_count"),
        F.sum("activity_count").alias("activity_total"),
        F.count_if("wellness_eligible").alias("wellness_count"),
        *bonus_aggregates(),
    )
    metric_exprs = {
        name: F.when(F.col("status") == PUBLISHED, F.zeroifnull(name))
        for name in METRIC_COLUMNS
    }
    return runs.join(metrics_df, "subsidiary", "left").withColumns(metric_exprs)
