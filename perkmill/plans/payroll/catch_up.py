"""Backfill missed monthly payroll runs using the data available as of each run."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.dates import format_iso_date, utc_day
from perkmill.operators.joins import join_lookup
from perkmill.periods import get_monthly_runs
from perkmill.plans.changes.history import get_staff_as_of
from perkmill.plans.payroll.benefits import compute_payroll_from_counts
from perkmill.plans.payroll.notice import (
    Sender,
    bonus_aggregates,
    send_notification,
    with_message,
)
from perkmill.policy import Policy
from perkmill.sources.frames import literal_rows
from perkmill.sources.incremental import BatchLog
from perkmill.sources.scratch import materialize
from perkmill.sources.tables import Table

RUN_LOG_SCHEMA = (
    "run_at timestamp, employee_count bigint, wellness_count bigint, bonus_count bigint, "
    "bonus_total decimal(28,2)"
)


def catch_up(
    employees: DataFrame,
    hr_changes: DataFrame,
    activities: DataFrame,
    *,
    first_month: date,
    last_month: date,
    target: Table,
    log_folder: str,
    policy: Policy,
    runs_per_step: int = 6,
    sender: Sender | None = None,
) -> DataFrame:
    """Backfill runs in the month range that are missing from the run log, and return the log.

    Sources are read once for all pending runs, which are processed in batches of `runs_per_step`.
    Each batch overwrites the payroll table with its last run and then logs its runs in one append,
    so a failure loses at most one batch. Backfilling a gap before an already logged run leaves the
    payroll table unchanged. A notification is sent for each run after it is logged.
    """
    spark = employees.sparkSession
    run_log = BatchLog(spark, log_folder, RUN_LOG_SCHEMA)
    # Safe to collect: the log has one row per month.
    completed_runs = {
        row[0] for row in run_log.read().select(F.unix_seconds("run_at")).collect()
    }
    pending_runs = [
        run
        for run in get_monthly_runs(first_month, last_month)
        if run.timestamp() not in completed_runs
    ]
    if not pending_runs:
        return run_log.read()
    payrolls = compute_payrolls_as_of(
        employees, hr_changes, activities, pending_runs, policy
    )
    for batch in batched(pending_runs, runs_per_step):
        if all(
            completed_run < batch[-1].timestamp() for completed_run in completed_runs
        ):
            target.replace(payrolls.filter(F.col("run_at") == batch[-1]).drop("run_at"))
        batch_label = f"{batch[0]:%Y-%m}_{batch[-1]:%Y-%m}"
        logged_runs = run_log.append(
            _summarize_runs(spark, payrolls, batch), batch_label
        )
        for summary_row in sorted(
            with_message(logged_runs, format_iso_date(utc_day("run_at"))).collect()
        ):
            send_notification(summary_row.message, sender)
    return run_log.read()


def compute_payrolls_as_of(
    employees: DataFrame,
    hr_changes: DataFrame,
    activities: DataFrame,
    run_times: Sequence[datetime],
    policy: Policy,
) -> DataFrame:
    """Compute payroll as of each `run_at` by exploding one materialized row per HR record version."""
    cumulative_counts = F.array(
        *(F.count_if(F.col("uploaded_at") <= run_at) for run_at in run_times)
    )
    activity_counts = (
        activities.filter(
            F.col("activity_type").isNotNull() & (F.col("uploaded_at") <= run_times[-1])
        )
        .groupBy("employee_id")
        .agg(cumulative_counts.alias("counts"))
    )
    versions = materialize(
        join_lookup(
            get_staff_as_of(employees, hr_changes, run_times),
            activity_counts,
            "employee_id",
        )
    )
    versions_per_run = versions.withColumn(
        "step", F.explode(F.sequence("first_step", "last_step"))
    )
    employees_with_counts = versions_per_run.withColumns(
        {
            "run_at": F.get(F.lit(list(run_times)), "step"),
            "activity_count": F.coalesce(F.get("counts", "step"), F.lit(0)),
        }
    )
    return compute_payroll_from_counts(employees_with_counts, policy, "run_at")


def _summarize_runs(
    spark: SparkSession, payrolls: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    run_metrics = (
        payrolls.filter(F.col("run_at").isin(*run_times))
        .groupBy("run_at")
        .agg(
            F.count("*").alias("employee_count"),
            F.count_if("wellness_eligible").alias("wellness_count"),
            *bonus_aggregates(),
        )
    )
    all_runs = literal_rows(
        spark, [(run_at,) for run_at in run_times], "run_at timestamp"
    )
    return all_runs.join(run_metrics, "run_at", "left").fillna(0)
