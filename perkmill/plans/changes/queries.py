"""Entry points that run the change jobs on a data directory."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.plans.changes import bonuses, history
from perkmill.plans.changes.archive import ActivityArchive, summarize_partitions
from perkmill.plans.changes.erasure import ID_COLUMNS, erase_leavers
from perkmill.plans.changes.merges import ActivityTable, MonthlyCounts, StaffTable
from perkmill.policy import YEAR_END_POLICY, Policy
from perkmill.sources.dataset import read_table, read_tables
from perkmill.sources.tables import ParquetTable
from perkmill.sources.workspace import Workspace

# Timestamps at which each job's log is split into batches.
HR_BATCH_CUTOFFS = (datetime(2024, 8, 1, tzinfo=UTC),)
COUNT_LOAD_CUTOFFS = (
    datetime(2024, 12, 15, 9, tzinfo=UTC),
    datetime(2025, 1, 15, 9, tzinfo=UTC),
)
ARCHIVE_LOAD_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)
# Data is erased for employees who left before this timestamp.
ERASURE_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)


def hr_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the HR extract, merge the change log in half-year batches, and return the table."""
    employees, changes = read_tables(spark, data_dir, "employees", "hr_changes")
    table = StaffTable(spark, Workspace(spark, "hr_merge").folder("staff"))
    table.initialize(employees)
    for batch_number, period_filter in enumerate(
        _build_period_filters("changed_at", HR_BATCH_CUTOFFS), start=1
    ):
        table.merge(changes.filter(period_filter), f"changes-{batch_number}")
    return table.read()


def activity_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current activities, merge the tracker's changes, and return the table."""
    activities, changes = read_tables(spark, data_dir, "activities", "activity_changes")
    table = ActivityTable(spark, Workspace(spark, "activity_merge").root)
    table.initialize(activities)
    table.merge(changes, "changes-1")
    return table.read()


def activity_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly counts from three incremental loads, split at the last two payroll runs."""
    activities = read_table(spark, data_dir, "activities")
    counts = MonthlyCounts(spark, Workspace(spark, "monthly_counts").folder("counts"))
    for load_number, period_filter in enumerate(
        _build_period_filters("uploaded_at", COUNT_LOAD_CUTOFFS), start=1
    ):
        counts.add_load(activities.filter(period_filter), load_number)
    return counts.read()


def activity_archive_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log in two loads, split at the new year, and summarize each monthly partition."""
    activities = read_table(spark, data_dir, "activities")
    archive = ActivityArchive(spark, Workspace(spark, "archive").root)
    for load_number, period_filter in enumerate(
        _build_period_filters("uploaded_at", [ARCHIVE_LOAD_CUTOFF]), start=1
    ):
        archive.load(activities.filter(period_filter), f"load-{load_number}")
    totals = summarize_partitions(archive.read(), recent_from=ARCHIVE_LOAD_CUTOFF)
    return totals.withColumnRenamed("recent_count", "second_load_count")


def hr_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the HR change log."""
    return history.build_record_versions(read_table(spark, data_dir, "hr_changes"))


def bonus_prorated(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Prorate the annual bonus by day to account for HR record changes."""
    employees, changes = read_tables(spark, data_dir, "employees", "hr_changes")
    return bonuses.compute_prorated_bonuses(
        employees, changes, policy.year_start, policy.as_of, policy
    )


def bonus_adjustments(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """List the payroll adjustments caused by pending HR changes."""
    employees, changes = read_tables(spark, data_dir, "employees", "hr_changes")
    return bonuses.compute_bonus_adjustments(employees, changes, policy)


def leaver_data_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase former employees from copies of the five personal data tables, and report on each."""
    workspace = Workspace(spark, "erasure")
    copies = {name: ParquetTable(workspace.folder(name)) for name in ID_COLUMNS}
    for name, copy in copies.items():
        copy.replace(read_table(spark, data_dir, name))
    return erase_leavers(spark, copies, ERASURE_CUTOFF, workspace.folder("journal"))


def _build_period_filters(column: str, cutoffs: Sequence[datetime]) -> list[Column]:
    """Build filters for the half-open time ranges before, between and after the cutoffs.

    Every non-null timestamp matches exactly one filter.
    """
    timestamp = F.col(column)
    bounded_filters = [
        (timestamp >= start) & (timestamp < end) for start, end in pairwise(cutoffs)
    ]
    return [timestamp < cutoffs[0], *bounded_filters, timestamp >= cutoffs[-1]]
