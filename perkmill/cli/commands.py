"""CLI command handlers and their options. Business logic lives in `plans` and `streaming`."""

import logging
import os
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from perkmill.catalog import discover_queries, run_query
from perkmill.cli.options import (
    POLICY_OPTIONS,
    READ_OPTIONS,
    Option,
    choice,
    folder,
    month,
    option,
    build_policy,
    build_read_options,
    table,
)
from perkmill.plans.changes.archive import ActivityArchive
from perkmill.plans.changes.erasure import ID_COLUMNS, erase_leavers
from perkmill.plans.changes.merges import ActivityTable, MonthlyCounts, StaffTable
from perkmill.plans.commute.distances import RouteMap, check_route_distances
from perkmill.plans.costs.build import build_and_check
from perkmill.plans.ingest import loads
from perkmill.plans.ingest.export import export_activities
from perkmill.plans.participation import mart
from perkmill.plans.payroll.catch_up import catch_up
from perkmill.plans.payroll.controls import diff_payrolls
from perkmill.plans.payroll.notice import Sender, webhook_sender
from perkmill.plans.payroll.runs import refresh_payroll, run_monthly_payroll
from perkmill.plans.payroll.subsidiaries import PUBLISHED, run_subsidiaries
from perkmill.plans.quality.activity_log import quarantine_activities
from perkmill.plans.quality.staff import quarantine_staff
from perkmill.sources.csv_archive import restore_files
from perkmill.sources.csv_feeds import Delivery
from perkmill.sources.incremental import MergeOnReadTable
from perkmill.sources.tables import open_table
from perkmill.streaming.alerts import WellnessAlerts
from perkmill.streaming.bursts import UploadBursts
from perkmill.streaming.change_feeds import BonusState, ChangeIngest, RetractingCounts
from perkmill.streaming.claim_evidence import ClaimEvidence
from perkmill.streaming.file_counts import FileCounts
from perkmill.streaming.live_payroll import LivePayroll
from perkmill.streaming.site_costs import SiteCosts
from perkmill.streaming.weekly_totals import WeeklyTotals

log = logging.getLogger(__name__)

CommandHandler = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    """A command handler and its options. The handler's docstring is used as the help text."""

    run: CommandHandler
    options: tuple[Option, ...]


class ChecksFailedError(ValueError):
    """Raised when a run completes but its data fails validation."""


COMMANDS: dict[str, Command] = {}
STREAMING_JOBS = {
    "change-ingest": ChangeIngest,
    "bonus-state": BonusState,
    "retractions": RetractingCounts,
    "file-counts": FileCounts,
    "site-costs": SiteCosts,
    "alerts": WellnessAlerts,
    "weekly-totals": WeeklyTotals,
    "bursts": UploadBursts,
    "claim-evidence": ClaimEvidence,
    "payroll": LivePayroll,
}
# Tables required to initialize each streaming job, in argument order.
BOOTSTRAP_TABLES = {
    "site-costs": ("employees",),
    "retractions": ("activities",),
    "payroll": ("employees", "activities"),
}

EMPLOYEES_OPTION = table("--employees", "raw HR table")
ACTIVITIES_OPTION = table("--activities", "raw activity log")
TARGET_OPTION = table("--target", "table to replace")
OUTPUT_OPTION = table(
    "--target", "table to replace; without it some rows are shown", required=False
)
HR_CHANGES_OPTION = table("--hr-changes", "HR change log")
DELIVERY_OPTIONS = (
    choice("feed", "kind of file", ("hr", "activities", "sports")),
    folder("--folder", "the CSV files"),
    table("--verdicts", "table to replace with each file's verdict", required=False),
    *READ_OPTIONS,
)
PAYROLL_FILE_OPTIONS = (
    folder("--hr-folder", "semicolon Latin-1 HR files"),
    folder("--activity-folder", "comma UTF-8 activity files"),
    *READ_OPTIONS,
)
BATCH_OPTION = option(
    "--batch", "its number; one that is in already is skipped", type=int, required=True
)


def command(name: str, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
    """Register a function as a command."""

    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = Command(handler, options)
        return handler

    return register


@command(
    "payroll",
    *PAYROLL_FILE_OPTIONS,
    TARGET_OPTION,
    option(
        "--strict", "fail before any write if a file is refused", action="store_true"
    ),
    *POLICY_OPTIONS,
)
def _run_payroll(spark: SparkSession, args: Namespace) -> None:
    """Run payroll from CSV files and send a notification to PERKMILL_WEBHOOK_URL, if set."""
    run_monthly_payroll(
        spark,
        args.hr_folder,
        args.activity_folder,
        args.target,
        build_policy(args),
        strict=args.strict,
        reading=build_read_options(args),
        sender=_get_webhook_sender(),
    )


@command(
    "subsidiaries",
    *PAYROLL_FILE_OPTIONS,
    TARGET_OPTION,
    folder("--run-folder", "where the journal and the files' verdicts are kept"),
    *POLICY_OPTIONS,
)
def _run_subsidiary_payrolls(spark: SparkSession, args: Namespace) -> None:
    """Run payroll independently for each HR file; fail if any run was not published."""
    runs_df = run_subsidiaries(
        spark,
        args.hr_folder,
        args.activity_folder,
        args.target,
        build_policy(args),
        run_folder=args.run_folder,
        reading=build_read_options(args),
        sender=_get_webhook_sender(),
    )
    if failed_count := runs_df.filter(runs_df.status != PUBLISHED).count():
        raise ChecksFailedError(
            f"{failed_count} runs failed; those subsidiaries keep their earlier rows"
        )


@command("refresh", EMPLOYEES_OPTION, ACTIVITIES_OPTION, TARGET_OPTION, *POLICY_OPTIONS)
def _refresh_payroll(spark: SparkSession, args: Namespace) -> None:
    """Run payroll from raw tables."""
    refresh_payroll(
        spark,
        args.employees,
        args.activities,
        args.target,
        build_policy(args),
        _get_webhook_sender(),
    )


@command(
    "catch-up",
    EMPLOYEES_OPTION,
    HR_CHANGES_OPTION,
    ACTIVITIES_OPTION,
    month("--first-month", "month of the first run"),
    month("--last-month", "month of the last run"),
    TARGET_OPTION,
    folder("--run-log", "where finished runs are recorded"),
    *POLICY_OPTIONS,
)
def _backfill_payroll(spark: SparkSession, args: Namespace) -> None:
    """Backfill the monthly payroll runs missing from the run log."""
    catch_up(
        *(
            source.read(spark)
            for source in (args.employees, args.hr_changes, args.activities)
        ),
        first_month=args.first_month,
        last_month=args.last_month,
        target=args.target,
        log_folder=args.run_log,
        policy=build_policy(args),
        sender=_get_webhook_sender(),
    )


@command(
    "compare",
    table("--before", "earlier payroll"),
    table("--after", "later payroll"),
    OUTPUT_OPTION,
)
def _compare_payrolls(spark: SparkSession, args: Namespace) -> None:
    """List the employees whose results differ between two payroll tables."""
    _write_or_show(diff_payrolls(args.before.read(spark), args.after.read(spark)), args)


@command(
    "costs",
    EMPLOYEES_OPTION,
    ACTIVITIES_OPTION,
    table("--qualified", "first model, to replace"),
    table("--report", "second model, to replace"),
    *POLICY_OPTIONS,
)
def _build_cost_models(spark: SparkSession, args: Namespace) -> None:
    """Build and validate both cost models."""
    sources = args.employees.read(spark), args.activities.read(spark)
    if not build_and_check(
        *sources, args.qualified, args.report, build_policy(args)
    ).passed:
        raise ChecksFailedError(
            "The cost models are stored, but they do not pass their checks"
        )


@command("inspect", *DELIVERY_OPTIONS, *POLICY_OPTIONS)
def _validate_files(spark: SparkSession, args: Namespace) -> None:
    """Validate a folder of CSV files without loading it; fail if any would be rejected."""
    rejected_count = _load_delivery(spark, args).refused().count()
    if rejected_count:
        raise ChecksFailedError(f"{rejected_count} files would be refused")


@command("load", *DELIVERY_OPTIONS, TARGET_OPTION, *POLICY_OPTIONS)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV files into a raw table."""
    args.target.replace(_load_delivery(spark, args).rows)


@command("roster", folder("--folder", "the HR files"), OUTPUT_OPTION)
def _list_employee_ids(spark: SparkSession, args: Namespace) -> None:
    """List the employee ids in HR files, tolerating malformed records."""
    _write_or_show(loads.load_roster(spark, args.folder), args)


@command("export", ACTIVITIES_OPTION, folder("--folder", "export to replace"))
def _export_activities(spark: SparkSession, args: Namespace) -> None:
    """Export the activity log as CSV files in the payroll input format."""
    export_activities(args.activities.read(spark), args.folder)


@command(
    "restore",
    table("--archive", "archived records"),
    folder("--folder", "a new folder"),
)
def _restore_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Restore archived deliveries as CSV files."""
    restore_files(args.archive.read(spark), args.folder)


@command(
    "quarantine",
    EMPLOYEES_OPTION,
    ACTIVITIES_OPTION,
    folder("--folder", "gets a subfolder per table"),
)
def _quarantine_invalid_rows(spark: SparkSession, args: Namespace) -> None:
    """Write invalid HR and activity rows, with rejection reasons, separately from valid rows."""
    employees_df = args.employees.read(spark)
    quarantine_staff(employees_df, f"{args.folder}/employees")
    quarantine_activities(
        args.activities.read(spark), employees_df, f"{args.folder}/activities"
    )


@command(
    "routes",
    EMPLOYEES_OPTION,
    table("--paths", "footpaths and cycle routes between junctions"),
    table("--homes", "postcode and junction_id"),
    table("--gates", "site_id and junction_id"),
    OUTPUT_OPTION,
    *POLICY_OPTIONS,
)
def _validate_commutes(spark: SparkSession, args: Namespace) -> None:
    """Validate declared commutes against the shortest paths in a route network."""
    network = RouteMap(
        *(source.read(spark) for source in (args.paths, args.homes, args.gates))
    )
    _write_or_show(
        check_route_distances(args.employees.read(spark), network, build_policy(args)),
        args,
    )


@command(
    "merge",
    choice("log", "kind of change", ("hr", "activities")),
    folder("--folder", "where the table is kept"),
    table("--start-from", "rows that a new table begins with"),
    table("--changes", "one batch of the change log"),
    BATCH_OPTION,
    OUTPUT_OPTION,
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of changes into a stored table."""
    merged_table = {"hr": StaffTable, "activities": ActivityTable}[args.log](
        spark, args.folder
    )
    merged_table.initialize(args.start_from.read(spark))
    merged_table.merge(args.changes.read(spark), f"changes-{args.batch}")
    _write_or_show_merged(merged_table, args)


@command(
    "count",
    folder("--folder", "where the counts are kept"),
    table("--uploads", "one load of new activity rows"),
    BATCH_OPTION,
    OUTPUT_OPTION,
)
def _update_monthly_counts(spark: SparkSession, args: Namespace) -> None:
    """Update the stored monthly counts with a batch of uploads."""
    counts = MonthlyCounts(spark, args.folder)
    counts.add_load(args.uploads.read(spark), args.batch)
    _write_or_show_merged(counts, args)


@command(
    "archive",
    folder("--folder", "where the archive is kept"),
    table("--uploads", "one load of new activity rows"),
    BATCH_OPTION,
)
def _archive_uploads(spark: SparkSession, args: Namespace) -> None:
    """Add a batch of uploads to the archive, partitioned by month."""
    ActivityArchive(spark, args.folder).load(
        args.uploads.read(spark), f"load-{args.batch}"
    )


@command(
    "mart",
    ACTIVITIES_OPTION,
    EMPLOYEES_OPTION,
    HR_CHANGES_OPTION,
    option(
        "--prefix",
        "what precedes each table's name, such as 'mart.' or 'out/'",
        required=True,
    ),
)
def _build_mart(spark: SparkSession, args: Namespace) -> None:
    """Build the reporting mart's fact and dimension tables."""
    targets = {
        name: open_table(args.prefix + name)
        for name in (mart.FACT_TABLE, *mart.DIMENSION_KEYS)
    }
    sources = (
        source.read(spark)
        for source in (args.activities, args.employees, args.hr_changes)
    )
    mart.build_mart(*sources, targets)


@command(
    "erase",
    *(
        table("--" + name.replace("_", "-"), "stored table to erase in")
        for name in ID_COLUMNS
    ),
    option(
        "--before",
        "erase those who left before it",
        type=date.fromisoformat,
        required=True,
    ),
    folder("--journal", "where an unfinished erasure is recorded"),
    OUTPUT_OPTION,
)
def _erase_former_employees(spark: SparkSession, args: Namespace) -> None:
    """Permanently delete former employees from the stored tables."""
    tables = {name: getattr(args, name) for name in ID_COLUMNS}
    cutoff = datetime.combine(args.before, time(), UTC)
    _write_or_show(erase_leavers(spark, tables, cutoff, args.journal), args)


@command(
    "stream",
    choice("job", "streaming job", STREAMING_JOBS),
    folder("--folder", "where its checkpoint and tables are kept"),
    folder("--watch", "where files arrive, one folder per source", nargs="+"),
    option(
        "--start-from", "the tables that the job begins with", nargs="+", default=()
    ),
    option(
        "--every", "keep running, at an interval such as '1 minute'", metavar="INTERVAL"
    ),
    OUTPUT_OPTION,
    *POLICY_OPTIONS,
)
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job once on the available files, or on a processing-time trigger."""
    job = STREAMING_JOBS[args.job](spark, args.folder, build_policy(args))
    if isinstance(job, LivePayroll):
        job.sender, job.target = _get_webhook_sender(), (
            args.target if args.every else None
        )
    if required_tables := BOOTSTRAP_TABLES.get(args.job):
        if len(args.start_from) != len(required_tables):
            raise ValueError(
                f"{args.job} needs --start-from with {' and '.join(required_tables)}"
            )
        job.initialize(*(open_table(name).read(spark) for name in args.start_from))
    if args.every:
        job.start(*job.watch(*args.watch), processingTime=args.every).awaitTermination()
    else:
        job.catch_up(*job.watch(*args.watch))
    _write_or_show(job.result(), args)


@command(
    "query",
    option("name", "see `perkmill list`", choices=discover_queries(), metavar="NAME"),
    folder("--data", "holds each raw table as <table>.parquet"),
    OUTPUT_OPTION,
    *POLICY_OPTIONS,
)
def _run_named_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder."""
    _write_or_show(run_query(args.name, spark, args.data, build_policy(args)), args)


def _get_webhook_sender() -> Sender | None:
    webhook_url = os.environ.get("PERKMILL_WEBHOOK_URL")
    return webhook_sender(webhook_url) if webhook_url else None


def _load_delivery(spark: SparkSession, args: Namespace) -> Delivery:
    if args.feed == "hr":
        delivery = loads.load_hr_files(
            spark, args.folder, build_policy(args), build_read_options(args)
        )
    else:
        loader = (
            loads.load_declared_sports
            if args.feed == "sports"
            else loads.load_activity_files
        )
        delivery = loader(spark, args.folder, build_read_options(args))
    if args.verdicts:
        args.verdicts.replace(delivery.verdicts())
    return delivery


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.target:
        args.target.replace(df)
    else:
        df.show(truncate=60)


def _write_or_show_merged(merged_table: MergeOnReadTable, args: Namespace) -> None:
    _write_or_show(merged_table.read(), args)
    if superseded_paths := merged_table.superseded():
        log.info(
            "The Parquet files up to those in %s are no longer read",
            superseded_paths[-1],
        )
