"""Entry points for the payroll jobs. Each reads its inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from perkmill.functions.rules import bonus_columns
from perkmill.plans.ingest.loads import ReadOptions, load_hr_files, load_payroll_files
from perkmill.plans.ingest.queries import restore_feed_files
from perkmill.plans.payroll import benefits, controls, dashboards, notice, runs
from perkmill.plans.payroll.catch_up import catch_up, compute_payrolls_as_of
from perkmill.plans.payroll.subsidiaries import run_subsidiaries
from perkmill.policy import YEAR_END_POLICY, Policy
from perkmill.session import run_concurrently
from perkmill.sources.dataset import read_table, read_tables, table_path
from perkmill.sources.scratch import materialize
from perkmill.sources.tables import ParquetTable
from perkmill.sources.workspace import Workspace

# The subsidiaries' systems use additional null tokens and pad their employee ids.
SUBSIDIARY_READ_OPTIONS = ReadOptions(
    ("null", "nan", "None", "n/a", "#N/A"), numeric_ids=True
)


def payroll(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Compute both benefits and the new salary for every employee, without writing output."""
    employees, activities = read_tables(spark, data_dir, "employees", "activities")
    return benefits.payroll(employees, activities, policy)


def payroll_monthly_run(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Run payroll from the input CSV files and return the published table."""
    hr_folder, activity_folder = _restore_input_folders(spark, data_dir)
    target = Workspace(spark, "monthly_run").table("payroll")
    run = runs.run_monthly_payroll(spark, hr_folder, activity_folder, target, policy)
    return run.payroll


def payroll_subsidiary_runs(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Run payroll independently for each subsidiary's HR file and return each run's status."""
    workspace = Workspace(spark, "subsidiaries")
    run_results = run_subsidiaries(
        spark,
        *_restore_input_folders(spark, data_dir),
        workspace.table("payroll"),
        policy,
        run_folder=workspace.folder("runs"),
        reading=SUBSIDIARY_READ_OPTIONS,
    )
    return run_results.withColumnRenamed("subsidiary", "file_name")


def payroll_table_refresh(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Run payroll from the raw tables and return the published table."""
    return runs.refresh_payroll(
        spark,
        employees=ParquetTable(table_path(data_dir, "employees")),
        activities=ParquetTable(table_path(data_dir, "activities")),
        target=Workspace(spark, "refresh").table("payroll"),
        policy=policy,
    )


def payroll_run_summary(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = YEAR_END_POLICY,
    sender: notice.Sender | None = None,
) -> DataFrame:
    """Compute the payroll summary metrics and message, and send the notification."""
    employees = read_table(spark, data_dir, "employees")
    summary = materialize(
        notice.summarize_payroll(employees.withColumns(bonus_columns(policy)))
    )
    notice.send_summary(summary, sender)
    return summary


def payroll_schedule_catch_up(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Backfill the year's twelve monthly runs and return the run log."""
    workspace = Workspace(spark, "catch_up")
    return catch_up(
        *read_tables(spark, data_dir, "employees", "hr_changes", "activities"),
        first_month=policy.year_runs[0].date(),
        last_month=policy.year_runs[-1].date(),
        target=workspace.table("payroll"),
        log_folder=workspace.folder("run_log"),
        policy=policy,
    )


def payroll_run_changes(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """List the employees whose payroll results differ between the last two monthly runs."""
    last_two_runs = policy.year_runs[-2:]
    sources = read_tables(spark, data_dir, "employees", "hr_changes", "activities")
    payrolls = compute_payrolls_as_of(*sources, last_two_runs, policy)
    return controls.diff_payrolls(
        *(payrolls.filter(payrolls.run_at == run) for run in last_two_runs)
    )


def payroll_double_payments(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Find employees in the input HR files who are paid the bonus more than once."""
    hr = load_hr_files(spark, restore_feed_files(spark, data_dir, "hr"), policy)
    return controls.find_duplicate_payments(hr.rows, policy)


def payroll_near_missed_ids(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Find employees whose activities fail to join due to padding or leading zeros in the id."""
    hr_folder, activity_folder = _restore_input_folders(spark, data_dir)
    hr, activities = load_payroll_files(spark, hr_folder, activity_folder, policy)
    return controls.find_id_format_mismatches(hr.rows, activities.rows, policy)


def benefits_by_stated_rules(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Compute both benefits under the written policy for the last full calendar year."""
    employees, activities = read_tables(spark, data_dir, "employees", "activities")
    return benefits.compute_benefits_by_stated_rules(
        employees, activities, policy, policy.last_full_year
    )


def rule_set_disagreements(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """List the employees whose eligibility differs between payroll and the cost report."""
    employees, activities = read_tables(spark, data_dir, "employees", "activities")
    return benefits.find_rule_set_disagreements(employees, activities, policy)


def payroll_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Roll up payroll by area, site and business unit."""
    tables = read_tables(spark, data_dir, "employees", "activities", "sites")
    return dashboards.rollup_by_org_hierarchy(*tables, policy)


def bonus_by_salary_decile(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Summarize the bonus distribution by salary decile."""
    return dashboards.summarize_bonus_by_decile(
        read_table(spark, data_dir, "employees"), policy
    )


def manager_bonus_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Aggregate bonuses over each manager's direct and indirect reports."""
    return dashboards.summarize_bonus_by_manager(
        read_table(spark, data_dir, "employees"), policy
    )


def _restore_input_folders(spark: SparkSession, data_dir: str) -> list[str]:
    return run_concurrently(
        spark,
        lambda: restore_feed_files(spark, data_dir, "hr"),
        lambda: restore_feed_files(spark, data_dir, "activity"),
    )
