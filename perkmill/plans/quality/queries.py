"""Entry points for the data-quality jobs. Each reads its inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.plans.quality import activity_log, profiles, staff
from perkmill.policy import YEAR_END_POLICY, Policy
from perkmill.sources.dataset import read_table, read_tables
from perkmill.sources.workspace import Workspace


def hr_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid HR rows and list each once per failed check."""
    folder = Workspace(spark, "hr_checks").folder("employees")
    validation = staff.quarantine_staff(
        read_table(spark, data_dir, "employees"), folder
    )
    return staff.explode_check_failures(validation.quarantined)


def repeated_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate employee id and whether its rows conflict."""
    return staff.find_duplicate_ids(read_table(spark, data_dir, "employees"))


def hr_unit_slips(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Find salaries with an extra digit and distances in metres, and their effect on bonuses."""
    return staff.find_unit_errors(read_table(spark, data_dir, "employees"), policy)


def employee_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all employees and flag the twenty sampled for an audit."""
    return staff.draw_audit_sample(read_table(spark, data_dir, "employees"))


def activity_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid activity rows and list them with their failure reasons."""
    activities, employees = read_tables(spark, data_dir, "activities", "employees")
    folder = Workspace(spark, "validation").folder("activities")
    return activity_log.quarantine_activities(
        activities, employees, folder
    ).quarantined.select(
        "activity_id",
        "uploaded_at",
        "employee_id",
        F.array_join("reasons", ",").alias("reasons"),
    )


def activities_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw log, keeping the latest row per activity."""
    return activity_log.get_latest_versions(read_table(spark, data_dir, "activities"))


def activity_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every raw activity row an id that is stable across reruns."""
    return activity_log.assign_row_ids(read_table(spark, data_dir, "activities"))


def orphan_activities(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Summarize the activities with no matching employee in the HR table."""
    activities, employees = read_tables(spark, data_dir, "activities", "employees")
    return activity_log.find_orphan_activities(activities, employees, policy)


def activity_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities whose duration is an outlier for their activity type."""
    return activity_log.find_duration_outliers(
        read_table(spark, data_dir, "activities")
    )


def upload_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with abnormally high or low activity upload volume."""
    return activity_log.check_upload_volumes(read_table(spark, data_dir, "activities"))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the HR and activity tables."""
    names = ("employees", "activities")
    return profiles.profile_columns(
        {name: read_table(spark, data_dir, name) for name in names}
    )


def source_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the employee ids in the three raw tables against the HR table."""
    names = ("employees", "activities", "declared_sports")
    tables = {name: read_table(spark, data_dir, name) for name in names}
    return profiles.reconcile_headcounts(tables, master="employees")
