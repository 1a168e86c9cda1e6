"""Entry points that run the participation reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from perkmill.plans.participation import estimates, habits, mart, monthly
from perkmill.policy import SCHEME_START, YEAR_END_POLICY, Policy
from perkmill.sources.dataset import read_table, read_tables
from perkmill.sources.workspace import Workspace
from perkmill.sources.tables import publish
from perkmill.sources.workspace import Workspace


def monthly_activity_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly participation by sport, with the month-over-month change."""
    return monthly.summarize_activity_by_sport(
        read_table(spark, data_dir, "activities")
    )


def site_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most active employees for each site and month."""
    return monthly.build_leaderboard(
        *read_tables(spark, data_dir, "employees", "activities")
    )


def late_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity upload lag by month."""
    return monthly.summarize_upload_delays(read_table(spark, data_dir, "activities"))


def weekly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of consecutive active weeks to distinguish regular from sporadic activity."""
    return habits.compute_weekly_streaks(read_table(spark, data_dir, "activities"))


def participation_cohorts(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Report retention for each monthly cohort since the start of the scheme."""
    activities = read_table(spark, data_dir, "activities")
    return habits.compute_cohort_retention(activities, SCHEME_START, policy.as_of)


def declared_vs_practised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sports that employees declare with those they log."""
    declared_sports, activities = read_tables(
        spark, data_dir, "declared_sports", "activities"
    )
    return habits.compare_declared_and_logged_sports(declared_sports, activities)


def approx_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active employees by month, by sport, by both and overall."""
    return estimates.estimate_active_participants(
        read_table(spark, data_dir, "activities")
    )


def approx_trailing_participants(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Publish daily HLL sketches and use them to estimate trailing participant counts per day."""
    daily_sketches = estimates.build_daily_sketches(
        read_table(spark, data_dir, "activities")
    )
    published_sketches = publish(
        daily_sketches, Workspace(spark, "participants").table("daily_participants")
    )
    return estimates.estimate_trailing_participants(
        published_sketches, policy.year_start, policy.as_of
    )


def approx_salary_quantiles(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Estimate salary quantiles by business unit and bonus eligibility."""
    return estimates.estimate_salary_quantiles(
        read_table(spark, data_dir, "employees"), policy
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that log an outsized share of a sport's activities, such as shared terminals."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "activities"))


def activity_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reporting star schema and return the facts joined to their dimensions."""
    workspace = Workspace(spark, "mart")
    targets = {
        name: workspace.table(name) for name in (mart.FACT_TABLE, *mart.DIMENSION_KEYS)
    }
    mart.build_mart(
        *read_tables(spark, data_dir, "activities", "employees", "hr_changes"), targets
    )
    activity_columns = (
        "activity_id",
        "employee_id",
        "activity_date",
        "duration_min",
        "sport",
    )
    hr_columns = ("hr_change_id", "staff_status", "commute_mode")
    return mart.read_mart(spark, targets).select(*activity_columns, *hr_columns)
