"""Entry points that run each streaming job over the full logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from perkmill.policy import YEAR_END_POLICY, Policy
from perkmill.sources.dataset import read_table, read_tables
from perkmill.sources.workspace import Workspace
from perkmill.streaming.alerts import WellnessAlerts
from perkmill.streaming.bursts import UploadBursts
from perkmill.streaming.change_feeds import BonusState, ChangeIngest, RetractingCounts
from perkmill.streaming.claim_evidence import ClaimEvidence
from perkmill.streaming.file_counts import FileCounts
from perkmill.streaming.job import StreamJob
from perkmill.streaming.live_payroll import LivePayroll
from perkmill.streaming.replay import replay_files, replay_logs
from perkmill.streaming.site_costs import SiteCosts
from perkmill.streaming.weekly_totals import WeeklyTotals

TIME_COLUMNS = {
    "activities": "uploaded_at",
    "activity_changes": "changed_at",
    "hr_changes": "changed_at",
}


def stream_activity_change_ingest(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Ingest the activity tracker's CDC stream into a typed change log."""
    return _replay_tables(
        _create_job(spark, ChangeIngest, policy), data_dir, "activity_changes"
    ).result()


def stream_bonus_state(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Maintain the current bonus for each employee in the HR CDC stream."""
    return _replay_tables(
        _create_job(spark, BonusState, policy), data_dir, "hr_changes"
    ).result()


def stream_wellness_with_retractions(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Update wellness eligibility as activities are inserted, deleted or reassigned."""
    job = _create_job(spark, RetractingCounts, policy)
    job.initialize(read_table(spark, data_dir, "activities"))
    return _replay_tables(job, data_dir, "activity_changes").result()


def stream_activity_file_counts(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Update each employee's activity count as activity files arrive."""
    job = _create_job(spark, FileCounts, policy)
    replay_files(job, read_table(spark, data_dir, "activity_csv_records"))
    return job.result()


def stream_live_site_costs(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Update per-site costs as activities arrive and check the total against the budget."""
    job = _create_job(spark, SiteCosts, policy)
    job.initialize(read_table(spark, data_dir, "employees"))
    return _replay_tables(job, data_dir, "activities").result()


def stream_wellness_alerts(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Emit one alert when an employee reaches the wellness threshold in a calendar year."""
    return _replay_tables(
        _create_job(spark, WellnessAlerts, policy), data_dir, "activities"
    ).result()


def stream_weekly_sport_totals(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Maintain weekly totals per sport, counting late uploads separately."""
    return _replay_tables(
        _create_job(spark, WeeklyTotals, policy), data_dir, "activities"
    ).result()


def stream_upload_bursts(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Detect sessions in which an employee's uploads reach the wellness threshold."""
    job = _replay_tables(
        _create_job(spark, UploadBursts, policy), data_dir, "activities"
    )
    job.end()
    return job.result()


def stream_commute_claim_evidence(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Join active-commute claims to subsequent activities."""
    job = _create_job(spark, ClaimEvidence, policy)
    return _replay_tables(job, data_dir, "hr_changes", "activities").result()


def stream_payroll_table(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Maintain the full payroll table from the HR and activity CDC streams."""
    job = _create_job(spark, LivePayroll, policy)
    job.initialize(*read_tables(spark, data_dir, "employees", "activities"))
    return _replay_tables(job, data_dir, "hr_changes", "activity_changes").result()


def _create_job[Job: StreamJob](
    spark: SparkSession, job_class: type[Job], policy: Policy
) -> Job:
    return job_class(spark, Workspace(spark, "stream").root, policy)


def _replay_tables[Job: StreamJob](job: Job, data_dir: str, *table_names: str) -> Job:
    logs = [
        (read_table(job.spark, data_dir, name), TIME_COLUMNS[name])
        for name in table_names
    ]
    replay_logs(job, *logs)
    return job
