"""Entry points that run the wellness reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from perkmill.periods import get_runs_between
from perkmill.plans.wellness import counting, entitlement
from perkmill.policy import SCHEME_START, YEAR_END_POLICY, Policy
from perkmill.sources.dataset import read_tables


def wellness_progress(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Report each employee's remaining required activities and eligibility start and end dates."""
    return entitlement.compute_progress(*_read_sources(spark, data_dir), policy)


def wellness_day_grants(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Expand each earned benefit into day credits for the leave system."""
    return entitlement.build_day_grants(*_read_sources(spark, data_dir), policy)


def wellness_status_changes(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Replay every monthly run since the scheme started and return the eligibility changes."""
    run_dates = [run.date() for run in get_runs_between(SCHEME_START, policy.as_of)]
    return entitlement.find_eligibility_changes(
        *_read_sources(spark, data_dir), run_dates, policy
    )


def wellness_threshold_curve(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Report the eligible employee count and cost at each activity threshold."""
    return counting.compute_threshold_curve(*_read_sources(spark, data_dir), policy)


def wellness_inflated_by_repeats(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Find employees who are eligible only because of duplicate uploads."""
    return counting.find_eligible_due_to_duplicates(
        *_read_sources(spark, data_dir), policy
    )


def rehire_wellness(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Flag rehired employees who become eligible when activities under former IDs are included."""
    return counting.aggregate_across_rehires(*_read_sources(spark, data_dir), policy)


def _read_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "employees", "activities")
