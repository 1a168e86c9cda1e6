"""Queries that train and apply the models on the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from perkmill.plans.learning.abuse import compute_abuse_scores
from perkmill.plans.learning.calories import fit_calorie_regressions
from perkmill.plans.learning.cost_outlook import build_cost_history, project_costs
from perkmill.plans.learning.segments import segment_people
from perkmill.plans.learning.sport_naming import impute_sports
from perkmill.plans.learning.year_end import forecast_threshold_attainment
from perkmill.policy import YEAR_END_POLICY, Policy
from perkmill.sources.dataset import read_table, read_tables

# Hold out the last three months of uploads to evaluate the sport classifier's accuracy.
SPORT_TRAINING_END = datetime(2024, 11, 1, tzinfo=UTC)


def calorie_model_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of calories on duration for each sport."""
    return fit_calorie_regressions(read_table(spark, data_dir, "activities"))


def activity_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sport for unlabeled activities and for a holdout set of recent ones."""
    return impute_sports(read_table(spark, data_dir, "activities"), SPORT_TRAINING_END)


def employee_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into five segments by sport profile."""
    return segment_people(read_table(spark, data_dir, "activities"))


def wellness_forecast(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Predict at mid-year which employees will reach the wellness threshold by year end."""
    employees, activities = read_tables(spark, data_dir, "employees", "activities")
    return forecast_threshold_attainment(
        employees, activities, policy.last_full_year, policy
    )


def benefit_cost_forecast(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Forecast each site's cost a year after the last payroll run, with a prediction interval."""
    sources = read_tables(spark, data_dir, "employees", "activities", "hr_changes")
    run_times = policy.year_runs
    return project_costs(build_cost_history(*sources, run_times, policy))


def benefit_abuse_scores(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Rank employees by signals of fabricated activities or commute claims."""
    table_names = ("employees", "activities", "hr_changes", "declared_sports")
    return compute_abuse_scores(*read_tables(spark, data_dir, *table_names), policy)
