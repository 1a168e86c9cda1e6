"""Aggregation, join and data quality steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions import rules
from perkmill.functions.money import MONEY_TOTAL_TYPE, total
from perkmill.operators.checks import Check
from perkmill.operators.expand import expand_rows
from perkmill.operators.joins import join_lookup, with_membership_flag
from perkmill.operators.sampling import sample_keys
from perkmill.plans.common import (
    filter_to_window,
    compute_staff_window_counts,
    with_typed_count,
)
from perkmill.plans.costs import build, models
from perkmill.plans.payroll.notice import summarize_payroll
from perkmill.plans.payroll.queries import payroll
from perkmill.plans.quality.staff import AUDIT_SEED, AUDIT_SIZE
from perkmill.policy import YEAR_END_POLICY, Policy
from perkmill.sources.dataset import read_table, read_tables


def typed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activities with a non-null type per employee ID, as payroll does."""
    by_employee = read_table(spark, data_dir, "activities").groupBy("employee_id")
    return by_employee.agg(F.count("activity_type").alias("typed_count"))


def window_counts(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Count activity rows in the lookback window per employee ID, as the cost report does."""
    by_employee = filter_to_window(
        read_table(spark, data_dir, "activities"), policy
    ).groupBy("employee_id")
    return by_employee.agg(F.count("*").alias("recent_count"))


def joined_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join payroll activity counts to the HR rows, leaving null for IDs with no activities."""
    employees = read_table(spark, data_dir, "employees").select("employee_id")
    return join_lookup(employees, typed_counts(spark, data_dir), "employee_id")


def filled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join payroll activity counts to the HR rows, filling missing counts with zero."""
    employees, activities = read_tables(spark, data_dir, "employees", "activities")
    return with_typed_count(employees.select("employee_id"), activities, "typed_count")


def counts_at_threshold(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Flag employee IDs in the activity log that meet the threshold, even if missing from HR."""
    meets_threshold = rules.is_wellness_eligible("typed_count", policy)
    return typed_counts(spark, data_dir).withColumn("reached", meets_threshold)


def payroll_wellness(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return payroll's wellness eligibility, based on all-time activity counts."""
    is_eligible = rules.is_wellness_eligible("typed_count", policy)
    return filled_counts(spark, data_dir).withColumn("wellness_eligible", is_eligible)


def cost_wellness(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return the cost report's wellness eligibility, based on the last twelve months."""
    costs = unstored_cost_report(spark, data_dir, policy)
    return costs.select("employee_id", "activity_count_12m", "wellness_eligible")


def partner_statuses(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return each HR row joined to the commute status of every row with the same employee ID."""
    qualified_employees = models.qualify_employees(
        read_table(spark, data_dir, "employees"), policy
    )
    return qualified_employees.select("employee_id", "commute_mode", "commute_status")


def unstored_cost_report(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Compute the cost report for the given policy without writing any tables."""
    employees, activities = read_tables(spark, data_dir, "employees", "activities")
    return models.cost_report(
        models.qualify_employees(employees, policy), activities, policy
    )


def distinct_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct employee IDs, including null if present."""
    return read_table(spark, data_dir, "employees").select("employee_id").distinct()


def distinct_staff_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct employee IDs, treating null as one value."""
    return distinct_staff(spark, data_dir).agg(F.count("*").alias("distinct_ids"))


def activity_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the activity log."""
    return read_table(spark, data_dir, "activities").agg(
        F.count("*").alias("row_count")
    )


def paid_bonus_count(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Count the bonuses greater than zero."""
    bonus_count = F.count_if(rules.paid_bonus(policy) > 0)
    return read_table(spark, data_dir, "employees").agg(
        bonus_count.alias("bonus_count")
    )


def paid_bonus_total(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Sum the rounded bonuses."""
    bonus_total = total(rules.paid_bonus(policy), MONEY_TOTAL_TYPE)
    return read_table(spark, data_dir, "employees").agg(
        bonus_total.alias("bonus_total")
    )


def payroll_summary(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Compute the summary for the payroll notice without sending it."""
    return summarize_payroll(payroll(spark, data_dir, policy))


def drawn_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee IDs sampled for the audit, in sampling order."""
    employees = read_table(spark, data_dir, "employees")
    return sample_keys(employees, "employee_id", AUDIT_SIZE, AUDIT_SEED)


def questionnaire_takers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the HR rows whose employee ID appears in the sport questionnaire."""
    employees, responses = read_tables(spark, data_dir, "employees", "declared_sports")
    return with_membership_flag(
        employees.select("employee_id"), responses, "employee_id", "has_answered"
    )


def open_activity_slots(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Generate one numbered row per activity an employee still needs for wellness eligibility."""
    employees, activities = read_tables(spark, data_dir, "employees", "activities")
    activity_counts = compute_staff_window_counts(employees, activities, policy)
    return expand_rows(
        activity_counts, policy.min_activities - F.col("recent"), "slot_no"
    ).drop("recent")


def missing_ids(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return the rows of the qualified model with a null employee ID."""
    return _get_violations(spark, data_dir, policy, "id_not_null")


def repeated_model_ids(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return the duplicate employee IDs in the qualified model."""
    weighted_employees = models.qualify_employees_weighted(
        read_table(spark, data_dir, "employees"), policy
    )
    return _get_staff_check("id_unique").violations(weighted_employees, F.col("copies"))


def unpaid_salaries(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return the rows of the qualified model with a zero or negative salary."""
    return _get_violations(spark, data_dir, policy, "salary_positive")


def budget_overrun(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return the cost report total if it exceeds the budget, otherwise an empty DataFrame."""
    (budget_check,) = build.get_model_checks(policy)[build.COST_MODEL]
    weighted_models = build.build_weighted_models(
        *read_tables(spark, data_dir, "employees", "activities"), policy
    )
    return budget_check.violations(weighted_models[build.COST_MODEL], F.col("copies"))


def dry_run_checks(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Run the data quality checks on both cost models without writing the models."""
    weighted_models = build.build_weighted_models(
        *read_tables(spark, data_dir, "employees", "activities"), policy
    )
    return build.check_models(weighted_models, policy, F.col("copies"))


def _get_violations(
    spark: SparkSession, data_dir: str, policy: Policy, check_name: str
) -> DataFrame:
    qualified_employees = models.qualify_employees(
        read_table(spark, data_dir, "employees"), policy
    )
    return _get_staff_check(check_name).violations(qualified_employees)


def _get_staff_check(check_name: str) -> Check:
    return next(check for check in build.STAFF_CHECKS if check.name == check_name)
