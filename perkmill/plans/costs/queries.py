"""Entry points that run the cost jobs on a data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from perkmill.plans.costs import build, models, scenarios
from perkmill.plans.costs.benefit_mix import summarize_benefit_mix
from perkmill.plans.costs.burn import compute_budget_burn
from perkmill.policy import YEAR_END_POLICY, Policy
from perkmill.sources.dataset import read_table, read_tables
from perkmill.sources.tables import Table, publish
from perkmill.sources.workspace import Workspace


def qualified_employees(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Publish the `qualified_employees` model and register a temp view with the same name."""
    qualified = models.qualify_employees(
        read_table(spark, data_dir, "employees"), policy
    )
    published = publish(
        qualified, Workspace(spark, "cost_models").table(build.QUALIFIED_MODEL)
    )
    published.createOrReplaceTempView(build.QUALIFIED_MODEL)
    return published


def cost_report(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Publish both cost models and return the cost report."""
    sources = read_tables(spark, data_dir, "employees", "activities")
    return build.build_models(*sources, *_get_target_tables(spark), policy)[
        build.COST_MODEL
    ]


def cost_models_build_and_check(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Publish both cost models and return the results of their five data quality checks."""
    sources = read_tables(spark, data_dir, "employees", "activities")
    return build.build_and_check(*sources, *_get_target_tables(spark), policy).checks


def cost_report_by_policy(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Compute the cost report under every stored policy."""
    employees, activities = read_tables(spark, data_dir, "employees", "activities")
    qualified = models.qualify_employees(employees, policy)
    return _run_per_policy(
        spark, data_dir, policy, scenarios.cost_reports, qualified, activities
    )


def policy_budget_totals(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Compare each stored policy's company-wide cost with its budget."""
    employees, activities = read_tables(spark, data_dir, "employees", "activities")
    return _run_per_policy(
        spark, data_dir, policy, scenarios.budget_totals, employees, activities
    )


def bonus_ceiling_for_budget(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Find the bonus ceiling that each stored policy's budget allows."""
    employees = read_table(spark, data_dir, "employees")
    return _run_per_policy(spark, data_dir, policy, scenarios.bonus_ceilings, employees)


def cost_by_benefit_mix(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Cross-tabulate employees by business unit and benefit combination."""
    return summarize_benefit_mix(
        *read_tables(spark, data_dir, "employees", "activities"), policy
    )


def budget_burn_by_month(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Compute cumulative benefit costs at each month end and flag the months over budget."""
    sources = read_tables(spark, data_dir, "employees", "hr_changes", "activities")
    return compute_budget_burn(*sources, policy.year_start, policy)


def _get_target_tables(spark: SparkSession) -> tuple[Table, Table]:
    workspace = Workspace(spark, "cost_models")
    return workspace.table(build.QUALIFIED_MODEL), workspace.table(build.COST_MODEL)


def _run_per_policy(
    spark: SparkSession,
    data_dir: str,
    base_policy: Policy,
    report_fn: Callable,
    *sources: DataFrame
) -> DataFrame:
    policies = read_table(spark, data_dir, "benefit_policies")
    return scenarios.under_each_policy(
        partial(report_fn, *sources), policies, base_policy
    )
