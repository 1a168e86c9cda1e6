"""Publish both cost models in dependency order and run their data quality checks."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.operators.checks import (
    Check,
    GreaterThan,
    MaxTotal,
    NotNull,
    Unique,
    run_checks,
)
from perkmill.plans.costs.models import (
    cost_report,
    qualify_employees,
    qualify_employees_weighted,
)
from perkmill.policy import Policy
from perkmill.sources.scratch import materialize
from perkmill.sources.tables import Table, publish

log = logging.getLogger(__name__)

QUALIFIED_MODEL = "qualified_employees"
COST_MODEL = "cost_report"

STAFF_CHECKS = (
    NotNull("id_not_null", "employee_id"),
    Unique("id_unique", "employee_id"),
    NotNull("salary_not_null", "gross_salary"),
    GreaterThan("salary_positive", "gross_salary", bound=0),
)


@dataclass(frozen=True)
class CostRun:
    """The result of each check, and whether all of them passed."""

    checks: DataFrame
    passed: bool


def get_model_checks(policy: Policy) -> dict[str, tuple[Check, ...]]:
    """Return the data quality checks, keyed by model name."""
    return {
        QUALIFIED_MODEL: STAFF_CHECKS,
        COST_MODEL: (MaxTotal("max_budget", "total_cost", limit=policy.budget),),
    }


def build_models(
    employees: DataFrame,
    activities: DataFrame,
    qualified_target: Table,
    cost_target: Table,
    policy: Policy,
) -> dict[str, DataFrame]:
    """Overwrite the qualified model, then the downstream cost model; return both keyed by name."""
    qualified = publish(qualify_employees(employees, policy), qualified_target)
    costs = publish(cost_report(qualified, activities, policy), cost_target)
    return {QUALIFIED_MODEL: qualified, COST_MODEL: costs}


def check_models(
    models: dict[str, DataFrame], policy: Policy, row_weight: Column | int = 1
) -> DataFrame:
    """Return one result row per check. The budget check also reports `total_cost`."""
    results = run_checks(models, get_model_checks(policy), row_weight)
    return results.withColumnRenamed("measured", "total_cost")


def build_weighted_models(
    employees: DataFrame, activities: DataFrame, policy: Policy
) -> dict[str, DataFrame]:
    """Build both models for a dry run, without publishing them.

    Rows are weighted by `copies` instead of expanding an ID that occurs k times to k * k rows.
    """
    qualified = qualify_employees_weighted(employees, policy)
    return {
        QUALIFIED_MODEL: qualified,
        COST_MODEL: cost_report(qualified, activities, policy, "copies"),
    }


def build_and_check(
    employees: DataFrame,
    activities: DataFrame,
    qualified_target: Table,
    cost_target: Table,
    policy: Policy,
) -> CostRun:
    """Build both models, run all checks on the published tables, and log any failures."""
    models = build_models(employees, activities, qualified_target, cost_target, policy)
    check_results = materialize(check_models(models, policy))
    failed_checks = check_results.filter(~F.col("passed")).collect()
    for check in failed_checks:
        log.error(
            "The cost run failed: %s has %d failures", check.check_name, check.failures
        )
    return CostRun(check_results, passed=not failed_checks)
