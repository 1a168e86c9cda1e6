"""Payroll metrics by organizational hierarchy, salary decile and manager."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions import rules
from perkmill.functions.money import MONEY_TOTAL_TYPE, total
from perkmill.operators.blocks import exact_percentiles
from perkmill.operators.hierarchy import aggregate_descendants
from perkmill.operators.shares import with_share_of_total
from perkmill.plans.common import with_typed_count
from perkmill.policy import Policy


def rollup_by_org_hierarchy(
    employees: DataFrame, activities: DataFrame, sites: DataFrame, policy: Policy
) -> DataFrame:
    """Roll up headcount, beneficiaries and bonuses by business unit, site, area and company.

    Subtotals are computed from the unit totals, so the HR rows are aggregated only once.
    """
    unit_totals = (
        with_typed_count(employees, activities, "activity_count")
        .groupBy("site_id", "business_unit")
        .agg(
            F.count("*").alias("employee_count"),
            F.count_if(rules.is_bonus_eligible(policy)).alias("bonus_eligible_count"),
            F.sum(rules.paid_bonus(policy)).alias("bonus_total"),
            F.count_if(rules.is_wellness_eligible("activity_count", policy)).alias(
                "wellness_count"
            ),
        )
    )
    grain = (
        F.when(F.grouping("area") == 1, "total")
        .when(F.grouping("site_id") == 1, "area")
        .when(F.grouping("business_unit") == 1, "site")
        .otherwise("unit")
    )
    rollup_totals = (
        unit_totals.join(sites.select("site_id", "area"), "site_id", "left")
        .rollup("area", "site_id", "business_unit")
        .agg(
            grain.alias("grain"),
            total("employee_count").alias("employee_count"),
            total("bonus_eligible_count").alias("bonus_eligible_count"),
            total("bonus_total", MONEY_TOTAL_TYPE).alias("bonus_total"),
            total("wellness_count").alias("wellness_count"),
        )
    )
    return rollup_totals.select("grain", *rollup_totals.drop("grain").columns)


def summarize_bonus_by_decile(employees: DataFrame, policy: Policy) -> DataFrame:
    """Summarize bonus eligibility and totals by exact decile of positive salaries.

    Equal salaries fall in the same decile.
    """
    salary = F.col("gross_salary")
    paid_employees = employees.filter(salary > 0)
    boundaries = exact_percentiles(paid_employees, "gross_salary", range(10, 100, 10))
    decile = sum(((salary > boundary).cast("int") for boundary in boundaries), F.lit(1))
    decile_totals = paid_employees.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("employee_count"),
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
        F.count_if(rules.is_bonus_eligible(policy)).alias("eligible_count"),
        total(rules.paid_bonus(policy), MONEY_TOTAL_TYPE).alias("bonus_total"),
    )
    return with_share_of_total(decile_totals, "bonus_total", "bonus_share")


def summarize_bonus_by_manager(employees: DataFrame, policy: Policy) -> DataFrame:
    """Summarize team size and bonuses across each manager's direct and indirect reports.

    An employee counts once even if multiple reporting paths lead to the manager, and is never
    counted in their own team.
    """
    node = F.col("employee_id").alias("node")
    teams = aggregate_descendants(
        links=employees.select(node, F.col("manager_id").alias("parent")),
        weights=employees.groupBy(node).agg(
            F.sum(rules.paid_bonus(policy)).alias("weight")
        ),
    )
    return teams.select(
        F.col("node").alias("manager_id"),
        F.col("children").alias("direct_reports"),
        F.col("members").alias("team_size"),
        F.col("depth").cast("int").alias("team_depth"),
        F.col("weight").cast(MONEY_TOTAL_TYPE).alias("team_bonus"),
    )
