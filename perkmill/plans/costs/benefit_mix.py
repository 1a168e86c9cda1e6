"""Costs by business unit and combination of benefits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions import rules
from perkmill.functions.flags import all_not_null
from perkmill.functions.money import COST_TOTAL_TYPE, amount_if, money_literal, total
from perkmill.operators.shares import with_share_of_total
from perkmill.plans.common import with_window_count
from perkmill.policy import Policy


def summarize_benefit_mix(
    employees: DataFrame, activities: DataFrame, policy: Policy
) -> DataFrame:
    """Return each business unit's HR row counts by benefit combination and its share of the cost.

    Each row with a non-null ID is counted once, using the cost models' eligibility rules.
    """
    valid_employees = employees.filter(all_not_null("employee_id"))
    bonus_eligible = rules.has_bonus_label(policy)
    wellness_eligible = rules.is_wellness_eligible("recent", policy)
    cost = amount_if(bonus_eligible, rules.unrounded_bonus(policy)) + amount_if(
        wellness_eligible, money_literal(policy.days_cost)
    )
    unit_totals = (
        with_window_count(valid_employees, activities, policy, "recent")
        .groupBy("business_unit")
        .agg(
            F.count_if(bonus_eligible & wellness_eligible).alias("both_count"),
            F.count_if(bonus_eligible & ~wellness_eligible).alias("bonus_only"),
            F.count_if(~bonus_eligible & wellness_eligible).alias("days_only"),
            F.count_if(~bonus_eligible & ~wellness_eligible).alias("neither_count"),
            total(cost, COST_TOTAL_TYPE).alias("total_cost"),
        )
    )
    return with_share_of_total(unit_totals, "total_cost", "cost_share")
