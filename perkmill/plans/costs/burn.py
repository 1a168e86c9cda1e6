"""Cumulative monthly spend against the annual budget."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.dates import utc_day
from perkmill.functions.flags import all_not_null
from perkmill.functions.money import MONEY_TOTAL_TYPE, money_literal, safe_divide, total
from perkmill.periods import count_days_inclusive
from perkmill.plans.changes.bonuses import (
    prorated_bonus_amount,
    get_bonus_eligible_spans,
)
from perkmill.plans.changes.history import is_delete
from perkmill.plans.wellness.entitlement import compute_progress
from perkmill.policy import Policy
from perkmill.sources.frames import literal_rows


def compute_budget_burn(
    employees: DataFrame,
    hr_changes: DataFrame,
    activities: DataFrame,
    start_date: date,
    policy: Policy,
) -> DataFrame:
    """Compute the year-to-date cost of both benefits at each month end, up to the reporting date.

    Bonuses accrue daily, as in `compute_prorated_bonuses`; wellness days accrue on the date earned.
    Both cover the same population: employees in the HR extract and those added by the change log.
    Rows are pre-aggregated by date so that only the totals are exploded across months.
    """
    salary_totals = (
        get_bonus_eligible_spans(
            employees, hr_changes, start_date, policy.as_of, policy
        )
        .groupBy("first_step", "last_step")
        .agg(F.sum("salary").alias("salaries"))
    )
    upserts = hr_changes.filter(~is_delete() & (utc_day("changed_at") <= policy.as_of))
    employee_ids = employees.select("employee_id").union(upserts.select("employee_id"))
    wellness_recipients = compute_progress(employee_ids, activities, policy).filter(
        all_not_null("earned_on")
    )
    zero_count_row = literal_rows(
        employees.sparkSession, [(start_date, 0)], "earned_on date, count bigint"
    )
    daily_grants = (
        wellness_recipients.groupBy("earned_on").count().union(zero_count_row)
    )

    first_month = F.lit(start_date.replace(day=1))
    months = F.sequence(first_month, F.lit(policy.as_of), F.expr("INTERVAL 1 MONTH"))
    month_end = F.last_day("month")
    end_offset = F.least("last_step", F.datediff(month_end, F.lit(start_date)))
    accrued_days = F.greatest(end_offset - F.col("first_step") + 1, F.lit(0))
    salary_days = total(F.col("salaries") * accrued_days, MONEY_TOTAL_TYPE)
    bonus_cost = prorated_bonus_amount(
        salary_days, count_days_inclusive(start_date, policy.as_of), policy
    )
    recipient_count = total(F.when(F.col("earned_on") <= month_end, F.col("count")))
    wellness_cost = (recipient_count * money_literal(policy.days_cost)).cast(
        MONEY_TOTAL_TYPE
    )
    return (
        salary_totals.unionByName(daily_grants, allowMissingColumns=True)
        .withColumn("month", F.explode(months))
        .groupBy("month")
        .agg(
            bonus_cost.cast(MONEY_TOTAL_TYPE).alias("bonus_to_date"),
            wellness_cost.alias("wellness_to_date"),
            safe_divide(bonus_cost + wellness_cost, money_literal(policy.budget)).alias(
                "budget_used"
            ),
            (bonus_cost + wellness_cost > policy.budget).alias("over_budget"),
        )
    )
