"""Bonus proration and adjustments resulting from HR changes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.dates import utc_day
from perkmill.functions.flags import all_not_null
from perkmill.functions.money import MONEY_TOTAL_TYPE, rate_literal, round_cents
from perkmill.functions.rules import is_bonus_eligible, paid_bonus
from perkmill.operators.joins import counts_per_key
from perkmill.periods import count_days_inclusive
from perkmill.plans.changes.history import (
    is_delete,
    get_latest_hr_changes,
    build_record_spans,
)
from perkmill.policy import Policy


def get_bonus_eligible_spans(
    employees: DataFrame,
    hr_changes: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy,
) -> DataFrame:
    """Return each employee's bonus-eligible spans, as zero-based day offsets, with their `salary`.

    If an employee has multiple rows in the extract, the highest eligible salary is used.
    """
    day_offset = F.datediff(utc_day("changed_at"), F.lit(start_date))
    return (
        build_record_spans(
            employees,
            hr_changes,
            day_offset,
            count_days_inclusive(start_date, end_date),
        )
        .filter(
            all_not_null("employee_id")
            & (F.col("gross_salary") > 0)
            & is_bonus_eligible(policy)
        )
        .groupBy("employee_id", "first_step", "last_step")
        .agg(F.max("gross_salary").alias("salary"))
    )


def prorated_bonus_amount(
    salary_days: Column, days_in_year: int, policy: Policy
) -> Column:
    """Compute the bonus, rounded to cents, from the annual salary summed over all paid days."""
    # Limit precision so the division retains enough scale to distinguish exact rounding ties.
    return round_cents(
        salary_days.cast("decimal(22,2)")
        * rate_literal(policy.bonus_rate)
        / days_in_year
    )


def compute_prorated_bonuses(
    employees: DataFrame,
    hr_changes: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy,
) -> DataFrame:
    """Compute each employee's annual bonus, prorated by their number of eligible days."""
    days = F.col("last_step") - F.col("first_step") + 1
    bonus = prorated_bonus_amount(
        F.sum(F.col("salary") * days),
        count_days_inclusive(start_date, end_date),
        policy,
    )
    return (
        get_bonus_eligible_spans(employees, hr_changes, start_date, end_date, policy)
        .groupBy("employee_id")
        .agg(F.sum(days).cast("int").alias("paid_days"), bonus.alias("bonus_amount"))
    )


def compute_bonus_adjustments(
    employees: DataFrame, hr_changes: DataFrame, policy: Policy
) -> DataFrame:
    """Compute the adjustment for each employee whose bonus is affected by pending HR changes."""
    pending = get_latest_hr_changes(hr_changes).select(
        "employee_id",
        is_delete().alias("has_left"),
        F.coalesce(F.when(~is_delete(), paid_bonus(policy)), F.lit(0)).alias("new"),
    )
    comparison = counts_per_key(
        pending,
        employees,
        "employee_id",
        hr_rows=F.count("*"),
        old=F.sum(paid_bonus(policy)),
    )
    old_bonus, new_bonus = F.col("old"), F.col("new")
    cause = F.when(F.col("has_left"), "left").when(F.col("hr_rows") == 0, "joined")
    return comparison.filter(old_bonus != new_bonus).select(
        "employee_id",
        old_bonus.cast(MONEY_TOTAL_TYPE).alias("old_bonus"),
        new_bonus.cast(MONEY_TOTAL_TYPE).alias("new_bonus"),
        (new_bonus - old_bonus).cast(MONEY_TOTAL_TYPE).alias("adjustment"),
        cause.otherwise("changed").alias("cause"),
    )
