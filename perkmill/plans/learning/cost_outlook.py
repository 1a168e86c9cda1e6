"""Forecast each site's annual bonus and wellness costs."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions import rules
from perkmill.functions.money import MONEY_TOTAL_TYPE, amount_if, money_literal, total
from perkmill.operators.joins import join_lookup
from perkmill.plans.changes.history import get_staff_as_of
from perkmill.plans.wellness.entitlement import compute_trailing_counts
from perkmill.policy import Policy

# Prediction interval half-width in standard errors: 90% coverage given a year of monthly changes.
INTERVAL_STD_ERRORS = 1.8


def build_cost_history(
    employees: DataFrame,
    activities: DataFrame,
    hr_changes: DataFrame,
    run_times: Sequence[datetime],
    policy: Policy,
) -> DataFrame:
    """Compute each site's annual `bonus` and `wellness` costs as of each payroll run (`step`).

    Hires, departures, raises and commute changes come from the change log. Employees are assigned
    the minimum `site_id` in their HR rows. The log has no site, so costs for employees found only
    there are allocated pro rata by site headcount in the extract; `hires` is the allocated amount.
    """
    site = F.struct(F.min("site_id").alias("id")).alias("site")
    sites = employees.groupBy("employee_id").agg(site)
    activity_counts = compute_trailing_counts(
        activities, [run.date() for run in run_times], policy
    )
    staff = join_lookup(
        get_staff_as_of(employees, hr_changes, run_times), sites, "employee_id"
    )
    steps = F.explode(F.sequence(F.lit(0), F.lit(len(run_times) - 1)))
    is_effective = F.col("step").between(F.col("first_step"), F.col("last_step"))
    is_eligible = rules.is_wellness_eligible(
        F.coalesce(F.get("counts", "step"), F.lit(0)), policy
    )
    wellness_cost = amount_if(
        is_effective & is_eligible, money_literal(policy.days_cost)
    )
    is_hire = F.col("site").isNull() & F.col("employee_id").isNotNull()
    costs = (
        join_lookup(staff, activity_counts, "employee_id")
        .withColumn("paid", rules.paid_bonus(policy))
        .withColumn("step", steps)
        .groupBy(F.col("site.id").alias("site_id"), is_hire.alias("is_hire"), "step")
        .agg(
            total(amount_if(is_effective, F.col("paid")), MONEY_TOTAL_TYPE).alias(
                "bonus"
            ),
            total(wellness_cost, MONEY_TOTAL_TYPE).alias("wellness"),
        )
    )
    headcounts = sites.groupBy(F.col("site.id").alias("site_id")).count()
    return _allocate_hire_costs(costs, headcounts.withColumn("step", steps))


def _allocate_hire_costs(costs: DataFrame, headcounts: DataFrame) -> DataFrame:
    """Allocate each step's hire costs by site headcount, or to a null site if there are none."""
    window = Window.partitionBy("step")
    is_hire = F.coalesce("is_hire", F.lit(False))
    total_headcount = F.sum("count").over(window)
    share = F.col("count") / total_headcount
    cost_cols = ("bonus", "wellness")
    allocated_costs = {
        f"new_{name}": F.sum(F.when(is_hire, F.col(name))).over(window) * share
        for name in cost_cols
    }
    return (
        costs.unionByName(headcounts, allowMissingColumns=True)
        .withColumns(allocated_costs | {"stays": ~is_hire | total_headcount.isNull()})
        .filter("stays")
        .groupBy("site_id", "step")
        .agg(
            *(
                total(F.coalesce(name, f"new_{name}"), MONEY_TOTAL_TYPE).alias(name)
                for name in cost_cols
            ),
            total(F.col("new_bonus") + F.col("new_wellness"), MONEY_TOTAL_TYPE).alias(
                "hires"
            ),
        )
    )


def project_costs(history: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Forecast each site's costs from its monthly history using a random walk with drift.

    The forecast extrapolates the latest cost by the mean monthly change. The prediction interval
    reflects both the variance of those changes and the uncertainty in their mean; it is null with
    fewer than three months of history.
    """
    cost = F.col("bonus") + F.col("wellness")
    num_changes = F.count("move")

    def latest(value: Column) -> Column:
        return F.max_by(value, "step")

    def forecast(value: Column) -> Column:
        drift = F.coalesce(
            F.try_divide(latest(value) - F.min_by(value, "step"), num_changes), F.lit(0)
        )
        return F.greatest(latest(value) + months_ahead * drift, F.lit(0)).cast(
            MONEY_TOTAL_TYPE
        )

    bonus = forecast(F.col("bonus"))
    wellness = forecast(F.col("wellness"))
    horizon_factor = F.sqrt(
        1 + F.try_divide(F.lit(months_ahead), num_changes)
    ) * math.sqrt(months_ahead)
    margin = INTERVAL_STD_ERRORS * F.stddev("move") * horizon_factor
    lower_bound = F.when(
        margin.isNotNull(), F.greatest(bonus + wellness - margin, F.lit(0))
    )
    site_window = Window.partitionBy("site_id").orderBy("step")
    return (
        history.withColumn("move", cost - F.lag(cost).over(site_window))
        .groupBy("site_id")
        .agg(
            latest(cost).cast(MONEY_TOTAL_TYPE).alias("current_cost"),
            bonus.alias("bonus_forecast"),
            wellness.alias("wellness_forecast"),
            (bonus + wellness).cast(MONEY_TOTAL_TYPE).alias("forecast_cost"),
            lower_bound.cast(MONEY_TOTAL_TYPE).alias("low_cost"),
            (bonus + wellness + margin).cast(MONEY_TOTAL_TYPE).alias("high_cost"),
            forecast(F.col("hires")).alias("of_which_hires"),
        )
    )
