"""Cost scenarios for each row of a policy table.

Policies are treated as configuration: batches of up to 100 are embedded in the query plan as
literals, so the large tables are scanned once per batch.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null
from perkmill.functions.money import (
    COST_TOTAL_TYPE,
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    RATE_TYPE,
    safe_divide,
    round_cents,
    total,
)
from perkmill.functions.rules import has_bonus_label
from perkmill.operators.blocks import (
    compute_quantile_boundaries,
    with_block,
    with_running_aggregates,
)
from perkmill.operators.joins import join_lookup
from perkmill.periods import add_months
from perkmill.plans.costs.models import price
from perkmill.policy import Policy
from perkmill.sources.frames import literal_array, literal_rows
from perkmill.sources.scratch import materialize

POLICIES_PER_PASS = 100
_POLICY_TERMS_SCHEMA = (
    f"policy_id bigint, bonus_rate {RATE_TYPE}, min_activities int, days_cost {MONEY_TOTAL_TYPE}, "
    f"budget {MONEY_TYPE}, window_no int"
)


class Scenarios:
    """A batch of policy rows. Labels, wellness days and window length come from `base`."""

    def __init__(self, spark: SparkSession, rows: Sequence[Row], base: Policy) -> None:
        start_by_as_of = {
            row.as_of: add_months(row.as_of, -base.window_months) for row in rows
        }
        self.base = base
        self._spark = spark
        self._window_starts = sorted(set(start_by_as_of.values())) or [
            base.window_start
        ]
        self._terms = [
            (
                row.policy_id,
                row.bonus_rate,
                row.min_activities,
                row.daily_cost * base.wellness_days,
                row.budget,
                self._window_starts.index(start_by_as_of[row.as_of]),
            )
            for row in rows
        ]

    def terms(self) -> DataFrame:
        """Return the policy terms, one row per policy."""
        return literal_rows(self._spark, self._terms, _POLICY_TERMS_SCHEMA)

    def for_each(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per policy, adding that policy's terms as columns."""
        return rows.select(
            "*", F.inline(literal_array(self._terms, _POLICY_TERMS_SCHEMA))
        )

    def for_each_counted(self, rows: DataFrame, activities: DataFrame) -> DataFrame:
        """Apply `for_each` and add the employee's activity count in each policy's window."""
        activity_date = F.col("activity_date")
        window_counts = F.array(
            *(F.count_if(activity_date >= start) for start in self._window_starts)
        )
        activity_counts = (
            activities.filter(activity_date >= self._window_starts[0])
            .groupBy("employee_id")
            .agg(window_counts.alias("counts"))
        )
        return self.for_each(
            join_lookup(rows, activity_counts, "employee_id")
        ).withColumn(
            "activity_count_12m", F.coalesce(F.get("counts", "window_no"), F.lit(0))
        )


def under_each_policy(
    report: Callable[[Scenarios], DataFrame],
    policies: DataFrame,
    base: Policy,
    per_pass: int = POLICIES_PER_PASS,
) -> DataFrame:
    """Run a report for every row of a policy table.

    Tables with more than `per_pass` rows are processed in batches, materializing each result.
    """
    spark = policies.sparkSession
    first_rows = policies.take(per_pass + 1)
    if len(first_rows) <= per_pass:
        return report(Scenarios(spark, first_rows, base))
    batch_results = (
        materialize(report(Scenarios(spark, batch, base)))
        for batch in batched(policies.toLocalIterator(), per_pass)
    )
    return reduce(DataFrame.union, batch_results)


def cost_reports(
    qualified: DataFrame, activities: DataFrame, scenarios: Scenarios
) -> DataFrame:
    """Compute the cost report with each policy's rate, threshold, daily cost and reporting date."""
    return price(
        scenarios.for_each_counted(qualified, activities),
        "policy_id",
        bonus_rate=F.col("bonus_rate"),
        min_activities=F.col("min_activities"),
        days_cost=F.col("days_cost"),
    )


def budget_totals(
    employees: DataFrame, activities: DataFrame, scenarios: Scenarios
) -> DataFrame:
    """Compare each policy's total cost with its budget and compute the break-even bonus rate.

    Each HR row with a non-null ID and salary is counted once.
    """
    valid_employees = employees.filter(all_not_null("employee_id", "gross_salary"))
    eligible_salary = F.when(has_bonus_label(scenarios.base), F.col("gross_salary"))
    policy_totals = (
        scenarios.for_each_counted(valid_employees, activities)
        .groupBy("policy_id")
        .agg(
            total(eligible_salary, MONEY_TOTAL_TYPE).alias("base"),
            F.count_if(F.col("activity_count_12m") >= F.col("min_activities")).alias(
                "people"
            ),
        )
    )
    salary_base = F.col("base")
    budget = F.col("budget")
    bonus_cost = (salary_base * F.col("bonus_rate")).cast("decimal(37,8)")
    wellness_cost = (F.col("people") * F.col("days_cost")).cast("decimal(30,2)")
    return (
        scenarios.terms()
        .join(policy_totals, "policy_id", "left")
        .fillna(0)
        .select(
            "policy_id",
            bonus_cost.cast(COST_TOTAL_TYPE).alias("bonus_cost"),
            F.col("people").alias("wellness_count"),
            wellness_cost.cast(COST_TOTAL_TYPE).alias("wellness_cost"),
            (bonus_cost + wellness_cost).alias("total_cost"),
            (bonus_cost + wellness_cost <= budget).alias("within_budget"),
            F.when(
                salary_base > 0, safe_divide(budget - wellness_cost, salary_base)
            ).alias("break_even_rate"),
        )
    )


def bonus_ceilings(employees: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Find the highest per-employee ceiling, to the cent, that keeps each policy's bonuses in budget.

    In ascending salary order, find the first bonus that would exceed the budget if used as the
    ceiling. Employees at or above that salary are capped and split the remaining budget equally.
    """
    salary = F.col("gross_salary")
    claimants = employees.filter(
        all_not_null("employee_id") & (salary > 0) & has_bonus_label(scenarios.base)
    )
    salary_counts = claimants.groupBy("gross_salary").agg(F.count("*").alias("people"))
    bonuses = (
        scenarios.for_each(
            with_block(
                salary_counts, salary, compute_quantile_boundaries(claimants, salary)
            )
        )
        .withColumn("bonus", round_cents(salary * F.col("bonus_rate")))
        .withColumn("amount", (F.col("bonus") * F.col("people")).cast(MONEY_TOTAL_TYPE))
    )
    running_totals = with_running_aggregates(
        bonuses, ["policy_id"], salary, sums=["people", "amount"]
    ).withColumns(
        {
            "paid_below": F.col("running_amount") - F.col("amount"),
            "capped": F.col("total_people") - F.col("running_people") + F.col("people"),
        }
    )
    remaining_budget = F.greatest("budget", F.lit(0)) - F.col("paid_below")
    over_budget_salary = F.when(
        F.col("bonus") * F.col("capped") > remaining_budget, salary
    )
    cutoffs = running_totals.groupBy("policy_id").agg(
        F.max("total_amount").alias("uncapped"),
        F.min_by("paid_below", over_budget_salary).alias("paid_below"),
        F.min_by("capped", over_budget_salary).alias("capped"),
    )
    ceiling_cents = F.call_function("div", remaining_budget * 100, F.col("capped"))
    ceiling = (F.coalesce(ceiling_cents, F.lit(0)).cast("decimal(20,0)") / 100).cast(
        MONEY_TYPE
    )
    paid_total = F.col("paid_below") + ceiling * F.col("capped")
    return (
        scenarios.terms()
        .join(cutoffs, "policy_id", "left")
        .select(
            "policy_id",
            F.coalesce("uncapped", F.lit(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("uncapped_total"),
            F.when(F.col("uncapped") > F.col("budget"), ceiling).alias("bonus_ceiling"),
            F.coalesce("capped", F.lit(0)).alias("capped_count"),
            F.coalesce(paid_total, "uncapped", F.lit(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("paid_total"),
        )
    )
