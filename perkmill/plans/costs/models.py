"""The two cost models. The first determines eligibility, and the second computes costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions import rules
from perkmill.functions.flags import all_of, all_not_null
from perkmill.functions.money import (
    COST_TYPE,
    amount_if,
    money_literal,
    rate_literal,
    to_money,
)
from perkmill.operators.expand import MAX_INLINE_EXPANSION, expand_rows, repeat_rows
from perkmill.operators.joins import join_lookup
from perkmill.plans.common import with_window_count
from perkmill.plans.ingest.raw_tables import conform_activities, conform_employees
from perkmill.policy import Policy
from perkmill.sources.scratch import materialize


def qualify_employees(employees: DataFrame, policy: Policy) -> DataFrame:
    """Stage HR rows, assign a commute status and determine bonus eligibility by exact label match.

    Each row is emitted once per row sharing its ID, with that row's status, so an ID that occurs
    k times produces k * k rows. A null ID gets a null status. To avoid a self-join, the valid rows
    of each duplicate ID are counted and each row is replicated accordingly.
    """
    with_counts, duplicate_counts = _count_ids(employees, policy)
    expand_fn = (
        repeat_rows
        if duplicate_counts.filter(F.col("id_rows") > MAX_INLINE_EXPANSION).isEmpty()
        else expand_rows
    )
    expanded = expand_fn(with_counts, F.col("id_rows"), "turn")
    return _stage_employees(expanded, F.col("turn") <= F.col("valid_rows"), policy)


def qualify_employees_weighted(employees: DataFrame, policy: Policy) -> DataFrame:
    """Return the result of `qualify_employees` in weighted form.

    Each HR row produces at most two rows, one per status, with the weight in `copies`.
    """
    with_counts, _ = _count_ids(employees, policy)
    valid_count = F.col("valid_rows")
    counts_by_status = F.create_map(
        F.lit(True), valid_count, F.lit(False), F.col("id_rows") - valid_count
    )
    weighted = with_counts.select(
        "*", F.explode(counts_by_status).alias("is_valid", "copies")
    )
    return _stage_employees(
        weighted.filter(F.col("copies") > 0), F.col("is_valid"), policy, "copies"
    )


def _count_ids(employees: DataFrame, policy: Policy) -> tuple[DataFrame, DataFrame]:
    """Return HR rows with per-ID `id_rows` and `valid_rows`, and the counts for duplicate IDs."""
    required_columns = ["employee_id", "gross_salary", "home_address", "commute_mode"]
    employees = conform_employees(employees, required_columns, policy).select(
        *required_columns
    )
    is_valid = rules.has_valid_label(policy)
    duplicate_counts = materialize(
        employees.filter(all_not_null("employee_id"))
        .groupBy("employee_id")
        .agg(F.count("*").alias("id_rows"), F.count_if(is_valid).alias("valid_rows"))
        .filter(F.col("id_rows") > 1)
    )
    counts_with_defaults = {
        "id_rows": F.coalesce("id_rows", F.lit(1)),
        "valid_rows": F.coalesce("valid_rows", is_valid.cast("bigint")),
    }
    return (
        join_lookup(employees, duplicate_counts, "employee_id").withColumns(
            counts_with_defaults
        ),
        duplicate_counts,
    )


def _stage_employees(
    employees: DataFrame, is_valid: Column, policy: Policy, *passthrough_columns: str
) -> DataFrame:
    status = F.when(F.col("employee_id").isNotNull(), rules.commute_status(is_valid))
    return employees.select(
        *passthrough_columns,
        "employee_id",
        F.col("gross_salary").alias("gross_salary_raw"),
        "home_address",
        "commute_mode",
        to_money(F.col("gross_salary")).alias("gross_salary"),
        status.alias("commute_status"),
        all_of(rules.has_bonus_label(policy), status == rules.VALID).alias(
            "bonus_eligible"
        ),
    )


def cost_report(
    qualified: DataFrame,
    activities: DataFrame,
    policy: Policy,
    *passthrough_columns: str
) -> DataFrame:
    """Compute each qualified row's activity count in the policy window and its unrounded costs."""
    activities = conform_activities(activities, ["employee_id", "activity_date"])
    return price(
        with_window_count(qualified, activities, policy, "activity_count_12m"),
        *passthrough_columns,
        bonus_rate=rate_literal(policy.bonus_rate),
        min_activities=F.lit(policy.min_activities),
        days_cost=money_literal(policy.days_cost),
    )


def price(
    df: DataFrame,
    *passthrough_columns: str,
    bonus_rate: Column,
    min_activities: Column,
    days_cost: Column
) -> DataFrame:
    """Compute the cost columns for rows that have `bonus_eligible` and `activity_count_12m`.

    Any `passthrough_columns` come first. A bonus-eligible row with a null salary has a null total.
    """
    wellness_eligible = F.col("activity_count_12m") >= min_activities
    bonus_cost = amount_if(F.col("bonus_eligible"), F.col("gross_salary") * bonus_rate)
    wellness_cost = amount_if(wellness_eligible, days_cost)
    return df.select(
        *passthrough_columns,
        "employee_id",
        "gross_salary",
        "bonus_eligible",
        wellness_eligible.alias("wellness_eligible"),
        "activity_count_12m",
        bonus_cost.cast(COST_TYPE).alias("bonus_cost"),
        wellness_cost.cast(COST_TYPE).alias("wellness_cost"),
        (bonus_cost + wellness_cost).cast(COST_TYPE).alias("total_cost"),
    )
