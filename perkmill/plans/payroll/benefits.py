"""Compute the bonus and wellness benefits for each HR row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from perkmill.functions import rules
from perkmill.functions.money import amount_if, round_cents, to_money
from perkmill.functions.text import fold_accents, normalize_key
from perkmill.operators.columns import with_default_column
from perkmill.operators.joins import with_counts
from perkmill.plans.common import is_in_year, with_typed_count
from perkmill.plans.ingest.raw_tables import conform_activities, conform_employees
from perkmill.policy import STATED_CAPS, Policy


def payroll(employees: DataFrame, activities: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per HR row with benefit eligibility, the bonus amount and the new salary.

    Ids are joined as lowercase strings, and null ids never match. Activities with a non-null type
    count regardless of date. If `commute_km` is missing, all employees get the default distance.
    """
    required_columns = ["employee_id", "gross_salary", "commute_mode"]
    employees = conform_employees(employees, required_columns, policy)
    activities = conform_activities(activities, ["employee_id", "activity_type"])
    employees = with_default_column(employees, "commute_km", policy.default_commute_km)
    if not (_has_integer_ids(employees) and _has_integer_ids(activities)):
        employees = employees.withColumn(
            "employee_id", normalize_key(F.col("employee_id"))
        )
        activities = activities.withColumn(
            "employee_id", normalize_key(F.col("employee_id"))
        )
    normalized_employees = employees.withColumns(
        {
            "gross_salary": to_money(F.col("gross_salary")),
            "commute_km": F.col("commute_km").cast("double"),
        }
    )
    return compute_payroll_from_counts(
        with_typed_count(normalized_employees, activities, "activity_count"), policy
    )


def compute_payroll_from_counts(
    employees_with_counts: DataFrame, policy: Policy, *passthrough_cols: str
) -> DataFrame:
    """Select `passthrough_cols`, then the payroll columns, from HR rows with an `activity_count`."""
    return employees_with_counts.select(
        *passthrough_cols,
        F.col("employee_id").cast("string"),
        "gross_salary",
        "activity_count",
        rules.is_wellness_eligible("activity_count", policy).alias("wellness_eligible"),
        *(column.alias(name) for name, column in rules.bonus_columns(policy).items()),
    )


def compute_benefits_by_stated_rules(
    employees: DataFrame, activities: DataFrame, policy: Policy, year: int
) -> DataFrame:
    """Compute both benefits per the written policy, which neither implemented rule set follows.

    Any spelling of an active commute mode qualifies, and only distinct activities in `year` count.
    """
    employees_with_counts = with_counts(
        employees,
        activities.filter(is_in_year(year)),
        "employee_id",
        year_count=F.count_distinct("activity_id"),
    )
    is_eligible = rules.within_cap(F.col("cap_km"))
    return (
        employees_with_counts.withColumn(
            "folded_mode", fold_accents(F.col("commute_mode"))
        )
        .withColumn("cap_km", rules.cap_km(STATED_CAPS, "folded_mode"))
        .select(
            "employee_id",
            "cap_km",
            is_eligible.alias("bonus_eligible"),
            round_cents(amount_if(is_eligible, rules.unrounded_bonus(policy))).alias(
                "bonus_amount"
            ),
            "year_count",
            rules.is_wellness_eligible("year_count", policy).alias("wellness_eligible"),
        )
    )


def find_rule_set_disagreements(
    employees: DataFrame, activities: DataFrame, policy: Policy
) -> DataFrame:
    """Return HR rows whose benefit eligibility differs between payroll and the cost models."""
    employees_with_counts = with_counts(
        employees,
        activities,
        "employee_id",
        typed_count=F.count("activity_type"),
        recent_count=F.count_if(F.col("activity_date") >= policy.window_start),
    )
    return employees_with_counts.select(
        "employee_id",
        "commute_mode",
        "commute_km",
        rules.is_bonus_eligible(policy).alias("payroll_bonus"),
        (F.col("employee_id").isNotNull() & rules.has_bonus_label(policy)).alias(
            "cost_bonus"
        ),
        "typed_count",
        "recent_count",
        rules.is_wellness_eligible("typed_count", policy).alias("payroll_wellness"),
        rules.is_wellness_eligible("recent_count", policy).alias("cost_wellness"),
    ).filter("payroll_bonus != cost_bonus OR payroll_wellness != cost_wellness")


def _has_integer_ids(df: DataFrame) -> bool:
    """Return whether `employee_id` has an integral type.

    Integer join keys match exactly when their string forms do and are much cheaper to shuffle.
    """
    return isinstance(df.schema["employee_id"].dataType, IntegralType)
