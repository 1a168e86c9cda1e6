"""Reports on how the bonus rules apply to declared commute modes and distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions import rules
from perkmill.functions.flags import all_not_null
from perkmill.functions.money import MONEY_TOTAL_TYPE, amount_if, round_cents, total
from perkmill.functions.text import has_text
from perkmill.policy import Policy
from perkmill.sources.frames import literal_rows


def audit_commute_labels(employees: DataFrame, policy: Policy) -> DataFrame:
    """Compare how the payroll and cost model rules classify each distinct `commute_mode` value."""
    cap = rules.cap_km(policy.caps)
    cost_eligible = rules.has_bonus_label(policy)
    return employees.groupBy("commute_mode").agg(
        F.count("*").alias("hr_rows"),
        cap.alias("payroll_cap_km"),
        rules.commute_status(rules.has_valid_label(policy)).alias("commute_status"),
        cost_eligible.alias("cost_eligible"),
        (cap.isNotNull() != cost_eligible).alias("rules_differ"),
    )


def explain_bonus_decisions(employees: DataFrame, policy: Policy) -> DataFrame:
    """Return each HR row's eligibility reason and any overpayment from using the default distance."""
    cap, km = F.col("cap_km"), F.col("commute_km")
    reason = (
        F.when(~has_text(F.col("commute_mode")), "no_mode")
        .when(cap.isNull(), "inactive_mode")
        .when(km.isNull() | F.isnan(km), "no_distance")
        .when(km > cap, "over_cap")
        .otherwise("eligible")
    )
    eligible_only_if_defaulted = ~rules.within_cap(cap) & (
        cap >= policy.default_commute_km
    )
    overpayment = round_cents(
        amount_if(eligible_only_if_defaulted, rules.unrounded_bonus(policy))
    )
    return employees.withColumn("cap_km", rules.cap_km(policy.caps)).select(
        "employee_id",
        "commute_mode",
        "cap_km",
        reason.alias("reason"),
        overpayment.alias("overpaid_if_defaulted"),
    )


def compute_cap_curve(
    employees: DataFrame, policy: Policy, max_cap_km: int = 50
) -> DataFrame:
    """Compute bonus headcount and cost per mode group for each integer cap up to `max_cap_km`.

    Rows are pre-aggregated by their smallest qualifying cap, and the curve uses those totals.
    """
    max_distance_km = max(max_cap_km, *(cap.km for cap in policy.caps))
    smallest_cap = F.ceil(F.greatest("commute_km", F.lit(0.0)))
    distance_buckets = (
        employees.withColumn("mode_group", rules.mode_group(policy.caps))
        .filter(all_not_null("mode_group") & (F.col("commute_km") <= max_distance_km))
        .groupBy("mode_group", smallest_cap.alias("smallest_cap"))
        .agg(
            F.count("*").alias("people"),
            F.sum(round_cents(rules.unrounded_bonus(policy))).alias("bonus"),
        )
    )
    mode_groups = literal_rows(
        employees.sparkSession,
        [(cap.group, cap.km) for cap in policy.caps],
        "mode_group string, current_km int",
    )
    within_cap = F.col("smallest_cap") <= F.col("cap_km")
    bonus = total(F.when(within_cap, F.col("bonus")), MONEY_TOTAL_TYPE)
    within_current_cap = F.col("smallest_cap") <= F.col("current_km")
    current_bonus = total(F.when(within_current_cap, F.col("bonus")), MONEY_TOTAL_TYPE)
    return (
        mode_groups.join(distance_buckets, "mode_group", "left")
        .withColumn("cap_km", F.explode(F.sequence(F.lit(1), F.lit(max_cap_km))))
        .groupBy("mode_group", "cap_km")
        .agg(
            total(F.when(within_cap, F.col("people"))).alias("eligible_count"),
            bonus.alias("bonus_total"),
            (bonus - current_bonus).cast(MONEY_TOTAL_TYPE).alias("change_from_current"),
        )
    )
