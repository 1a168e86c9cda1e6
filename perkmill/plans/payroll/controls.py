"""Reconciliation and data quality checks to review before approving a payroll run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.flags import matching_labels, all_not_null
from perkmill.functions.money import MONEY_TOTAL_TYPE, total
from perkmill.functions.rules import is_wellness_eligible, paid_bonus
from perkmill.functions.text import loose_key
from perkmill.operators.joins import join_lookup
from perkmill.plans.common import get_staff_ids
from perkmill.policy import Policy
from perkmill.sources.scratch import materialize


def diff_payrolls(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ids whose results differ between two payroll tables, with all their change types.

    Null ids are grouped into one row so that the differences sum to the change in the bonus total.
    """
    is_after = F.col("is_after")
    combined = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    side_filters = {"before": ~is_after, "after": is_after}
    employee_results = combined.groupBy("employee_id").agg(
        *(
            F.struct(
                F.bool_or(side_filter).alias("listed"),
                F.bool_or(side_filter & F.col("wellness_eligible")).alias("days"),
                total(
                    F.when(side_filter, F.col("bonus_amount")), MONEY_TOTAL_TYPE
                ).alias("bonus"),
            ).alias(side)
            for side, side_filter in side_filters.items()
        )
    )
    old, new = F.col("before"), F.col("after")
    change_types = matching_labels(
        {
            "joined": ~old["listed"],
            "left": ~new["listed"],
            "bonus_up": new["bonus"] > old["bonus"],
            "bonus_down": new["bonus"] < old["bonus"],
            "days_gained": new["days"] & ~old["days"],
            "days_lost": old["days"] & ~new["days"],
        }
    )
    return employee_results.filter(old != new).select(
        "employee_id",
        F.array_join(change_types, ",").alias("changes"),
        old["bonus"].alias("bonus_before"),
        new["bonus"].alias("bonus_after"),
        (new["bonus"] - old["bonus"]).cast(MONEY_TOTAL_TYPE).alias("difference"),
    )


def find_duplicate_payments(hr_records: DataFrame, policy: Policy) -> DataFrame:
    """Find ids that are paid the bonus more than once because they appear in multiple HR records.

    `overpaid` is the total paid minus the highest single bonus.
    """
    bonus = F.col("bonus")
    return (
        hr_records.withColumn("bonus", paid_bonus(policy))
        .filter(all_not_null("employee_id") & (bonus > 0))
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("payments"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
            total(bonus, MONEY_TOTAL_TYPE).alias("paid"),
            (F.sum(bonus) - F.max(bonus)).cast(MONEY_TOTAL_TYPE).alias("overpaid"),
        )
        .filter(F.col("payments") > 1)
    )


def find_id_format_mismatches(
    hr_records: DataFrame, activities: DataFrame, policy: Policy
) -> DataFrame:
    """Find HR ids that fail to join to activities only due to padding or leading zeros on either side.

    `missed_count` counts activities with a non-null type whose id has no exact match in HR but
    matches this id after normalization. `would_gain` is true if counting them would make the
    employee newly eligible for wellness days.
    """
    valid_activities = activities.filter(all_not_null("employee_id", "activity_type"))
    id_counts = materialize(
        get_staff_ids(hr_records)
        .withColumn("in_hr", F.lit(True))
        .join(valid_activities.groupBy("employee_id").count(), "employee_id", "full")
        .fillna({"in_hr": False, "count": 0})
        .withColumn("loose_id", loose_key(F.col("employee_id")))
    )
    unmatched_counts = (
        id_counts.filter(~F.col("in_hr"))
        .groupBy("loose_id")
        .agg(F.sum("count").alias("missed"))
    )
    matched_count = F.col("count")
    missed_count = F.col("missed")
    return join_lookup(
        id_counts.filter("in_hr"), unmatched_counts, "loose_id", "inner"
    ).select(
        "employee_id",
        matched_count.alias("activity_count"),
        missed_count.alias("missed_count"),
        (
            is_wellness_eligible(matched_count + missed_count, policy)
            & ~is_wellness_eligible(matched_count, policy)
        ).alias("would_gain"),
    )
