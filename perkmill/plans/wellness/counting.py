"""Sensitivity of wellness eligibility to the threshold, duplicate uploads and former IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.money import MONEY_TOTAL_TYPE, money_literal, safe_divide, total
from perkmill.functions.rules import is_wellness_eligible
from perkmill.operators.components import connected_components
from perkmill.operators.joins import with_counts
from perkmill.plans.common import (
    filter_to_window,
    get_staff_ids,
    compute_staff_window_counts,
    with_typed_count,
)
from perkmill.policy import Policy
from perkmill.sources.frames import literal_rows
from perkmill.sources.scratch import materialize


def compute_threshold_curve(
    employees: DataFrame, activities: DataFrame, policy: Policy, max_threshold: int = 60
) -> DataFrame:
    """Compute the eligible employee count and cost for each threshold from 0 to `max_threshold`.

    Employees are first aggregated into a histogram of activity counts, with a single overflow
    bin for counts above `max_threshold`.
    """
    histogram = (
        compute_staff_window_counts(employees, activities, policy)
        .groupBy(F.least("recent", F.lit(max_threshold + 1)).alias("level"))
        .agg(F.count("*").alias("people"))
    )
    empty_bin = literal_rows(
        employees.sparkSession, [(0, 0)], "level bigint, people bigint"
    )
    activity_count = F.col("level")
    threshold = F.col("threshold")
    employee_count = F.col("people")
    eligible_count = total(F.when(activity_count >= threshold, employee_count))
    return (
        histogram.unionByName(empty_bin)
        .withColumn("threshold", F.explode(F.sequence(F.lit(0), F.lit(max_threshold))))
        .groupBy("threshold")
        .agg(
            eligible_count.alias("eligible_count"),
            total(F.when(activity_count == threshold, employee_count)).alias(
                "at_threshold"
            ),
            safe_divide(eligible_count, F.sum(employee_count)).alias("eligible_share"),
            (eligible_count * money_literal(policy.days_cost))
            .cast(MONEY_TOTAL_TYPE)
            .alias("wellness_cost"),
        )
    )


def find_eligible_due_to_duplicates(
    employees: DataFrame, activities: DataFrame, policy: Policy
) -> DataFrame:
    """Find employees who meet the threshold only because of duplicate activity uploads."""
    return (
        filter_to_window(activities, policy)
        .groupBy("employee_id", "activity_id")
        .agg(F.count("*").alias("rows"))
        .groupBy("employee_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("distinct_count"),
            F.count_if(F.col("rows") > 1).alias("resent_activities"),
        )
        .filter(
            is_wellness_eligible("row_count", policy)
            & ~is_wellness_eligible("distinct_count", policy)
        )
        .join(get_staff_ids(employees), "employee_id", "semi")
    )


def aggregate_across_rehires(
    employees: DataFrame, activities: DataFrame, policy: Policy
) -> DataFrame:
    """Return each ID linked by a rehire with the activity count across all of that person's IDs."""
    id_mapping = connected_components(employees, "employee_id", "former_id").select(
        F.col("node").alias("employee_id"), F.col("component").alias("person_id")
    )
    counts_by_id = materialize(with_typed_count(id_mapping, activities, "own_count"))
    pooled_counts = with_counts(
        counts_by_id,
        counts_by_id,
        "person_id",
        id_count=F.count("*"),
        pooled_count=F.sum("own_count"),
    )
    becomes_eligible = ~is_wellness_eligible(
        "own_count", policy
    ) & is_wellness_eligible("pooled_count", policy)
    return pooled_counts.select(
        "employee_id",
        "person_id",
        "id_count",
        "own_count",
        "pooled_count",
        becomes_eligible.alias("gains_wellness"),
    )
