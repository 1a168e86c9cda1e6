"""Wellness eligibility dates, status changes and day credit grants."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.dates import format_iso_date
from perkmill.functions.flags import all_of, all_not_null
from perkmill.functions.ids import stable_uuid
from perkmill.functions.rules import is_wellness_eligible
from perkmill.operators.expand import repeat_rows
from perkmill.operators.histograms import build_histogram, nth_largest, nth_smallest
from perkmill.periods import add_months
from perkmill.plans.common import filter_to_window, get_staff_ids
from perkmill.policy import Policy

CREDIT_VALIDITY_DAYS = 365


def compute_progress(
    employees: DataFrame, activities: DataFrame, policy: Policy
) -> DataFrame:
    """Compute each employee's activity count, shortfall and eligibility dates at `policy.as_of`.

    `holds_until` is the last day on which they would still qualify without any new activity.
    """
    activities_to_date = filter_to_window(activities, policy).filter(
        F.col("activity_date") <= policy.as_of
    )
    activity_count = F.coalesce("activity_count", F.lit(0))
    return (
        get_staff_ids(employees)
        .join(
            _compute_threshold_dates(activities_to_date, policy), "employee_id", "left"
        )
        .select(
            "employee_id",
            activity_count.alias("activity_count"),
            F.greatest(policy.min_activities - activity_count, F.lit(0))
            .cast("int")
            .alias("still_needed"),
            "earned_on",
            F.add_months("oldest_needed", policy.window_months).alias("holds_until"),
        )
    )


def build_day_grants(
    employees: DataFrame, activities: DataFrame, policy: Policy
) -> DataFrame:
    """Build one grant per earned wellness day, with a deterministic ID and validity dates."""
    eligible_employees = (
        _compute_threshold_dates(filter_to_window(activities, policy), policy)
        .filter(all_not_null("earned_on"))
        .join(get_staff_ids(employees), "employee_id", "semi")
    )
    return repeat_rows(
        eligible_employees, F.lit(policy.wellness_days), "day_no"
    ).select(
        "employee_id",
        "day_no",
        stable_uuid("wellness day", F.col("employee_id"), F.col("day_no")).alias(
            "grant_id"
        ),
        "earned_on",
        format_iso_date(F.date_add("earned_on", CREDIT_VALIDITY_DAYS)).alias(
            "expires_on"
        ),
    )


def compute_trailing_counts(
    activities: DataFrame, end_dates: Sequence[date], policy: Policy
) -> DataFrame:
    """Return a `counts` array per employee ID with the trailing activity count at each end date."""
    activity_date = F.col("activity_date")
    start_dates = [
        add_months(end_date, -policy.window_months) for end_date in end_dates
    ]
    count_exprs = (
        F.count_if(activity_date.between(*bounds))
        for bounds in zip(start_dates, end_dates, strict=True)
    )
    return (
        activities.filter(activity_date.between(min(start_dates), max(end_dates)))
        .groupBy("employee_id")
        .agg(F.array(*count_exprs).alias("counts"))
    )


def find_eligibility_changes(
    employees: DataFrame,
    activities: DataFrame,
    run_dates: Sequence[date],
    policy: Policy,
) -> DataFrame:
    """Find employees who gain or lose eligibility at each run, using a sliding window.

    All employees are treated as ineligible before the first run.
    """
    counts = F.coalesce(
        "counts", F.array_repeat(F.lit(0).cast("bigint"), len(run_dates))
    )
    is_eligible = is_wellness_eligible("activity_count", policy)
    was_eligible = all_of(
        is_wellness_eligible(F.get("counts", F.col("run_no") - 1), policy)
    )
    return (
        get_staff_ids(employees)
        .join(
            compute_trailing_counts(activities, run_dates, policy),
            "employee_id",
            "left",
        )
        .withColumn("counts", counts)
        .select("*", F.posexplode("counts").alias("run_no", "activity_count"))
        .filter(is_eligible != was_eligible)
        .select(
            "employee_id",
            F.get(F.lit(list(run_dates)), "run_no").alias("run_date"),
            F.when(is_eligible, "gained").otherwise("lost").alias("status_change"),
            "activity_count",
        )
    )


def _compute_threshold_dates(activities: DataFrame, policy: Policy) -> DataFrame:
    """Compute each employee's activity count and Nth earliest and Nth latest activity dates.

    N is the eligibility threshold, `policy.min_activities`.
    """
    date_histogram = build_histogram(
        activities.filter(all_not_null("employee_id")), ["employee_id"], "activity_date"
    )
    return date_histogram.groupBy("employee_id").agg(
        F.sum("rows").alias("activity_count"),
        nth_smallest("activity_date", policy.min_activities).alias("earned_on"),
        nth_largest("activity_date", policy.min_activities).alias("oldest_needed"),
    )
