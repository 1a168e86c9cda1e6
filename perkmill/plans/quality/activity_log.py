"""Activity log quality checks: invalid values, duplicates, orphan records, outliers and gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.dates import upload_lag_days, utc_day
from perkmill.functions.flags import all_of, matching_labels, all_not_null
from perkmill.functions.ids import stable_uuid
from perkmill.functions.rules import is_wellness_eligible
from perkmill.functions.text import has_text
from perkmill.operators.expand import expand_rows
from perkmill.operators.histograms import (
    build_histogram,
    percentile,
    with_cumulative_counts,
)
from perkmill.operators.joins import join_lookup, with_membership_flag
from perkmill.operators.versions import get_latest_records
from perkmill.plans.common import MINUTES_PER_DAY, get_staff_ids
from perkmill.policy import Policy
from perkmill.sources.quarantine import ValidationResult, write_valid_and_quarantined
from perkmill.sources.scratch import materialize


def quarantine_activities(
    activities: DataFrame, employees: DataFrame, folder: str
) -> ValidationResult:
    """Write the valid activity rows and quarantine the rest with all their failure reasons.

    The wide rows are joined to the small set of ids missing from HR rather than to all employees,
    which normally avoids shuffling them.
    """
    unknown_ids = get_staff_ids(activities).join(
        get_staff_ids(employees), "employee_id", "anti"
    )
    flagged_df = with_membership_flag(
        activities, materialize(unknown_ids), "employee_id", "is_stranger"
    )
    distance = F.col("distance_km")
    reasons = matching_labels(
        {
            "no_employee": F.col("employee_id").isNull(),
            "unknown_employee": F.col("is_stranger"),
            "no_date": F.col("activity_date").isNull(),
            "future_date": upload_lag_days() < 0,
            "no_type": ~has_text(F.col("activity_type")),
            "bad_duration": ~F.col("duration_min").between(1, MINUTES_PER_DAY),
            "bad_distance": (distance < 0)
            | (distance == float("inf"))
            | F.isnan(distance),
        }
    )
    return write_valid_and_quarantined(
        flagged_df.select(*activities.columns, reasons.alias("reasons")), folder
    )


def get_latest_versions(activities: DataFrame) -> DataFrame:
    """Return the latest upload of each activity, with its version and raw row counts.

    The wide rows are shuffled once. Versions are counted on two narrow columns, and both sides
    end up co-partitioned, so the join needs no additional shuffle.
    """
    version_count = F.count_distinct("uploaded_at").alias("versions")
    versions_df = activities.groupBy("activity_id").agg(version_count)
    extra_aggs = {"first_uploaded_at": F.min("uploaded_at"), "raw_rows": F.count("*")}
    return (
        get_latest_records(activities, ["activity_id"], "uploaded_at", **extra_aggs)
        .join(versions_df, "activity_id", "left")
        .select(*activities.columns, "first_uploaded_at", "versions", "raw_rows")
    )


def assign_row_ids(activities: DataFrame) -> DataFrame:
    """Assign every raw row, including exact duplicates, a stable id independent of other rows.

    Duplicates are counted and then numbered from the count, to avoid sorting them in a single task.
    """
    upload_counts = activities.groupBy(
        "activity_id", "uploaded_at", "employee_id"
    ).count()
    row_id = stable_uuid(
        "activity row",
        F.col("activity_id"),
        F.unix_micros("uploaded_at"),
        F.col("copy_no"),
    )
    return expand_rows(upload_counts, F.col("count"), "copy_no").select(
        row_id.alias("row_id"),
        "activity_id",
        "uploaded_at",
        F.col("copy_no").cast("int"),
        "employee_id",
    )


def find_orphan_activities(
    activities: DataFrame, employees: DataFrame, policy: Policy
) -> DataFrame:
    """Summarize activities whose employee id is null or missing from HR, which all reports drop."""
    would_qualify = all_of(
        all_not_null("employee_id"),
        is_wellness_eligible(F.count("activity_type"), policy),
    )
    activity_stats = activities.groupBy("employee_id").agg(
        F.count("*").alias("activity_rows"),
        F.min("activity_date").alias("first_date"),
        F.max("activity_date").alias("last_date"),
        would_qualify.alias("would_qualify"),
    )
    exploded_ids = F.posexplode(F.array("employee_id", "former_id")).alias(
        "is_former", "employee_id"
    )
    hr_ids = (
        employees.select(exploded_ids)
        .groupBy("employee_id")
        .agg(F.min("is_former").alias("former"))
    )
    return (
        activity_stats.join(hr_ids, "employee_id", "left")
        .filter("former IS NULL OR former = 1")
        .select(*activity_stats.columns, all_not_null("former").alias("is_former_id"))
    )


def find_duration_outliers(activities: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Find durations over `mad_threshold` median absolute deviations from their type's median."""
    durations = activities.filter(all_not_null("activity_type", "duration_min")).select(
        "activity_id", "uploaded_at", "activity_type", "duration_min"
    )
    deviation = F.abs(F.col("duration_min").cast("bigint") - F.col("median_min"))
    median = percentile("duration_min", 50).over(Window.partitionBy("activity_type"))
    deviations = (
        build_histogram(durations, ["activity_type"], "duration_min")
        .withColumn("median_min", median)
        .withColumn("deviation", deviation)
    )
    duration_stats = (
        with_cumulative_counts(deviations, ["activity_type"], "deviation")
        .groupBy("activity_type", "median_min")
        .agg(percentile("deviation", 50).alias("spread_min"))
        .filter(F.col("spread_min") > 0)
    )
    return (
        join_lookup(durations, materialize(duration_stats), "activity_type", "inner")
        .filter(deviation > mad_threshold * F.col("spread_min"))
        .select(*durations.columns, "median_min", "spread_min")
    )


def check_upload_volumes(activities: DataFrame, lookback_weeks: int = 5) -> DataFrame:
    """Compare daily upload counts with a baseline (`usual`), the same weekday's trailing median.

    A `drop` suggests a broken feed and a `surge` a bulk or duplicate load. Both require a deviation
    larger than half the baseline and than expected random noise. Days without uploads are included.
    """
    day = F.col("upload_day")
    uploads = F.col("uploads")
    baseline = F.col("usual")
    daily_counts = materialize(
        activities.groupBy(utc_day("uploaded_at").alias("upload_day")).count()
    )
    date_spine = daily_counts.select(
        F.explode(F.sequence(F.min(day), F.max(day))).alias("upload_day")
    )
    lookback_window = (
        Window.partitionBy(F.weekday(day)).orderBy(day).rowsBetween(-lookback_weeks, -1)
    )
    margin = F.greatest(baseline / 2, 4 * F.sqrt(baseline + 1))
    status = F.when(uploads > baseline + margin, "surge").when(
        uploads < baseline - margin, "drop"
    )
    return (
        date_spine.join(daily_counts, "upload_day", "left")
        .select(day, F.coalesce("count", F.lit(0)).alias("uploads"))
        .withColumn("usual", F.percentile(uploads, 0.5).over(lookback_window))
        .withColumn("verdict", status.otherwise("normal"))
    )
