"""Employee and activity transformations shared across reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null
from perkmill.functions.text import sport_name
from perkmill.operators.joins import counts_per_key, join_lookup, with_counts
from perkmill.operators.versions import get_latest_records
from perkmill.policy import Policy
from perkmill.sources.scratch import materialize

MINUTES_PER_DAY = 1_440
# An activity uploaded more than this many days after its date counts as backdated.
BACKDATED_DAYS = 30


def get_staff_ids(employees: DataFrame) -> DataFrame:
    """Return the distinct non-null employee ids in the HR data."""
    return (
        employees.filter(all_not_null("employee_id")).select("employee_id").distinct()
    )


def filter_to_window(activities: DataFrame, policy: Policy) -> DataFrame:
    """Keep rows dated on or after `policy.window_start`, including future dates but not nulls."""
    return activities.filter(F.col("activity_date") >= policy.window_start)


def is_in_year(year: int) -> Column:
    """Return whether `activity_date` is in `year`, using a range to allow predicate pushdown."""
    return F.col("activity_date").between(date(year, 1, 1), date(year, 12, 31))


def get_current_activities(activities: DataFrame, *columns: str) -> DataFrame:
    """Return the latest upload of each activity, with the given value columns (all by default)."""
    projected = (
        activities.select("activity_id", "uploaded_at", *columns)
        if columns
        else activities
    )
    return get_latest_records(projected, ["activity_id"], "uploaded_at")


def build_sport_lookup(activities: DataFrame) -> DataFrame:
    """Map each distinct `activity_type` to its `sport`, avoiding costly per-row normalization."""
    activity_types = activities.select("activity_type").distinct()
    return materialize(
        activity_types.withColumn("sport", sport_name(F.col("activity_type")))
    )


def get_current_activities_with_sport(
    activities: DataFrame, *columns: str
) -> DataFrame:
    """Return `get_current_activities` with each activity's normalized `sport` name."""
    current = get_current_activities(activities, "activity_type", *columns)
    return join_lookup(current, build_sport_lookup(activities), "activity_type").drop(
        "activity_type"
    )


def with_typed_count(
    df: DataFrame, activities: DataFrame, output_col: str
) -> DataFrame:
    """Add the count used by payroll: each employee's activities with a non-null type, on any date."""
    return with_counts(
        df, activities, "employee_id", **{output_col: F.count("activity_type")}
    )


def with_window_count(
    df: DataFrame, activities: DataFrame, policy: Policy, output_col: str
) -> DataFrame:
    """Add the count used by cost models: each employee's activities in the window, of any type."""
    return with_counts(
        df,
        filter_to_window(activities, policy),
        "employee_id",
        **{output_col: F.count("*")},
    )


def compute_staff_window_counts(
    employees: DataFrame, activities: DataFrame, policy: Policy
) -> DataFrame:
    """Return each distinct employee id with the cost models' in-window activity count as `recent`."""
    recent_activities = filter_to_window(activities, policy)
    return counts_per_key(
        get_staff_ids(employees), recent_activities, "employee_id", recent=F.count("*")
    )
