"""Monthly participation metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.dates import month_start, upload_lag_days, make_utc_timestamp
from perkmill.functions.flags import all_not_null
from perkmill.functions.money import total
from perkmill.operators.histograms import build_histogram, percentile
from perkmill.periods import RUN_DAY, RUN_HOUR
from perkmill.plans.common import (
    MINUTES_PER_DAY,
    get_current_activities,
    get_current_activities_with_sport,
)

_METRIC_INPUT_COLUMNS = ("employee_id", "activity_date", "duration_min")


def summarize_activity_by_sport(activities: DataFrame) -> DataFrame:
    """Aggregate current activities, participants and minutes by month and normalized sport name."""
    is_valid_duration = F.col("duration_min").between(1, MINUTES_PER_DAY)
    monthly_totals = (
        get_current_activities_with_sport(activities, *_METRIC_INPUT_COLUMNS)
        .filter(all_not_null("activity_date"))
        .groupBy(month_start("activity_date").alias("activity_month"), "sport")
        .agg(
            F.count("*").alias("activity_count"),
            F.count_distinct("employee_id").alias("employee_count"),
            total(F.when(is_valid_duration, F.col("duration_min"))).alias(
                "total_minutes"
            ),
        )
    )
    sport_window = Window.partitionBy("sport").orderBy("activity_month")
    is_consecutive = F.lag("activity_month").over(sport_window) == F.add_months(
        "activity_month", -1
    )
    prev_month_count = F.when(
        is_consecutive, F.lag("activity_count").over(sport_window)
    ).otherwise(0)
    return monthly_totals.withColumn(
        "count_change", F.col("activity_count") - prev_month_count
    )


def build_leaderboard(
    employees: DataFrame, activities: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top employees by activity minutes for each site and month; ties share a rank.

    Spark also applies the rank limit before the shuffle, so a large site shuffles only the top
    rows of each partition into its window.
    """
    monthly_totals = (
        get_current_activities(activities, *_METRIC_INPUT_COLUMNS)
        .filter(all_not_null("employee_id", "activity_date"))
        .filter(F.col("duration_min").between(1, MINUTES_PER_DAY))
        .groupBy("employee_id", month_start("activity_date").alias("activity_month"))
        .agg(
            F.sum("duration_min").alias("total_minutes"),
            F.count("*").alias("activity_count"),
        )
    )
    employee_sites = (
        employees.filter(all_not_null("site_id"))
        .select("employee_id", "site_id")
        .distinct()
    )
    rank_window = Window.partitionBy("site_id", "activity_month").orderBy(
        F.desc("total_minutes")
    )
    return (
        monthly_totals.join(employee_sites, "employee_id")
        .select(
            "site_id",
            "activity_month",
            "employee_id",
            "total_minutes",
            "activity_count",
        )
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") <= top_n)
    )


def summarize_upload_delays(activities: DataFrame) -> DataFrame:
    """Summarize upload lag by activity month and count rows that miss next month's payroll run."""
    payroll_run_date = F.date_add(F.add_months("activity_month", 1), RUN_DAY - 1)
    lag_histogram = build_histogram(
        activities.filter(all_not_null("activity_date")).withColumns(
            {"activity_month": month_start("activity_date"), "lag": upload_lag_days()}
        ),
        ["activity_month"],
        "lag",
        missed=F.count_if(
            F.col("uploaded_at") > make_utc_timestamp(payroll_run_date, RUN_HOUR)
        ),
    )
    return lag_histogram.groupBy("activity_month").agg(
        total("rows").alias("activity_rows"),
        total(F.when(F.col("lag") < 0, F.col("rows"))).alias("early_rows"),
        total("missed").alias("missed_run_rows"),
        percentile("lag", 50).alias("median_lag"),
        percentile("lag", 95).alias("p95_lag"),
        F.max("lag").alias("max_lag"),
    )
