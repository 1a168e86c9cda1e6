"""Activity streaks, cohort retention, and declared versus logged sports.

All window functions run over an employee's distinct weeks or months, never raw activity rows.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkmill.functions.dates import month_start, week_start
from perkmill.functions.flags import all_not_null
from perkmill.functions.money import total
from perkmill.functions.text import sport_name
from perkmill.operators.joins import with_membership_flag


def compute_weekly_streaks(activities: DataFrame) -> DataFrame:
    """Compute each employee's active weeks, consecutive-week streaks and longest gap."""
    active_weeks = (
        activities.filter(all_not_null("employee_id", "activity_date"))
        .select("employee_id", week_start("activity_date").alias("week"))
        .distinct()
    )
    employee_window = Window.partitionBy("employee_id").orderBy("week")
    gap_weeks = (F.datediff("week", F.lag("week").over(employee_window)) / 7 - 1).cast(
        "bigint"
    )
    is_streak_start = F.col("gap").isNull() | (F.col("gap") > 0)
    return (
        active_weeks.withColumn("gap", gap_weeks)
        .withColumn(
            "start", F.max(F.when(is_streak_start, F.col("week"))).over(employee_window)
        )
        .groupBy("employee_id", "start")
        .agg(F.count("*").alias("weeks"), F.max("gap").alias("gap"))
        .groupBy("employee_id")
        .agg(
            F.sum("weeks").alias("active_weeks"),
            F.count("*").alias("streak_count"),
            F.max("weeks").alias("longest_streak"),
            F.min_by("start", F.struct(-F.col("weeks"), "start")).alias("streak_start"),
            F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
        )
    )


def compute_cohort_retention(
    activities: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute monthly retention through `end_date`, with cohorts defined by first active month."""
    active_months = (
        activities.filter(all_not_null("employee_id"))
        .filter(F.col("activity_date").between(start_date, end_date))
        .select("employee_id", month_start("activity_date").alias("month"))
        .distinct()
    )
    cohort_counts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("employee_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("people"))
    )
    cohort_age = F.months_between(F.lit(end_date.replace(day=1)), "cohort_month").cast(
        "int"
    )
    cohort_size = total(
        F.when(F.col("month") == F.col("cohort_month"), F.col("people"))
    )
    retention_month = F.add_months("cohort_month", "months_since")
    active_count = total(F.when(F.col("month") == retention_month, F.col("people")))
    return (
        cohort_counts.withColumn(
            "months_since", F.explode(F.sequence(F.lit(0), cohort_age))
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            cohort_size.alias("cohort_size"),
            active_count.alias("active_count"),
            (active_count / cohort_size).alias("retention"),
        )
    )


def compare_declared_and_logged_sports(
    declared_sports: DataFrame, activities: DataFrame
) -> DataFrame:
    """For each declared sport, count employees who log it, log only others, or log nothing."""

    def get_distinct_sports(df: DataFrame, sport_col: str) -> DataFrame:
        raw_sports = df.filter(all_not_null("employee_id", sport_col)).select(
            "employee_id", sport_col
        )
        normalized = raw_sports.distinct().select(
            "employee_id", sport_name(F.col(sport_col)).alias("sport")
        )
        return normalized.filter(all_not_null("sport")).distinct()

    logged = get_distinct_sports(activities, "activity_type").withColumn(
        "practises", F.lit(True)
    )
    declared = with_membership_flag(
        get_distinct_sports(declared_sports, "declared_sport"),
        activities,
        "employee_id",
        "is_active",
    )
    return (
        declared.join(logged, ["employee_id", "sport"], "left")
        .groupBy("sport")
        .agg(
            F.count("*").alias("declarers"),
            F.count("practises").alias("practising"),
            F.count_if(F.col("is_active") & F.col("practises").isNull()).alias(
                "other_only"
            ),
            F.count_if(~F.col("is_active")).alias("inactive"),
        )
    )
