"""Approximate dashboard metrics from fixed-size, mergeable sketches, which avoid shuffling ids."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.dates import month_start
from perkmill.functions.flags import all_not_null
from perkmill.functions.rules import is_bonus_eligible
from perkmill.policy import Policy

# 2^14 registers: a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
SALARY_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_participants(activities: DataFrame) -> DataFrame:
    """Count rows and estimate distinct participants by month, by type, by both and overall.

    Each row is added to one HLL sketch at the finest grain; coarser grains merge those sketches.
    """
    base_sketches = (
        activities.filter(all_not_null("employee_id", "activity_date", "activity_type"))
        .groupBy(month_start("activity_date").alias("activity_month"), "activity_type")
        .agg(F.count("*").alias("rows"), _participant_sketch())
    )
    grain = F.get(
        F.lit(["month_type", "month", "type", "total"]), F.grouping_id().cast("int")
    )
    return (
        base_sketches.cube("activity_month", "activity_type")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("activity_rows"),
            _estimate_distinct_count(F.col("people")).alias("active_estimate"),
        )
        .select(
            "grain",
            "activity_month",
            "activity_type",
            "activity_rows",
            "active_estimate",
        )
    )


def build_daily_sketches(activities: DataFrame) -> DataFrame:
    """Build one HLL sketch of active employees (`people`) per `activity_date`."""
    valid_activities = activities.filter(all_not_null("employee_id", "activity_date"))
    return valid_activities.groupBy("activity_date").agg(_participant_sketch())


def estimate_trailing_participants(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct participants over the trailing 30 days and 12 months for each date.

    Reads only the daily sketches. Each period uses one merged sketch per full month and daily
    sketches only for the partial months at either end, which avoids most of the sketch unions.
    """
    report_date = F.col("report_date")
    day = F.col("day")
    daily_sketches = sketches.select("activity_date", F.lit(False), "people")
    monthly_sketches = sketches.groupBy(month_start("activity_date").alias("day")).agg(
        F.lit(True).alias("whole_month"), F.hll_union_agg("people").alias("people")
    )
    period_starts = F.create_map(
        F.lit("30d"),
        F.date_sub(report_date, 29),
        F.lit("12m"),
        F.add_months(report_date, -12),
    )
    is_whole_month = (month_start(day) >= F.col("start")) & (
        F.last_day(day) <= report_date
    )
    period_segments = (
        sketches.sparkSession.range((end_date - start_date).days + 1)
        .select(
            F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("report_date")
        )
        .select("*", F.explode(period_starts).alias("period", "start"))
        .withColumn("day", F.explode(F.sequence("start", report_date)))
        .withColumn("whole_month", is_whole_month)
        .filter(~F.col("whole_month") | (day == month_start(day)))
    )
    return (
        period_segments.join(
            monthly_sketches.union(daily_sketches), ["day", "whole_month"], "left"
        )
        .groupBy("report_date")
        .agg(
            _estimate_distinct_count(
                F.when(F.col("period") == "30d", F.col("people"))
            ).alias("active_30d"),
            _estimate_distinct_count(
                F.when(F.col("period") == "12m", F.col("people"))
            ).alias("active_12m"),
        )
    )


def estimate_salary_quantiles(employees: DataFrame, policy: Policy) -> DataFrame:
    """Estimate quantiles of positive salaries by business unit and bonus eligibility."""
    probabilities = list(SALARY_QUANTILES.values())
    return (
        employees.filter(F.col("gross_salary") > 0)
        .groupBy("business_unit", is_bonus_eligible(policy).alias("bonus_eligible"))
        .agg(
            F.count("*").alias("employee_count"),
            F.percentile_approx("gross_salary", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: F.get("quantiles", i) for i, name in enumerate(SALARY_QUANTILES)}
        )
        .drop("quantiles")
    )


def find_heavy_hitters(
    activities: DataFrame, min_share: float = 0.015, max_error: float = 0.004
) -> DataFrame:
    """Find accounts whose estimated share of an activity type's rows exceeds `min_share`.

    Estimates are off by at most `max_error` of the type's row count, so the result includes every
    account above `min_share + max_error` and none below `min_share - max_error`.
    """
    # A frequent-items sketch tracking n items has an error of at most 3.5 / n of the row count.
    max_items_tracked = math.ceil(3.5 / max_error)
    k = math.ceil(1 / (min_share - max_error))
    top_k = F.call_function(
        "approx_top_k", "employee_id", F.lit(k), F.lit(max_items_tracked)
    )
    return (
        activities.filter(all_not_null("employee_id", "activity_type"))
        .groupBy("activity_type")
        .agg(F.count("*").alias("type_rows"), top_k.alias("top"))
        .select(
            "activity_type",
            "type_rows",
            F.inline("top").alias("employee_id", "rows_estimate"),
        )
        .filter(F.col("rows_estimate") > min_share * F.col("type_rows"))
        .select("activity_type", "employee_id", "type_rows", "rows_estimate")
    )


def _participant_sketch() -> Column:
    return F.hll_sketch_agg("employee_id", SKETCH_LOG_SIZE).alias("people")


def _estimate_distinct_count(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
