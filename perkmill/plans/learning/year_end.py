"""Predict at mid-year which employees will qualify for wellness days by year end."""

from datetime import UTC, date, datetime

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.rules import is_wellness_eligible
from perkmill.operators.joins import counts_per_key
from perkmill.plans.common import is_in_year, get_staff_ids
from perkmill.policy import Policy
from perkmill.sources.scratch import materialize


def forecast_threshold_attainment(
    employees: DataFrame, activities: DataFrame, year: int, policy: Policy
) -> DataFrame:
    """Return each employee's probability as of 1 July of reaching the threshold, and the outcome.

    Fits an isotonic regression on the previous year's Q1 and Q2 activity counts. To avoid data
    leakage, both training and prediction exclude anything uploaded on or after 1 July.
    """
    activity_date = F.col("activity_date")
    uploaded_at = F.col("uploaded_at")

    def uploaded_before_midyear(calendar_year: int) -> Column:
        return uploaded_at < datetime(calendar_year, 7, 1, tzinfo=UTC)

    def count_in_quarter(calendar_year: int, quarter: int) -> Column:
        in_quarter = is_in_year(calendar_year) & (F.quarter(activity_date) == quarter)
        return F.count_if(in_quarter & uploaded_before_midyear(calendar_year))

    counts = materialize(
        counts_per_key(
            get_staff_ids(employees),
            activities.filter(
                activity_date.between(date(year - 1, 1, 1), date(year, 12, 31))
            ),
            "employee_id",
            past_first=count_in_quarter(year - 1, 1),
            past_second=count_in_quarter(year - 1, 2),
            past_total=F.count_if(is_in_year(year - 1) & uploaded_before_midyear(year)),
            first=count_in_quarter(year, 1),
            second=count_in_quarter(year, 2),
            total=F.count_if(is_in_year(year)),
        )
    )
    h1_count = F.col("first") + F.col("second")
    return _with_attainment_probability(counts, policy).select(
        "employee_id",
        h1_count.alias("half_year_count"),
        F.when(is_wellness_eligible(h1_count, policy), 1.0)
        .otherwise(F.col("chance"))
        .alias("probability"),
        is_wellness_eligible("total", policy).alias("reached"),
    )


def _with_attainment_probability(counts: DataFrame, policy: Policy) -> DataFrame:
    """Add `chance`, the fitted prior-year attainment rate for employees with the same pace.

    Q2 has double weight because it better predicts the remaining months. Counts above the
    threshold add no information, so the training set reduces to a few dozen weighted points.
    """
    if counts.isEmpty():
        return counts.withColumn("chance", F.lit(0.0))

    def compute_pace(q1_col: str, q2_col: str) -> Column:
        return F.least(
            F.col(q1_col) + 2 * F.col(q2_col), F.lit(2.0 * policy.min_activities)
        )

    training_df = counts.groupBy(
        compute_pace("past_first", "past_second").alias("pace")
    ).agg(
        (F.count_if(is_wellness_eligible("past_total", policy)) / F.count("*")).alias(
            "label"
        ),
        F.count("*").alias("people"),
    )
    estimator = IsotonicRegression(
        featuresCol="pace", weightCol="people", predictionCol="chance"
    )
    return estimator.fit(training_df).transform(
        counts.withColumn("pace", compute_pace("first", "second"))
    )
