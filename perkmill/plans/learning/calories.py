"""Linear regression of calories on activity duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null

MAX_DURATION_MINUTES = 600
MIN_TRAINING_ROWS = 10


def fit_calorie_regressions(activities: DataFrame) -> DataFrame:
    """Fit a least-squares regression of calories on duration per activity type, with its RMSE.

    The coefficients and residual sum of squares come from mergeable sums in a single aggregation.
    """
    kcal = F.col("calories_kcal")
    minutes = F.col("duration_min")
    row_count = F.count("*")
    slope = F.regr_slope(kcal, minutes)
    residual_sum_squares = F.regr_syy(kcal, minutes) - slope * F.regr_sxy(kcal, minutes)
    return (
        activities.filter(all_not_null("activity_type"))
        .filter(minutes.between(1, MAX_DURATION_MINUTES) & (kcal > 0))
        .groupBy("activity_type")
        .agg(
            row_count.alias("training_rows"),
            F.regr_intercept(kcal, minutes).alias("base_kcal"),
            slope.alias("kcal_per_min"),
            F.sqrt(F.greatest(residual_sum_squares, F.lit(0.0)) / row_count).alias(
                "rmse"
            ),
            (
                (row_count >= MIN_TRAINING_ROWS) & (F.min(minutes) < F.max(minutes))
            ).alias("has_line"),
        )
        .filter("has_line")
        .drop("has_line")
    )
