"""Classify an activity's sport from its description and metrics.

The model is a decision list (Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", 1994):
each feature (a word or a combination of binned metrics) maps to its most frequent sport, and an
activity is classified by its highest-confidence feature. The model is a table with one row per
feature, regardless of the number of sports or spellings. Training is an aggregation and
prediction is a join.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.flags import all_of, finite_or_null, all_not_null
from perkmill.operators.joins import join_lookup
from perkmill.plans.common import get_current_activities_with_sport
from perkmill.sources.scratch import materialize

# Pseudocount of negative examples per feature, which lowers the confidence of rare features.
CONFIDENCE_SMOOTHING = 3
# Metrics are binned on a log scale, with each bin about 20% wider than the previous one.
BINS_PER_LOG_UNIT = 5


def train_sport_classifier(activities: DataFrame) -> DataFrame:
    """Train the decision list on activities labeled with `known_sport`.

    Returns one row per feature (`clue`) with its most likely `sport` and confidence (`sure`).
    """
    frequency = F.col("count")
    return (
        activities.select("known_sport", F.explode(_extract_features()).alias("clue"))
        .groupBy("clue", "known_sport")
        .count()
        .groupBy("clue")
        .agg(
            F.max(F.struct(frequency, "known_sport"))["known_sport"].alias("sport"),
            (F.max(frequency) / (F.sum(frequency) + CONFIDENCE_SMOOTHING)).alias(
                "sure"
            ),
        )
    )


def predict_sports(
    activities: DataFrame, model: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return `activity_id`, any `keep_cols` and the `predicted_sport` for each activity.

    The existing activity type is not a feature. The prediction is null only if the model is empty.
    """
    features = activities.select(
        "activity_id", *keep_cols, F.explode(_extract_features()).alias("clue")
    )
    return (
        join_lookup(features, model, "clue")
        .groupBy("activity_id", *keep_cols)
        .agg(F.max(F.struct("sure", "sport"))["sport"].alias("predicted_sport"))
    )


def impute_sports(activities: DataFrame, train_before: datetime) -> DataFrame:
    """Train on labeled activities uploaded before `train_before` and classify the rest."""
    feature_cols = ("description", "duration_min", "distance_km", "calories_kcal")
    current = get_current_activities_with_sport(activities, *feature_cols)
    current = materialize(current.withColumnRenamed("sport", "known_sport"))
    is_training_row = all_of(
        all_not_null("known_sport"), F.col("uploaded_at") < train_before
    )
    model = materialize(train_sport_classifier(current.filter(is_training_row)))
    return predict_sports(current.filter(~is_training_row), model, "known_sport")


def _extract_features() -> Column:
    """Extract a row's distinct description tokens and every prefix of its three metric bins.

    All rows share the empty prefix, so a row with no other match gets the most frequent sport.
    """
    text = F.lower(F.coalesce("description", F.lit("")))
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))
    bins = [
        _log_bin(F.try_divide("distance_km", "duration_min")),
        _log_bin(F.try_divide("calories_kcal", "duration_min")),
        _log_bin(F.col("duration_min")),
    ]
    bin_features = [
        F.concat_ws(" ", F.lit("#"), *bins[:length]) for length in range(len(bins) + 1)
    ]
    return F.concat(tokens, F.array(*bin_features))


def _log_bin(metric: Column) -> Column:
    """Return a metric's log-scale bin index as a string, or `?` if missing or not positive."""
    bin_index = F.floor(finite_or_null(F.log(metric)) * BINS_PER_LOG_UNIT)
    return F.coalesce(bin_index.cast("string"), F.lit("?"))
