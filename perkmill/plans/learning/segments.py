"""Grouping people by what sport they do and for how long."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null
from perkmill.session import run_concurrently
from perkmill.sources.scratch import materialize

# The activity type behind each share.
SPORT_SHARE_FEATURES = {
    "run_share": "Course à pied",
    "bike_share": "Vélo",
    "walk_share": "Marche",
}
MAX_DURATION_MINUTES = 360
PEOPLE_PER_TASK = 50_000
MIN_TASKS = 4
MAX_TASKS = 20_000


def build_sport_profiles(activities: DataFrame) -> DataFrame:
    """Each person's shares of running, cycling and walking, and their mean hours per activity."""
    shares = [
        (F.count_if(F.col("activity_type") == sport) / F.count("*")).alias(name)
        for name, sport in SPORT_SHARE_FEATURES.items()
    ]
    return (
        activities.filter(
            all_not_null("employee_id")
            & F.col("duration_min").between(1, MAX_DURATION_MINUTES)
        )
        .groupBy("employee_id")
        .agg(*shares, (F.avg("duration_min") / 60).alias("mean_hours"))
    )


def segment_people(
    activities: DataFrame, segments: int = 5, attempts: int = 3
) -> DataFrame:
    """The sport profiles with a k-means `segment`, from the best of a few seeded attempts.

    About one attempt in six settles on clearly looser segments. The seeding samples partition by
    partition, so laying the people out by their id alone makes the result the same whatever the
    order of the log or the size of the cluster.
    """
    profiles = materialize(build_sport_profiles(activities))
    people = profiles.count()
    if people == 0:
        return profiles.withColumn("segment", F.lit(0))
    points = profiles.withColumn(
        "features", array_to_vector(F.array(*SPORT_SHARE_FEATURES, "mean_hours"))
    )
    tasks = min(max(math.ceil(people / PEOPLE_PER_TASK), MIN_TASKS), MAX_TASKS)
    laid_out = (
        points.repartition(tasks, "employee_id")
        .sortWithinPartitions("employee_id")
        .select("features")
        .persist()
    )
    try:
        fits = [
            partial(_fit_kmeans, laid_out, segments, seed) for seed in range(attempts)
        ]
        best = min(
            run_concurrently(activities.sparkSession, *fits), key=_model_selection_key
        )
    finally:
        laid_out.unpersist()
    return best.transform(points).drop("features")


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=segments, seed=seed, initSteps=4, maxIter=100, predictionCol="segment"
    )
    return kmeans.fit(points)


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Fewest unused segments first, then the tightest fit, ignoring floating-point noise."""
    return model.summary.clusterSizes.count(0), float(
        f"{model.summary.trainingCost:.6e}"
    )
