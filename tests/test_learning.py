"""Tests for the ML models: holdout accuracy, data leakage and reproducibility."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from perkmill.periods import get_monthly_runs
from perkmill.plans.changes.sql import MERGED_STAFF
from perkmill.plans.learning import queries
from perkmill.plans.learning.abuse import compute_abuse_scores
from perkmill.plans.learning.cost_outlook import build_cost_history, project_costs
from perkmill.plans.learning.segments import segment_people
from perkmill.plans.learning.sport_naming import impute_sports
from perkmill.plans.learning.year_end import forecast_threshold_attainment
from perkmill.policy import YEAR_END_POLICY as POLICY
from perkmill.sources.dataset import read_table, read_tables
from perkmill.sql_fragments import CURRENT_ACTIVITIES, STAFF_IDS, sport
from tests.support import (
    assert_matches_sql,
    data_folder,
    make_df,
    collect_sorted,
    run_sql,
    table,
    to_tuples,
    utc,
)

LABELLED_ACTIVITIES_SQL = f"""(
    SELECT activity_id, {sport("activity_type")} AS known_sport,
        known_sport IS NOT NULL AND uploaded_at < '2024-11-01' AS teaches
    FROM {CURRENT_ACTIVITIES})"""
TRAINING_SPORTS_SQL = f"SELECT known_sport FROM {LABELLED_ACTIVITIES_SQL} WHERE teaches GROUP BY ALL ORDER BY count(*) DESC"


def test_imputation_predicts_known_label_for_each_non_training_activity(
    spark, any_folder
):
    result = queries.activity_type_imputation(spark, any_folder)
    non_training_sql = f"SELECT activity_id, known_sport FROM {LABELLED_ACTIVITIES_SQL} WHERE NOT teaches"
    assert_matches_sql(result.drop("predicted_sport"), non_training_sql, any_folder)
    assert set(collect_sorted(result, "predicted_sport")) <= set(
        to_tuples(run_sql(TRAINING_SPORTS_SQL, any_folder))
    )


def test_imputation_beats_majority_baseline_without_label_leakage(spark):
    folder = data_folder("sf0.01")
    training_end = queries.SPORT_TRAINING_END
    activities = read_table(spark, folder, "activities")
    result = collect_sorted(impute_sports(activities, training_end))
    (majority_class,) = to_tuples(run_sql(TRAINING_SPORTS_SQL, folder))[0]
    matches = [
        (label == predicted, label == majority_class)
        for _, label, predicted in result
        if label
    ]
    accuracy, baseline_accuracy = np.mean(matches, axis=0)
    assert accuracy > max(0.8, baseline_accuracy + 0.2)
    masked_label = F.when(F.col("uploaded_at") < training_end, F.col("activity_type"))
    masked_result = impute_sports(
        activities.withColumn("activity_type", masked_label).repartition(5),
        training_end,
    )
    assert collect_sorted(masked_result, "activity_id", "predicted_sport") == [
        row[::2] for row in result
    ]


def test_imputation_predicts_null_without_training_data(spark):
    unlabelled = table(
        spark, "activities", [{"activity_id": "a", "uploaded_at": utc(2024, 1, 1)}]
    )
    assert collect_sorted(impute_sports(unlabelled, utc(2025, 1, 1))) == [
        ("a", None, None)
    ]


def test_wellness_forecast_returns_probability_for_each_employee(spark, any_folder):
    result = queries.wellness_forecast(spark, any_folder)
    expected_sql = f"""
        SELECT employee_id, count(*) FILTER (activity_date BETWEEN '2024-01-01' AND '2024-06-30'
                AND uploaded_at < '2024-07-01') AS half_year_count,
            count(*) FILTER (year(activity_date) = 2024) >= 15 AS reached
        FROM {STAFF_IDS} LEFT JOIN activities USING (employee_id) GROUP BY employee_id"""
    assert_matches_sql(result.drop("probability"), expected_sql, any_folder)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted(result, "probability")
    )


def test_mid_year_forecast_beats_base_rate_without_data_leakage(spark):
    employees, activities = read_tables(
        spark, data_folder("sf0.01"), "employees", "activities"
    )
    result = collect_sorted(
        forecast_threshold_attainment(employees, activities, 2024, POLICY)
    )
    probabilities, labels = np.array([row[2:] for row in result]).T
    assert np.mean((probabilities - labels) ** 2) <= 0.6 * labels.var()
    first_half_uploads = activities.filter(
        F.col("uploaded_at") < utc(2024, 7, 1)
    ).repartition(5)
    mid_year_result = collect_sorted(
        forecast_threshold_attainment(employees, first_half_uploads, 2024, POLICY)
    )
    assert [row[2] for row in mid_year_result] == list(probabilities)


def evaluate_segments(result):
    """Return segment IDs, the fraction of points nearest their own centroid, and the unexplained variance ratio."""
    points = np.array([row[1:5] for row in result])
    labels = np.array([row[5] for row in result])
    segment_ids = sorted(set(labels))
    sq_distances = np.array(
        [((points - points[labels == s].mean(0)) ** 2).sum(1) for s in segment_ids]
    )
    sq_errors = sq_distances[
        np.searchsorted(segment_ids, labels), np.arange(len(points))
    ]
    return (
        segment_ids,
        np.mean(sq_errors <= sq_distances.min(0)),
        sq_errors.mean() / points.var(0).sum(),
    )


def test_employees_with_valid_activities_get_profile_and_segment(spark, any_folder):
    result = queries.employee_activity_segments(spark, any_folder)
    profiles_sql = """
        SELECT employee_id,
            count(*) FILTER (activity_type = 'Course à pied') / count(*) AS run_share,
            count(*) FILTER (activity_type = 'Vélo') / count(*) AS bike_share,
            count(*) FILTER (activity_type = 'Marche') / count(*) AS walk_share,
            avg(duration_min) / 60 AS mean_hours
        FROM activities WHERE employee_id IS NOT NULL AND duration_min BETWEEN 1 AND 360
        GROUP BY employee_id"""
    assert_matches_sql(result.drop("segment"), profiles_sql, any_folder)
    assert {segment for (segment,) in collect_sorted(result, "segment")} <= set(
        range(5)
    )


def test_segments_are_compact_and_independent_of_row_order(spark):
    activities = read_table(spark, data_folder("sf0.01"), "activities")
    result = collect_sorted(segment_people(activities))
    segment_ids, nearest_centroid_fraction, unexplained_variance = evaluate_segments(
        result
    )
    assert segment_ids == [0, 1, 2, 3, 4]
    assert nearest_centroid_fraction >= 0.98
    assert unexplained_variance <= 0.4
    assert collect_sorted(segment_people(activities.repartition(7))) == result


@pytest.mark.parametrize("different", [1, 3, 50])
def test_segmentation_with_mostly_identical_profiles(
    spark, with_its_siblings, different
):
    def check(different):
        minutes = (
            F.least(F.col("id") + 1, F.lit(different)).cast("int").alias("duration_min")
        )
        activities = spark.range(5000).select(
            F.col("id").alias("employee_id"),
            F.lit("Vélo").alias("activity_type"),
            minutes,
        )
        assignments = set(
            collect_sorted(segment_people(activities), "mean_hours", "segment")
        )
        assert len(assignments) == different
        assert len({segment for _, segment in assignments}) == min(different, 5)

    with_its_siblings(check)


def test_cost_history_reflects_raises_departures_and_activities(spark):
    walker = {"commute_mode": "Marche/running", "commute_km": 1.0}
    employees = [
        {"employee_id": 1, "site_id": 7, "gross_salary": Decimal(1000), **walker}
    ]
    salary_raise = {
        "op": "u",
        "changed_at": utc(2024, 2, 20),
        "gross_salary": Decimal(2000),
        **walker,
    }
    departure = {"op": "d", "changed_at": utc(2024, 4, 20)}
    changes = [
        {"change_id": i, "employee_id": 1, **c}
        for i, c in enumerate([salary_raise, departure])
    ]
    history = build_cost_history(
        table(spark, "employees", employees),
        table(
            spark,
            "activities",
            [{"employee_id": 1, "activity_date": date(2024, 4, 1)}] * 15,
        ),
        table(spark, "hr_changes", changes),
        get_monthly_runs(date(2024, 2, 1), date(2024, 5, 1)),
        POLICY,
    )
    expected = [
        (7, 0, 50, 0, 0),
        (7, 1, 100, 0, 0),
        (7, 2, 100, 1250, 0),
        (7, 3, 0, 0, 0),
    ]
    assert collect_sorted(history) == expected


def test_cost_prediction_interval_has_90_percent_holdout_coverage(spark):
    rng = random.Random(1)
    site_costs = [
        list(
            accumulate((round(rng.gauss(300, 500)) for _ in range(23)), initial=100_000)
        )
        for _ in range(1000)
    ]
    site_costs[0] = list(range(0, 2400, 100))
    training_rows = [
        (site, step, costs[step], 0)
        for site, costs in enumerate(site_costs)
        for step in range(12)
    ]
    history = make_df(
        spark, "site_id int, step int, bonus bigint, wellness bigint", training_rows
    )
    forecast = project_costs(history.withColumn("hires", F.lit(0)))
    linear_site, *noisy_sites = collect_sorted(
        forecast, "site_id", "low_cost", "high_cost"
    )
    assert linear_site == (0, 2300, 2300)
    assert (
        0.86
        < np.mean(
            [low <= site_costs[site][-1] <= high for site, low, high in noisy_sites]
        )
        < 0.94
    )


def test_six_month_cost_forecast_beats_naive_baseline(spark):
    sources = read_tables(
        spark, data_folder("sf0.1"), "employees", "activities", "hr_changes"
    )
    history = build_cost_history(
        *sources, get_monthly_runs(date(2024, 2, 1), POLICY.as_of), POLICY
    )
    actual_costs = history.filter("step = 11").selectExpr(
        "site_id", "bonus + wellness AS actual"
    )
    backtest = project_costs(history.filter("step <= 5"), months_ahead=6).join(
        actual_costs, "site_id"
    )
    columns = ("actual", "current_cost", "forecast_cost", "low_cost", "high_cost")
    actual, baseline, forecast, low, high = np.array(
        collect_sorted(backtest, *columns), dtype=float
    ).T
    assert abs(forecast - actual).sum() < abs(baseline - actual).sum()
    assert np.mean((low <= actual) & (actual <= high)) >= 0.8


def test_each_site_has_forecast_within_prediction_interval(spark, any_folder):
    result = queries.benefit_cost_forecast(spark, any_folder)
    intervals = collect_sorted(result, "low_cost", "forecast_cost", "high_cost")
    assert all(0 <= low <= forecast <= high for low, forecast, high in intervals)
    sites_sql = "SELECT min(site_id) FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id"
    assert set(to_tuples(run_sql(sites_sql, any_folder))) <= set(
        collect_sorted(result, "site_id")
    )


def test_new_hire_costs_are_allocated_by_headcount_not_defaulted_to_null_site(spark):
    employees = [
        {"employee_id": n, "site_id": site} for n, site in enumerate([7, 7, 7, None])
    ]
    hire = (1, 9, "c", utc(2024, 3, 1), Decimal(8_000), None, "velo", 1.0)
    sources = {"employees": employees, "activities": [], "hr_changes": [hire]}
    runs = get_monthly_runs(date(2024, 2, 1), date(2024, 3, 1))
    history = build_cost_history(
        *(table(spark, *source) for source in sources.items()), runs, POLICY
    )
    assert collect_sorted(history, "site_id", "step", "bonus", "hires") == [
        (None, 0, 0, 0),
        (None, 1, 100, 100),
        (7, 0, 0, 0),
        (7, 1, 300, 300),
    ]


def test_injected_abuse_ranks_highest_with_expected_signals(spark):
    def make_activities(employee_id, ids, interval_days):
        timestamps = (
            utc(2024, 3, 1) + timedelta(interval_days * n) for n in range(len(ids))
        )
        return [
            (
                f"{employee_id}-{id_}",
                employee_id,
                ts.date(),
                "Marche",
                40,
                4.0,
                200,
                None,
                ts,
            )
            for id_, ts in zip(ids, timestamps, strict=True)
        ]

    (
        compliant,
        duplicate_uploader,
        distance_reducer,
        inactive,
        shared_account,
        new_hire,
        leaver,
    ) = range(7)
    walker = {
        "commute_mode": "Marche/running",
        "home_address": "A",
        "gross_salary": Decimal(100),
    }
    employees = [
        {"employee_id": compliant, "commute_km": 2.0, **walker},
        {"employee_id": duplicate_uploader},
        {"employee_id": distance_reducer, "commute_km": 30.0, **walker},
        {"employee_id": inactive},
        {"employee_id": shared_account},
        {"employee_id": leaver, "commute_km": 2.0, **walker},
    ]
    distance_update = {
        "change_id": 1,
        "employee_id": distance_reducer,
        "op": "u",
        "commute_km": 14.0,
        **walker,
    }
    hire_insert = {
        "change_id": 2,
        "employee_id": new_hire,
        "op": "c",
        "commute_km": 1.0,
        **walker,
    }
    leaver_delete = {"change_id": 3, "employee_id": leaver, "op": "d"}
    activities = make_activities(compliant, range(30), 7) + make_activities(
        duplicate_uploader, [1] * 20, 0
    )
    for user in range(3):
        activities += make_activities(
            shared_account, [f"{user}/{day}" for day in range(300)], 1
        )
    scores = compute_abuse_scores(
        table(spark, "employees", employees),
        table(spark, "activities", activities),
        table(spark, "hr_changes", [distance_update, hire_insert, leaver_delete]),
        table(
            spark,
            "declared_sports",
            [(compliant, "Marche"), (shared_account, "Marche")],
        ),
        POLICY,
    )
    assert collect_sorted(scores, "rank", "employee_id", "at_stake", "signs") == [
        (
            1,
            duplicate_uploader,
            1250,
            "qualifies_by_repeats,bulk_upload,no_sport_declared",
        ),
        (2, distance_reducer, 5, "distance_lowered,commute_never_logged"),
        (3, shared_account, 1250, "more_than_one_person"),
        (4, new_hire, 5, "commute_never_logged"),
        (5, compliant, 1255, ""),
        (6, inactive, 0, ""),
    ]


def test_all_employees_are_ranked_by_abuse_score(spark, any_folder):
    ranked = queries.benefit_abuse_scores(spark, any_folder)
    result = collect_sorted(ranked, "employee_id", "score", "rank")
    employee_ids_sql = f"SELECT DISTINCT employee_id FROM ({MERGED_STAFF}) WHERE employee_id IS NOT NULL"
    assert [row[:1] for row in result] == sorted(
        to_tuples(run_sql(employee_ids_sql, any_folder))
    )
    scores = np.array([score for _, score, _ in result])
    assert all(
        0 <= score <= 100 and rank == 1 + sum(scores > score)
        for _, score, rank in result
    )
