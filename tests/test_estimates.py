"""Compare sketch-based estimates with exact results on shared, edge-case and empty tables."""

from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from perkmill.periods import add_months
from perkmill.plans.participation import estimates, queries
from perkmill.sql_fragments import BONUS_ELIGIBLE
from tests.support import collect_sorted, run_sql, to_tuples


def select(folder, sql):
    return to_tuples(run_sql(sql, folder))


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) if exact else estimate == 0


def test_approx_active_employees(spark, any_folder):
    groups = defaultdict(list)
    activities = select(
        any_folder, "SELECT employee_id, activity_date, activity_type FROM activities"
    )
    for row in activities:
        if None not in row:
            employee_id = row[0]
            month = row[1].replace(day=1)
            activity_type = row[2]
            groups["month_type", month, activity_type].append(employee_id)
            groups["month", month, None].append(employee_id)
            groups["type", None, activity_type].append(employee_id)
            groups["total", None, None].append(employee_id)
    result = collect_sorted(queries.approx_active_employees(spark, any_folder))
    assert len(result) == len(groups)
    for *group_key, row_count, estimate in result:
        employee_ids = groups[tuple(group_key)]
        assert row_count == len(employee_ids)
        assert is_within_tolerance(estimate, len(set(employee_ids)))


def test_approx_trailing_participants(spark, any_folder):
    activities = select(
        any_folder, "SELECT DISTINCT employee_id, activity_date FROM activities"
    )
    activities = [row for row in activities if None not in row]
    result = collect_sorted(queries.approx_trailing_participants(spark, any_folder))
    assert [row[0] for row in result] == [
        date(2024, 2, 1) + timedelta(n) for n in range(366)
    ]
    for end, *approx_counts in result:
        for start, estimate in zip(
            (end - timedelta(29), add_months(end, -12)), approx_counts, strict=True
        ):
            assert is_within_tolerance(
                estimate, len({id_ for id_, day in activities if start <= day <= end})
            )


def test_daily_sketch_has_bounded_size_and_respects_window_boundaries(spark):
    day = date(2023, 2, 28)
    activities = (
        spark.range(500_000).toDF("employee_id").withColumn("activity_date", F.lit(day))
    )
    sketches = estimates.build_daily_sketches(activities)
    assert sketches.select(F.length("people")).first()[0] < 17_000
    result = estimates.estimate_trailing_participants(
        sketches, date(2023, 2, 27), date(2024, 3, 1)
    )
    for report_date, month_estimate, year_estimate in collect_sorted(result):
        assert is_within_tolerance(
            month_estimate, 500_000 * (day <= report_date <= date(2023, 3, 29))
        )
        assert is_within_tolerance(
            year_estimate, 500_000 * (day <= report_date <= date(2024, 2, 29))
        )


def test_approx_salary_quantiles(spark, any_folder):
    salaries_sql = f"""
        SELECT business_unit, {BONUS_ELIGIBLE}, list(gross_salary) FROM employees
        WHERE gross_salary > 0 GROUP BY ALL"""
    groups = {
        (unit, eligible): salaries
        for unit, eligible, salaries in select(any_folder, salaries_sql)
    }
    result = collect_sorted(queries.approx_salary_quantiles(spark, any_folder))
    assert len(result) == len(groups)
    for unit, eligible, count, *quantiles in result:
        salaries = groups[unit, eligible]
        assert count == len(salaries)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in salaries
            assert (
                sum(salary < value for salary in salaries)
                <= (probability + 0.002) * count + 1
            )
            assert (
                sum(salary <= value for salary in salaries)
                >= (probability - 0.002) * count - 1
            )


def assert_heavy_accounts(result, exact_counts):
    totals_by_type = Counter()
    for (activity_type, _), count in exact_counts.items():
        totals_by_type[activity_type] += count
    shares = {
        account: count / totals_by_type[account[0]]
        for account, count in exact_counts.items()
    }
    heavy_hitters = {
        (activity_type, id_): metrics
        for activity_type, id_, *metrics in collect_sorted(result)
    }
    assert heavy_hitters.keys() >= {
        account for account, share in shares.items() if share > 0.02
    }
    for account, (type_total, estimate) in heavy_hitters.items():
        assert shares[account] >= 0.01
        assert type_total == totals_by_type[account[0]]
        assert abs(estimate - exact_counts[account]) <= 0.01 * type_total


def test_approx_heavy_accounts(spark, any_folder):
    activities = select(any_folder, "SELECT activity_type, employee_id FROM activities")
    exact_counts = Counter(row for row in activities if None not in row)
    assert_heavy_accounts(
        queries.approx_heavy_accounts(spark, any_folder), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    hot_key = (
        F.when(row_id < 4_100, -1)
        .when(row_id % 45 == 0, -2)
        .when(row_id % 102 == 1, -3)
    )
    activities = spark.range(200_000, numPartitions=8).select(
        F.lit("Yoga").alias("activity_type"),
        hot_key.otherwise(row_id).alias("employee_id"),
    )
    assert_heavy_accounts(
        estimates.find_heavy_hitters(activities),
        Counter(to_tuples(activities.toArrow())),
    )
