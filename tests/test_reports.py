"""Report tests on a small synthetic company, with all expected values calculated by hand.

Ada (1) walks and has a duplicate record. Bo (2) cycles exactly 25 km. Cy (3) cycles farther than
the distance cap and previously had employee ID 30. Di (4) drives. Ed (5) is hired on 1 August 2024.
One employee who walks has a null ID.
"""

from dataclasses import replace
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from perkmill.catalog import run_query
from perkmill.plans.costs.build import check_models, build_weighted_models
from perkmill.plans.payroll import controls
from perkmill.policy import YEAR_END_POLICY
from tests.odd_tables import write_tables
from tests.support import make_df, collect_sorted, table, utc

POLICY = replace(YEAR_END_POLICY, min_activities=2)
WALK = "Marche/running"
RIDE = "Vélo/Trottinette/Autres"
LEAP_DAY = date(2024, 2, 29)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)
DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)


def upload(activity_id, employee_id, activity_date, sport, minutes, uploaded_at):
    return (
        activity_id,
        employee_id,
        activity_date,
        sport,
        minutes,
        None,
        None,
        None,
        uploaded_at,
    )


TABLES = {
    "employees": [
        *[(1, D(20_000), None, WALK, 3.0, 7, "A", None, None)] * 2,
        (2, D("30000.10"), None, RIDE, 25.0, 7, "A", None, None),
        (3, D("10000.30"), None, "velo", 25.5, 7, "B", None, 30),
        (4, None, None, " ", None, None, None, None, None),
        (None, D(1_000), None, WALK, -1.0, 7, "B", None, None),
    ],
    "activities": [
        upload("a", 1, LEAP_DAY, "Vélo", 30, utc(2024, 3, 15, 9)),
        upload("b", 1, date(2024, 3, 4), " VÉLO", 1_441, utc(2024, 3, 3)),
        *[upload("c", 2, LEAP_DAY, "Yoga", 30, utc(2024, 3, 15, 9, 0, 1))] * 2,
        upload("d", 3, date(2024, 2, 1), "Yoga", 20, utc(2024, 2, 1)),
        upload("e", 30, None, "Yoga", None, utc(2024, 1, 1)),
        upload("f", 5, date(2024, 12, 29), None, 10, utc(2024, 12, 29)),
        upload("g", 5, date(2025, 1, 20), "", 10, utc(2025, 1, 20)),
    ],
    "hr_changes": [
        *[(10, 1, "u", utc(2024, 3, 1), D(40_000), None, "velo", 3.0)] * 2,
        (9, 1, "u", utc(2024, 6, 1), D(1), None, "Bus", 3.0),
        (11, 2, "d", utc(2024, 2, 29, 23, 59), *[None] * 4),
        (12, 5, "c", utc(2024, 8, 1), D(36_600), None, WALK, 1.0),
    ],
    "declared_sports": [
        (1, "vélo"),
        (1, "Vélo "),
        (5, "Vélo"),
        (4, "Vélo"),
        (None, "Yoga"),
    ],
    "benefit_policies": [
        (1, "tight", date(2025, 2, 28), D("0.1"), 2, D(10), D("5000.01")),
        (2, "loose", date(2025, 3, 1), D("0.05"), 1, D(0), D("3500.00")),
    ],
}

# Maps each report name to (filter condition, expected rows).
EXPECTED = {
    "commute_label_audit": (
        "true",
        [
            (" ", 1, None, "Non-Valide", False, False),
            (WALK, 3, 15, "Valide", True, False),
            (RIDE, 1, 25, "Valide", True, False),
            ("velo", 1, 25, "Non-Valide", False, True),
        ],
    ),
    "bonus_decision_reasons": (
        "employee_id IS NULL OR employee_id > 1",
        [
            (None, WALK, 15, "eligible", 0),
            (2, RIDE, 25, "eligible", 0),
            (3, "velo", 25, "over_cap", D("500.02")),
            (4, " ", None, "no_mode", 0),
        ],
    ),
    "distance_cap_curve": (
        "cap_km IN (2, 26)",
        [
            ("foot", 2, 1, 50, -2_000),
            ("foot", 26, 3, 2_050, 0),
            ("wheels", 2, 0, 0, -1_500),
            ("wheels", 26, 2, D("2000.02"), D("500.02")),
        ],
    ),
    # Ada's two bonuses of 1,000 become one of 2,000.
    "commute_mode_shifts": (
        "from_mode != to_mode",
        [("foot", "wheels", 2, 0), ("wheels", "left", 1, -1_500)],
    ),
    "bonus_adjustments": (
        "true",
        [(2, 1_500, 0, -1_500, "left"), (5, 0, 1_830, 1_830, "joined")],
    ),
    # Ada: (29 days at 20,000 + 337 at 40,000) / 366 / 20. The late, stale change is ignored.
    "bonus_prorated": (
        "true",
        [(1, 366, D("1920.77")), (2, 28, D("114.75")), (5, 184, 920)],
    ),
    "cost_by_benefit_mix": (
        "business_unit IS NOT NULL",
        [("A", 3, 0, 0, 0, D("7250.005"), 1.0), ("B", 0, 0, 0, 1, 0, 0.0)],
    ),
    "policy_budget_totals": (
        "true",
        [
            (
                1,
                D("7000.01"),
                3,
                150,
                D("7150.01"),
                False,
                pytest.approx(4_850.01 / 70_000.1),
            ),
            (
                2,
                D("3500.005"),
                2,
                0,
                D("3500.005"),
                False,
                pytest.approx(3_500 / 70_000.1),
            ),
        ],
    ),
    "bonus_ceiling_for_budget": (
        "true",
        [(1, D("7000.01"), D("1666.67"), 3, D("5000.01")), (2, 3_500, None, 0, 3_500)],
    ),
    # The third wellness-day grant, in January, goes to Ed, whose only HR record is in hr_changes.
    "budget_burn_by_month": (
        "month IN ('2024-02-01', '2025-01-01')",
        [
            (FEBRUARY, D("193.99"), 1_250, pytest.approx(1_443.99 / 1.5e6), False),
            (JANUARY, D("2955.52"), 3_750, pytest.approx(6_705.52 / 1.5e6), False),
        ],
    ),
    "weekly_streaks": (
        "employee_id IN (1, 5, 30)",
        [(1, 2, 1, 2, date(2024, 2, 26), 0), (5, 2, 2, 1, date(2024, 12, 23), 3)],
    ),
    "participation_cohorts": (
        "months_since IN (1, 11, 12)",
        [(FEBRUARY, 1, 3, 1, 1 / 3), (FEBRUARY, 11, 3, 0, 0), (DECEMBER, 1, 1, 1, 1)],
    ),
    "declared_vs_practised": ("true", [("vélo", 3, 1, 1, 1)]),
    "monthly_activity_by_sport": (
        "true",
        [
            (FEBRUARY, "vélo", 1, 1, 30, 1),
            (FEBRUARY, "yoga", 2, 2, 50, 2),
            (MARCH, "vélo", 1, 1, 0, 0),
            (DECEMBER, None, 1, 1, 10, 1),
            (JANUARY, None, 1, 1, 10, 0),
        ],
    ),
    "site_leaderboard": (
        "true",
        [
            (7, FEBRUARY, 1, 30, 1, 1),
            (7, FEBRUARY, 2, 30, 1, 1),
            (7, FEBRUARY, 3, 20, 1, 3),
        ],
    ),
    "late_upload_report": (
        "activity_month < '2024-12-01'",
        [(FEBRUARY, 4, 0, 2, 15, 15, 15), (MARCH, 1, 1, 0, -1, -1, -1)],
    ),
    "source_column_profile": (
        "column_name IN ('commute_mode', 'activity_date')",
        [
            ("activities", "activity_date", 8, 1, 5, None, None),
            ("employees", "commute_mode", 6, 0, 4, 1, 23),
        ],
    ),
    "source_headcounts": (
        "true",
        [
            ("activities", 8, 5, 0, 2, 1),
            ("declared_sports", 5, 4, 1, 1, 2),
            ("employees", 6, 5, 1, 0, 0),
        ],
    ),
    "wellness_progress": (
        "true",
        [
            (1, 2, 0, date(2024, 3, 4), date(2025, 2, 28)),
            (2, 2, 0, LEAP_DAY, date(2025, 2, 28)),
            (3, 1, 1, None, None),
            (4, 0, 2, None, None),
        ],
    ),
    "wellness_status_changes": (
        "true",
        [(n, date(2024, 3, 15), "gained", 2) for n in (1, 2)],
    ),
    "wellness_threshold_curve": (
        "threshold < 4",
        [
            (0, 4, 1, 1, 5_000),
            (1, 3, 1, 0.75, 3_750),
            (2, 2, 2, 0.5, 2_500),
            (3, 0, 0, 0, 0),
        ],
    ),
    "wellness_inflated_by_repeats": ("true", [(2, 2, 1, 1)]),
    "rehire_wellness": ("true", [(3, 3, 2, 1, 2, True), (30, 3, 2, 1, 2, True)]),
    "activity_mart_build": (
        "activity_id < 'g'",
        [
            ("a", 1, LEAP_DAY, 30, "vélo", None, "employed", WALK),
            ("b", 1, date(2024, 3, 4), 1_441, "vélo", 10, "employed", "velo"),
            ("c", 2, LEAP_DAY, 30, "yoga", 11, "left", None),
            ("d", 3, FEBRUARY, 20, "yoga", None, "employed", "velo"),
            ("e", 30, None, None, "yoga", None, "unknown", None),
            ("f", 5, date(2024, 12, 29), 10, None, 12, "employed", WALK),
        ],
    ),
}


@pytest.fixture(scope="module")
def company(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("company"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, company, with_its_siblings, name):
    def check_report(name):
        condition, expected = EXPECTED[name]
        assert (
            collect_sorted(run_query(name, spark, company, POLICY).filter(condition))
            == expected
        )

    with_its_siblings(check_report)


def test_mode_shifts_reconcile_with_adjustments_excluding_new_hires(spark, any_folder):
    shifts, adjustments = (
        run_query(name, spark, any_folder, POLICY)
        for name in ("commute_mode_shifts", "bonus_adjustments")
    )
    adjustment_total = adjustments.filter("cause != 'joined'").agg(F.sum("adjustment"))
    assert collect_sorted(shifts.agg(F.sum("bonus_change"))) == collect_sorted(
        adjustment_total
    )


def test_controls_detect_duplicate_payments_id_mismatches_and_payroll_changes(spark):
    pay_schema = "gross_salary int, commute_mode string, commute_km int"
    hr_rows = [
        ("b", "7", 100, "velo", 1),
        ("a", "7", 300, "velo", 1),
        ("c", "7", 900, "Bus", 1),
    ]
    hr_rows += [*[("a", None, 100, "velo", 1)] * 2, ("a", "07", 0, "velo", 1)]
    hr = make_df(spark, f"file_name string, employee_id string, {pay_schema}", hr_rows)
    assert collect_sorted(controls.find_duplicate_payments(hr, POLICY)) == [
        ("7", 2, "a", "b", 20, 5)
    ]
    activity_rows = [("7", "Yoga"), (" 7", "Yoga"), ("007", None)]
    activities = make_df(
        spark, "employee_id string, activity_type string", activity_rows
    )
    mismatches = collect_sorted(
        controls.find_id_format_mismatches(hr, activities, POLICY)
    )
    assert mismatches == [("07", 0, 1, False), ("7", 1, 1, True)]
    schema = "employee_id string, wellness_eligible boolean, bonus_amount int"
    before = make_df(
        spark, schema, [*[("1", True, 5)] * 2, ("2", False, 5), (None, False, 1)]
    )
    after = make_df(spark, schema, [("1", False, 10), ("3", True, 0), (None, False, 1)])
    assert collect_sorted(controls.diff_payrolls(before, after)) == [
        ("1", "days_lost", 10, 10, 0),
        ("2", "left,bonus_down", 5, 0, -5),
        ("3", "joined,days_gained", 0, 0, 0),
    ]


def test_dry_run_checks_100000_rows_with_the_same_id(spark):
    employees = spark.range(100_000).selectExpr(
        "1 AS employee_id",
        "nullif(20, 20 * id) AS gross_salary",
        "'' AS home_address",
        f"if(id < 60000, '{WALK}', 'Bus') AS commute_mode",
    )
    models = build_weighted_models(employees, table(spark, "activities", []), POLICY)
    assert collect_sorted(check_models(models, POLICY, F.col("copies"))) == [
        ("id_not_null", 0, True, None),
        ("id_unique", 1, False, None),
        ("max_budget", 1, False, 59_999 * 60_000),
        ("salary_not_null", 100_000, False, None),
        ("salary_positive", 0, True, None),
    ]
