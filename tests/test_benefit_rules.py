"""Boundary tests for the payroll and cost model rules, with hand-computed expected results."""

import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from perkmill.operators.columns import MissingColumnsError
from perkmill.plans.costs import scenarios
from perkmill.plans.costs.build import COST_MODEL, QUALIFIED_MODEL, check_models
from perkmill.plans.costs.models import cost_report, qualify_employees
from perkmill.plans.ingest.feeds import ACTIVITY_HEADERS
from perkmill.plans.payroll.benefits import payroll
from perkmill.plans.payroll.notice import summarize_payroll
from perkmill.policy import YEAR_END_POLICY as POLICY
from perkmill.policy import CommuteCap
from perkmill.sources.dataset import read_tables
from tests.support import make_df, collect_sorted, table

JUNE = date(2024, 6, 1)
# Employee ID, salary, commute mode, commute km, activity count, activity date, activity type.
PEOPLE = [
    (1, "30000", "Marche/running", 15.0, 15, JUNE, "Marche"),
    (2, "30000", "Marche/running", 15.01, 14, JUNE, "Marche"),
    (3, "40000", "Vélo/Trottinette/Autres", 25.0, 15, date(2024, 1, 31), "Marche"),
    (4, "40000", "Vélo/Trottinette/Autres", 25.01, 15, date(2024, 1, 30), "Marche"),
    (5, "50000", "Vélo", 5.0, 15, date(2025, 2, 1), "Marche"),
    (6, "50000", "velo", 5.0, 15, JUNE, None),
    (7, "20000", "Marche", 5.0, 0, None, None),
    (8, "20000", " MARCHE/RUNNING ", 5.0, 0, None, None),
    (9, "20000", None, 5.0, 0, None, None),
    (10, "20000", "Marche/running", None, 0, None, None),
    (11, None, "Marche/running", 5.0, 0, None, None),
    (12, "0", "Marche/running", 5.0, 0, None, None),
    (13, "20000", "marche/running ou velo", 20.0, 0, None, None),
    (14, "30002.50", "Autres", 5.0, 0, None, None),
]


def staff(spark, records):
    columns = ("employee_id", "gross_salary", "commute_mode", "commute_km")
    rows = [
        (id_, salary and Decimal(salary), mode, km)
        for id_, salary, mode, km, *_ in records
    ]
    return table(
        spark, "employees", [dict(zip(columns, row, strict=True)) for row in rows]
    )


@pytest.fixture
def employees(spark):
    return staff(spark, PEOPLE)


@pytest.fixture
def activities(spark):
    orphan_activities = [(99, 20, JUNE, "Marche"), (None, 20, JUNE, "Marche")]
    rows = [
        {
            "employee_id": id_,
            "activity_date": activity_date,
            "activity_type": activity_type,
        }
        for id_, *_, count, activity_date, activity_type in PEOPLE + orphan_activities
        for _ in range(count)
    ]
    return table(spark, "activities", rows)


def get_bonus_eligible_ids(df):
    return {
        int(id_)
        for (id_,) in collect_sorted(df.filter("bonus_eligible"), "employee_id")
    }


def test_payroll(employees, activities):
    result = payroll(employees, activities, POLICY).drop("gross_salary")
    assert {int(id_): rest for id_, *rest in collect_sorted(result)} == {
        1: [15, True, True, 1500, 31500],
        2: [14, False, False, 0, 30000],
        3: [15, True, True, 2000, 42000],
        4: [15, True, False, 0, 40000],
        5: [15, True, False, 0, 50000],
        6: [0, False, True, 2500, 52500],
        7: [0, False, False, 0, 20000],
        8: [0, False, True, 1000, 21000],
        9: [0, False, False, 0, 20000],
        10: [0, False, False, 0, 20000],
        11: [0, False, True, None, None],
        12: [0, False, True, 0, 0],
        13: [0, False, False, 0, 20000],
        14: [0, False, True, Decimal("1500.12"), Decimal("31502.62")],
    }


def test_summary_counts_paid_bonuses_not_eligible_employees(employees, activities):
    summary = summarize_payroll(payroll(employees, activities, POLICY)).first()
    assert summary[:4] == (14, 5, Decimal("8500.12"), "8,500.12 €")
    assert all(part in summary.message for part in ("14", "5", "8,500.12 €"))


def test_cost_models(employees, activities):
    qualified = qualify_employees(employees, POLICY)
    valid = qualified.filter("commute_status = 'Valide'")
    assert {id_ for (id_,) in collect_sorted(valid, "employee_id")} == {
        1,
        2,
        3,
        4,
        5,
        7,
        10,
        11,
        12,
    }
    costs = cost_report(qualified, activities, POLICY)
    assert collect_sorted(
        costs, "employee_id", "bonus_eligible", "activity_count_12m", "total_cost"
    ) == [
        (1, True, 15, 2750),
        (2, True, 14, 1500),
        (3, True, 15, 3250),
        (4, True, 0, 2000),
        (5, False, 15, 1250),
        (6, False, 15, 1250),
        (7, False, 0, 0),
        (8, False, 0, 0),
        (9, False, 0, 0),
        (10, True, 0, 1000),
        (11, True, 0, None),
        (12, True, 0, 0),
        (13, False, 0, 0),
        (14, False, 0, 0),
    ]


@pytest.mark.parametrize(("budget", "failures"), [("13000", 0), ("12999.99", 1)])
def test_model_checks(employees, activities, budget, failures):
    qualified = qualify_employees(employees, POLICY)
    models = {
        QUALIFIED_MODEL: qualified,
        COST_MODEL: cost_report(qualified, activities, POLICY),
    }
    assert collect_sorted(check_models(models, replace(POLICY, budget=budget))) == [
        ("id_not_null", 0, True, None),
        ("id_unique", 0, True, None),
        ("max_budget", failures, not failures, 13000),
        ("salary_not_null", 1, False, None),
        ("salary_positive", 1, False, None),
    ]


def test_duplicate_id_is_kept_in_payroll_and_fans_out_in_cost_models(spark, activities):
    employees = staff(
        spark, [(1, "100", "Marche/running", 1.0), (1, "200", "Voiture", 1.0)]
    )
    assert collect_sorted(payroll(employees, activities, POLICY), "bonus_amount") == [
        (0,),
        (5,),
    ]
    qualified = qualify_employees(employees, POLICY)
    assert collect_sorted(
        qualified, "gross_salary", "commute_status", "bonus_eligible"
    ) == [
        (100, "Non-Valide", False),
        (100, "Valide", True),
        (200, "Non-Valide", False),
        (200, "Valide", False),
    ]


def test_heavily_duplicated_id_fans_out_fully(spark):
    duplicates = [(1, "1", "Marche/running", 1.0)] * 200 + [(1, "1", "Bus", 1.0)] * 100
    qualified = qualify_employees(
        staff(spark, [*duplicates, (2, "1", "Bus", 1.0)]), POLICY
    )
    assert collect_sorted(
        qualified.groupBy("employee_id", "bonus_eligible").count()
    ) == [
        (1, False, 300 * 300 - 200 * 200),
        (1, True, 200 * 200),
        (2, False, 1),
    ]


def test_null_id_matches_no_activities_and_has_null_status(spark, activities):
    employees = staff(spark, [(None, "100", "Marche/running", 1.0)] * 2)
    result = payroll(employees, activities, POLICY)
    assert collect_sorted(result) == [(None, 100, 0, False, True, 5, 105)] * 2
    qualified = qualify_employees(employees, POLICY)
    assert (
        collect_sorted(qualified, "commute_status", "bonus_eligible")
        == [(None, False)] * 2
    )


def test_missing_distance_column_uses_default(employees, activities, caplog):
    with caplog.at_level(logging.WARNING):
        defaulted = payroll(employees.drop("commute_km"), activities, POLICY)
    newly_eligible = get_bonus_eligible_ids(defaulted) - get_bonus_eligible_ids(
        payroll(employees, activities, POLICY)
    )
    assert newly_eligible == {2, 4, 10, 13}
    assert "commute_km" in caplog.text


def test_missing_column_error_lists_available_columns(employees, activities):
    with pytest.raises(
        MissingColumnsError, match=r"gross_salary.*columns found.*home_address"
    ):
        payroll(employees.drop("gross_salary"), activities, POLICY)
    with pytest.raises(
        MissingColumnsError, match=r"activity_type.*columns found.*activity_date"
    ):
        payroll(employees, activities.drop("activity_type"), POLICY)


def test_non_numeric_salary_raises(employees):
    with pytest.raises(SparkRuntimeException, match="12,5"):
        qualify_employees(
            employees.withColumn("gross_salary", F.lit("12,5")), POLICY
        ).collect()


def test_accepts_raw_tables_with_french_headers(employees, activities):
    raw_hr = employees.withColumnsRenamed(
        {
            "employee_id": " ID SALARIÉ",
            "gross_salary": "Salaire.brut",
            "home_address": "Adresse du domicile",
            "commute_mode": "Moyen de déplacement",
            "commute_km": "distance_domicile_travail_km",
        }
    )
    raw_activities = activities.withColumnsRenamed(ACTIVITY_HEADERS)
    assert get_bonus_eligible_ids(payroll(raw_hr, raw_activities, POLICY)) == {
        1,
        3,
        6,
        8,
        11,
        12,
        14,
    }
    costs = cost_report(qualify_employees(raw_hr, POLICY), raw_activities, POLICY)
    assert collect_sorted(costs.agg(F.sum("total_cost"))) == [(13000,)]
    with pytest.raises(ValueError, match="same thing"):
        qualify_employees(raw_hr.withColumn("Salaire brut", F.lit(1)), POLICY)


def test_string_ids_match_case_insensitively_but_not_when_padded(spark):
    schema = "employee_id string, gross_salary int, commute_mode string"
    employees = make_df(spark, schema, [("EXT1", 1, None), ("7", 1, None)])
    activity_rows = [(id_, "Vélo") for id_ in ("ext1", "Ext1", " ext1", "007")]
    activities = make_df(
        spark, "employee_id string, activity_type string", activity_rows
    )
    counts = collect_sorted(
        payroll(employees, activities, POLICY), "employee_id", "activity_count"
    )
    assert counts == [("7", 0), ("ext1", 2)]


def test_policy_can_override_eligible_commute_modes(employees, activities):
    policy = replace(POLICY, caps=(CommuteCap("wheels", ("vélo", "velo"), 10),))
    assert get_bonus_eligible_ids(payroll(employees, activities, policy)) == {5, 6}


def test_policy_batch_size_does_not_change_results(spark, odd_folder):
    table_names = ("employees", "activities", "benefit_policies")
    *sources, policies = read_tables(spark, odd_folder, *table_names)
    run = partial(
        scenarios.under_each_policy,
        partial(scenarios.budget_totals, *sources),
        policies,
    )
    assert collect_sorted(run(POLICY, per_pass=2)) == collect_sorted(run(POLICY))
