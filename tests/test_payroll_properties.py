"""Property-based tests comparing payroll with a row-by-row reference implementation."""

from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from perkmill import Policy
from perkmill.plans.payroll.benefits import payroll
from tests.odd_tables import DISTANCES, MODES
from tests.support import make_df, collect_sorted

IDS = st.none() | st.integers(0, 6)
SALARIES = st.none() | st.decimals(-(10**9), 10**9, places=2)
STAFF = st.tuples(IDS, SALARIES, st.sampled_from(MODES), st.sampled_from(DISTANCES))
HR_COLUMNS = "employee_id int, gross_salary decimal(18,2), commute_mode string, commute_km double"


def round_to_cents(amount):
    return amount.quantize(Decimal("0.01"), ROUND_HALF_EVEN)


def expected_row(employee, activity_rows, policy):
    employee_id, salary, mode, km = employee
    count = sum(
        employee_id is not None and id_ == employee_id and type_ is not None
        for id_, type_ in activity_rows
    )
    caps = [
        cap.km
        for cap in policy.caps
        for keyword in cap.keywords
        if keyword in (mode or "").lower()
    ]
    eligible = bool(caps) and km is not None and km <= caps[0]
    rate = policy.bonus_rate if eligible else 0
    if salary is None:
        amounts = (None if eligible else 0, None)
    else:
        amounts = (
            round_to_cents(salary * rate),
            round_to_cents(salary + salary * rate),
        )
    id_str = None if employee_id is None else str(employee_id)
    return (id_str, salary, count, count >= policy.min_activities, eligible, *amounts)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    employee_rows=st.lists(STAFF, min_size=40),
    activity_rows=st.lists(
        st.tuples(IDS, st.sampled_from([None, "", "Yoga"])), min_size=20
    ),
    policy=st.builds(Policy, st.decimals(0, 1, places=6), st.integers(0, 4)),
    num_partitions=st.integers(1, 5),
)
def test_payroll_matches_reference_for_any_partitioning(
    spark, employee_rows, activity_rows, policy, num_partitions
):
    employees = make_df(spark, HR_COLUMNS, employee_rows).repartition(num_partitions)
    activities = make_df(
        spark, "employee_id int, activity_type string", activity_rows
    ).repartition(num_partitions)
    expected = Counter(
        expected_row(employee, activity_rows, policy) for employee in employee_rows
    )
    assert Counter(collect_sorted(payroll(employees, activities, policy))) == expected
