from datetime import date
from decimal import Decimal

import pytest

from perkmill import CommuteCap, Policy
from perkmill.periods import get_monthly_runs, today
from tests.support import utc


def test_as_of_date_defaults_to_today():
    assert abs((Policy().as_of - today()).days) <= 1


def test_leap_day_window_starts_on_february_28():
    assert Policy(as_of=date(2024, 2, 29)).window_start == date(2023, 2, 28)


@pytest.mark.parametrize(
    ("as_of", "year_start", "last_full_year"),
    [
        (date(2025, 1, 31), date(2024, 2, 1), 2024),
        (date(2024, 12, 31), date(2024, 1, 1), 2024),
        (date(2024, 12, 14), date(2023, 12, 15), 2023),
        (date(2025, 2, 28), date(2024, 3, 1), 2024),
    ],
)
def test_trailing_year_has_twelve_runs(as_of, year_start, last_full_year):
    policy = Policy(as_of=as_of)
    assert (policy.year_start, policy.last_full_year) == (year_start, last_full_year)
    assert len(policy.year_runs) == 12


def test_config_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "policy.toml"
    path.write_text(
        'bonus_rate = 0.07\nas_of = 2024-12-31\nbonus_labels = ["Marche"]\n'
        '[[caps]]\ngroup = "foot"\nkeywords = ["marche"]\nkm = 8\n'
    )
    assert Policy.from_file(path) == Policy(
        bonus_rate=Decimal("0.07"),
        as_of=date(2024, 12, 31),
        bonus_labels=("Marche",),
        caps=(CommuteCap("foot", ("marche",), 8),),
    )


def test_rejects_unknown_config_key(tmp_path):
    path = tmp_path / "policy.toml"
    path.write_text("bonus_rat = 0.07")
    with pytest.raises(ValueError, match="bonus_rat"):
        Policy.from_file(path)


@pytest.mark.parametrize(
    "values",
    [{"bonus_rate": "0.0000001"}, {"daily_cost": "1.005"}, {"min_activities": -1}],
)
def test_rejects_excess_decimal_places_and_negative_values(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Policy(**values)


def test_monthly_runs_fall_on_the_15th_across_year_boundary():
    runs = get_monthly_runs(date(2024, 12, 31), date(2025, 1, 1))
    assert runs == [utc(2024, 12, 15, 9), utc(2025, 1, 15, 9)]
    with pytest.raises(ValueError, match="before"):
        get_monthly_runs(date(2025, 1, 1), date(2024, 12, 1))
