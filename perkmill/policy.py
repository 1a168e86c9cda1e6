"""Policy configuration for the commute bonus and wellness days."""

import tomllib
from dataclasses import dataclass, field, fields
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Self

from perkmill.periods import add_months, get_runs_between, today


@dataclass(frozen=True)
class CommuteCap:
    """Maximum bonus-eligible distance for commute modes containing one of the keywords."""

    group: str
    keywords: tuple[str, ...]
    km: int


# Active commute keywords and distance caps used by payroll; the first matching cap applies.
PAYROLL_CAPS = (
    CommuteCap("foot", ("marche/running",), 15),
    CommuteCap("wheels", ("velo", "trottinette", "autres"), 25),
)
# The same caps with the written policy's keywords, intended for accent-insensitive matching.
STATED_CAPS = (
    CommuteCap("foot", ("marche", "running"), 15),
    CommuteCap("wheels", ("velo", "trottinette", "autres"), 25),
)
# Exact HR labels that the cost models accept as valid, and the bonus-eligible subset.
VALID_LABELS = ("Marche/running", "Marche", "Vélo/Trottinette/Autres", "Vélo")
BONUS_LABELS = ("Marche/running", "Vélo/Trottinette/Autres")
# Activity types for walking, running and cycling.
COMMUTE_SPORTS = ("Marche", "Course à pied", "Vélo")

_DECIMAL_PLACES = {"bonus_rate": 6, "daily_cost": 2, "budget": 2}


@dataclass(frozen=True)
class Policy:
    """Eligibility rules and cost parameters for both benefits.

    Attributes:
        bonus_rate: Fraction of gross salary paid as the commute bonus.
        min_activities: Minimum activity count required to earn wellness days.
        wellness_days: Number of days granted to each eligible employee.
        daily_cost: Cost of one wellness day.
        budget: Maximum company-wide cost of both benefits combined.
        as_of: Reporting date; defaults to today.
        window_months: Cost models' activity lookback window, in calendar months before `as_of`.
        default_commute_km: Distance used only when the source has no distance column.
        caps: Commute keywords and distance caps used by payroll.
        valid_labels: Commute labels that the cost models accept as valid.
        bonus_labels: Commute labels that are bonus-eligible in the cost models.
    """

    bonus_rate: Decimal = Decimal("0.05")
    min_activities: int = 15
    wellness_days: int = 5
    daily_cost: Decimal = Decimal(250)
    budget: Decimal = Decimal(1_500_000)
    as_of: date = field(default_factory=today)
    window_months: int = 12
    default_commute_km: float = 5.0
    caps: tuple[CommuteCap, ...] = PAYROLL_CAPS
    valid_labels: tuple[str, ...] = VALID_LABELS
    bonus_labels: tuple[str, ...] = BONUS_LABELS

    def __post_init__(self) -> None:
        for name, scale in _DECIMAL_PLACES.items():
            value = Decimal(str(getattr(self, name)))
            if value != round(value, scale):
                raise ValueError(f"{name} has more than {scale} decimals: {value}")
            object.__setattr__(self, name, value)
        for name in ("bonus_rate", "min_activities", "wellness_days", "window_months"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def window_start(self) -> date:
        """The first day of the cost models' activity lookback window."""
        return add_months(self.as_of, -self.window_months)

    @property
    def year_start(self) -> date:
        """The first day of the reporting year ending on `as_of`."""
        return add_months(self.as_of + timedelta(days=1), -12)

    @property
    def year_runs(self) -> list[datetime]:
        """The timestamps of the twelve payroll runs in the reporting year."""
        return get_runs_between(self.year_start, self.as_of)

    @property
    def last_full_year(self) -> int:
        """The latest calendar year ending on or before the reporting date."""
        return self.year_start.year

    @property
    def days_cost(self) -> Decimal:
        """The total cost of one employee's wellness days."""
        return self.wellness_days * self.daily_cost

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a policy from a TOML file keyed by attribute name; missing keys use the defaults."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := sorted(
            set(config) - {policy_field.name for policy_field in fields(cls)}
        ):
            raise ValueError(f"{path} has unknown keys: {unknown_keys}")
        if "caps" in config:
            config["caps"] = [
                CommuteCap(cap["group"], tuple(cap["keywords"]), cap["km"])
                for cap in config["caps"]
            ]
        return cls(
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in config.items()
            }
        )


# Default policy for the named queries, which report on the year ending on this date.
YEAR_END_POLICY = Policy(as_of=date(2025, 1, 31))
SCHEME_START = date(2023, 1, 1)
