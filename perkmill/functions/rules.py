"""Benefit rules based on the HR columns `commute_mode`, `commute_km` and `gross_salary`.

The bonus has two rule sets, which can give different results. Payroll matches keywords in the mode
and applies a distance cap. The cost models match the mode against exact labels and ignore distance.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkmill.functions.flags import all_of
from perkmill.functions.money import amount_if, rate_literal, round_cents
from perkmill.functions.text import contains_any
from perkmill.policy import CommuteCap, Policy

# The two values of `commute_status` in the cost models.
VALID = "Valide"
NOT_VALID = "Non-Valide"


def cap_km(caps: Sequence[CommuteCap], mode: Column | str = "commute_mode") -> Column:
    """Return an active mode's distance cap, else null. Matching ignores case but not accents."""
    return _first_match(caps, mode, lambda cap: cap.km)


def mode_group(
    caps: Sequence[CommuteCap], mode: Column | str = "commute_mode"
) -> Column:
    """Return the group name of the first cap matching the mode; null if none matches."""
    return _first_match(caps, mode, lambda cap: cap.group)


def within_cap(cap: Column) -> Column:
    """Check that the declared distance is at most the cap. Null and NaN fail; negatives pass."""
    return all_of(F.col("commute_km") <= cap)


def is_bonus_eligible(policy: Policy) -> Column:
    """Check bonus eligibility for payroll: an active commute mode within its distance cap."""
    return within_cap(cap_km(policy.caps))


def has_valid_label(policy: Policy) -> Column:
    """Check whether the cost models accept the mode as an active commute."""
    return all_of(F.col("commute_mode").isin(*policy.valid_labels))


def has_bonus_label(policy: Policy) -> Column:
    """Check bonus eligibility for the cost models: the mode exactly matches a bonus label."""
    return all_of(F.col("commute_mode").isin(*policy.bonus_labels))


def commute_status(is_valid: Column) -> Column:
    """Map a commute's validity flag to the status label used by the cost models."""
    return F.when(is_valid, VALID).otherwise(NOT_VALID)


def is_wellness_eligible(count: Column | str, policy: Policy) -> Column:
    """Check whether an activity count meets the threshold for wellness days."""
    return (F.col(count) if isinstance(count, str) else count) >= policy.min_activities


def unrounded_bonus(policy: Policy) -> Column:
    """Compute the unrounded bonus from gross salary, regardless of eligibility."""
    return F.col("gross_salary") * rate_literal(policy.bonus_rate)


def paid_bonus(policy: Policy) -> Column:
    """Compute the bonus paid by payroll, rounded to cents."""
    return bonus_columns(policy)["bonus_amount"]


def bonus_columns(policy: Policy) -> dict[str, Column]:
    """Build the eligibility, bonus and new salary columns. The salary uses the unrounded bonus."""
    is_eligible = is_bonus_eligible(policy)
    bonus = amount_if(is_eligible, unrounded_bonus(policy))
    return {
        "bonus_eligible": is_eligible,
        "bonus_amount": round_cents(bonus),
        "new_salary": round_cents(F.col("gross_salary") + bonus),
    }


def _first_match(
    caps: Sequence[CommuteCap],
    mode: Column | str,
    get_value: Callable[[CommuteCap], object],
) -> Column:
    mode_lower = F.lower(mode)
    matches = (
        F.when(contains_any(mode_lower, cap.keywords), get_value(cap)) for cap in caps
    )
    return F.coalesce(*matches, F.lit(None))
