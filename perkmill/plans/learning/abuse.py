"""Rank employees by abuse risk to prioritize claims for review before payment.

The data has no fraud labels, so the score is a weighted sum of named signals that a reviewer can
verify. It is neither a probability nor proof of abuse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions import rules
from perkmill.functions.dates import upload_lag_days, utc_day
from perkmill.functions.flags import matching_labels, all_not_null
from perkmill.functions.money import MONEY_TOTAL_TYPE, amount_if, money_literal, total
from perkmill.functions.text import has_text
from perkmill.operators.joins import counts_per_key, join_lookup
from perkmill.periods import count_days_inclusive
from perkmill.plans.changes.history import is_delete, get_latest_hr_changes
from perkmill.plans.common import BACKDATED_DAYS, MINUTES_PER_DAY, filter_to_window
from perkmill.policy import COMMUTE_SPORTS, Policy
from perkmill.sources.scratch import materialize

# Maximum points contributed by each signal. The weights sum to 100.
SIGNAL_WEIGHTS = {
    "qualifies_by_repeats": 20,
    "more_than_one_person": 15,
    "bulk_upload": 10,
    "backdated": 10,
    "impossible_activities": 10,
    "no_sport_declared": 5,
    "distance_lowered": 15,
    "conflicting_claims": 10,
    "commute_never_logged": 5,
}
MAX_KM_PER_MINUTE = 1.2
# A higher daily average over a full year indicates a shared or automated account.
MAX_ACTIVITIES_PER_DAY = 2


def compute_abuse_scores(
    employees: DataFrame,
    activities: DataFrame,
    hr_changes: DataFrame,
    declared_sports: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Compute each employee's `score` (0 to 100), `rank` and contributing signals (`signs`).

    Covers the employees who will be paid: the HR extract with pending changes applied, including
    hires and excluding leavers. Signals apply only to benefits the employee claims after those
    changes, and `at_stake` is the cost of those claims. Tied scores share a rank.
    """
    features = _build_features(
        employees, activities, hr_changes, declared_sports, policy
    )
    signals = {
        name: F.coalesce(signal.cast("double"), F.lit(0.0))
        for name, signal in _build_signals(policy).items()
    }
    score = F.round(
        sum(SIGNAL_WEIGHTS[name] * strength for name, strength in signals.items())
    )
    triggered = matching_labels(
        {name: strength >= 0.5 for name, strength in signals.items()}
    )
    claims_days = rules.is_wellness_eligible("rows", policy)
    claim_cost = F.col("bonus") + amount_if(
        claims_days, money_literal(policy.days_cost)
    )
    scored = materialize(
        features.select(
            "employee_id",
            "claims_bonus",
            claims_days.alias("claims_days"),
            claim_cost.cast(MONEY_TOTAL_TYPE).alias("at_stake"),
            F.array_join(triggered, ",").alias("signs"),
            score.cast("int").alias("score"),
        )
    )
    return join_lookup(scored, materialize(_ranks(scored)), "score")


def _ranks(scored: DataFrame) -> DataFrame:
    """Build a score-to-rank lookup. With at most 101 distinct scores, no global sort is needed."""
    higher_score_count = total(F.when(F.col("level") > F.col("score"), F.col("count")))
    return (
        scored.groupBy(F.col("score").alias("level"))
        .count()
        .withColumn("score", F.explode(F.sequence(F.lit(0), "level")))
        .groupBy("score")
        .agg((higher_score_count + 1).alias("rank"))
    )


def _build_signals(policy: Policy) -> dict[str, Column]:
    """Return an expression for each signal's strength, as a boolean or a value from 0 to 1."""
    claims_days = rules.is_wellness_eligible("rows", policy)
    claims_bonus = F.col("claims_bonus")
    window_days = count_days_inclusive(policy.window_start, policy.as_of)

    def ratio_signal(count_col: str) -> Column:
        """Scale a count linearly, capping at 1 when it reaches half of the employee's rows."""
        scaled_ratio = 2 * F.col(count_col) / F.greatest("rows", F.lit(1))
        return F.when(claims_days, F.least(scaled_ratio, F.lit(1.0)))

    return {
        "qualifies_by_repeats": claims_days
        & ~rules.is_wellness_eligible("activities", policy),
        "more_than_one_person": F.col("activities")
        > MAX_ACTIVITIES_PER_DAY * window_days,
        "bulk_upload": ratio_signal("busiest_day"),
        "backdated": ratio_signal("backdated"),
        "impossible_activities": ratio_signal("impossible"),
        "no_sport_declared": claims_days & (F.col("sports_declared") == 0),
        "distance_lowered": claims_bonus & (F.col("lowered_at_addresses") > 0),
        "conflicting_claims": F.col("rows_conflict"),
        "commute_never_logged": claims_bonus & (F.col("commute_sports") == 0),
    }


def _build_features(
    employees: DataFrame,
    activities: DataFrame,
    hr_changes: DataFrame,
    declared_sports: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Build one row of features per employee. Each source is aggregated before it is joined."""
    join_key = "employee_id"
    recent_activities = filter_to_window(activities, policy)
    minutes = F.col("duration_min")
    is_impossible = (
        (upload_lag_days() < 0)
        | ~minutes.between(1, MINUTES_PER_DAY)
        | (F.col("distance_km") > minutes * MAX_KM_PER_MINUTE)
    )
    features = counts_per_key(
        _get_bonus_claims(employees, hr_changes, policy),
        recent_activities,
        join_key,
        rows=F.count("*"),
        activities=F.count_distinct("activity_id"),
        backdated=F.count_if(upload_lag_days() > BACKDATED_DAYS),
        impossible=F.count_if(is_impossible),
        commute_sports=F.count_if(F.col("activity_type").isin(*COMMUTE_SPORTS)),
    )
    daily_uploads = recent_activities.groupBy(join_key, utc_day("uploaded_at")).count()
    features = counts_per_key(
        features, daily_uploads, join_key, busiest_day=F.max("count")
    )
    declared_count = F.count_if(has_text(F.col("declared_sport")))
    features = counts_per_key(
        features, declared_sports, join_key, sports_declared=declared_count
    )
    lowered_distances = _find_lowered_distances(employees, hr_changes, policy)
    return counts_per_key(
        features, lowered_distances, join_key, lowered_at_addresses=F.count("*")
    )


def _get_bonus_claims(
    employees: DataFrame, hr_changes: DataFrame, policy: Policy
) -> DataFrame:
    """Return each employee's bonus claim status and amount after applying the HR changes."""
    is_eligible = rules.is_bonus_eligible(policy)
    latest_changes = get_latest_hr_changes(hr_changes)
    unchanged = join_lookup(
        employees, latest_changes.select("employee_id"), "employee_id", "anti"
    )
    return (
        unchanged.filter(all_not_null("employee_id"))
        .unionByName(latest_changes.filter(~is_delete()), allowMissingColumns=True)
        .groupBy("employee_id")
        .agg(
            F.max(is_eligible).alias("claims_bonus"),
            (F.max(is_eligible) != F.min(is_eligible)).alias("rows_conflict"),
            total(rules.paid_bonus(policy), MONEY_TOTAL_TYPE).alias("bonus"),
        )
    )


def _find_lowered_distances(
    employees: DataFrame, hr_changes: DataFrame, policy: Policy
) -> DataFrame:
    """Find employee-address pairs whose commute exceeded its cap and later fell within it."""
    records = employees.unionByName(
        hr_changes.filter(~is_delete()), allowMissingColumns=True
    )
    order = F.coalesce(F.col("change_id").cast("double"), F.lit(float("-inf")))
    over_cap = F.col("commute_km") > rules.cap_km(policy.caps)
    is_lowered = F.min(F.when(over_cap, order)) < F.max(
        F.when(rules.is_bonus_eligible(policy), order)
    )
    return (
        records.filter(all_not_null("home_address"))
        .groupBy("employee_id", "home_address")
        .agg(is_lowered.alias("lowered"))
        .filter("lowered")
    )
