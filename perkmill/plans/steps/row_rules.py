"""Row-level transformation steps, each returned alongside its input columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions import rules
from perkmill.functions.dates import format_iso_date
from perkmill.functions.flags import all_of, all_not_null
from perkmill.functions.ids import stable_uuid
from perkmill.functions.money import (
    COST_TYPE,
    amount_if,
    format_euros,
    round_cents,
    to_money,
)
from perkmill.functions.text import normalize_key, normalize_text
from perkmill.plans.common import filter_to_window
from perkmill.plans.steps import storage
from perkmill.plans.wellness.entitlement import CREDIT_VALIDITY_DAYS
from perkmill.policy import YEAR_END_POLICY, Policy
from perkmill.sources.dataset import read_table


def staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the HR staging columns used by the cost models."""
    salary = F.col("gross_salary")
    return _derive_staff_columns(
        spark, data_dir, "home_address", "commute_mode", gross_salary_raw=salary
    )


def join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw employee ID into the payroll join key."""
    join_key = normalize_key(F.col("employee_id")).alias("join_key")
    return storage.hr_file_fields(spark, data_dir).select("employee_id", join_key)


def normalized_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase each commute mode."""
    return _derive_staff_columns(
        spark,
        data_dir,
        "commute_mode",
        normalized=normalize_text(F.col("commute_mode")),
    )


def active_modes(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Flag commute modes that contain one of payroll's active commute keywords."""
    return _derive_staff_columns(
        spark, data_dir, "commute_mode", is_active=rules.cap_km(policy.caps).isNotNull()
    )


def distances_within_cap(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return each commute's distance cap and whether the declared distance is within it."""
    cap = rules.cap_km(policy.caps)
    return _derive_staff_columns(
        spark, data_dir, "commute_km", cap_km=cap, within_cap=rules.within_cap(cap)
    )


def bonus_decisions(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return payroll bonus eligibility with the commute mode and distance that determine it."""
    is_eligible = rules.is_bonus_eligible(policy)
    return _derive_staff_columns(
        spark, data_dir, "commute_mode", "commute_km", bonus_eligible=is_eligible
    )


def commute_statuses(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Derive the cost models' commute status from each row's own commute label."""
    status = rules.commute_status(rules.has_valid_label(policy))
    return _derive_staff_columns(spark, data_dir, "commute_mode", commute_status=status)


def label_decisions(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Flag rows with a non-null ID and a commute label that is both valid and bonus-eligible."""
    conditions = (
        all_not_null("employee_id"),
        rules.has_valid_label(policy),
        rules.has_bonus_label(policy),
    )
    return _derive_staff_columns(
        spark, data_dir, "commute_mode", bonus_eligible=all_of(*conditions)
    )


def exact_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw salary string as a decimal amount."""
    salary = to_money(F.col("gross_salary")).alias("gross_salary")
    return storage.hr_file_fields(spark, data_dir).select("employee_id", salary)


def salary_shares(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Compute the unrounded bonus and resulting salary, regardless of eligibility."""
    bonus = rules.unrounded_bonus(policy)
    return _derive_staff_columns(
        spark,
        data_dir,
        share=bonus,
        raised=(F.col("gross_salary") + bonus).cast(COST_TYPE),
    )


def granted_shares(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return the unrounded bonus for eligible employees and zero otherwise."""
    bonus = amount_if(rules.is_bonus_eligible(policy), rules.unrounded_bonus(policy))
    return _derive_staff_columns(spark, data_dir, bonus=bonus)


def rounded_shares(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return the bonus for each salary before and after rounding to cents."""
    bonus = rules.unrounded_bonus(policy)
    return _derive_staff_columns(
        spark, data_dir, share=bonus, rounded=round_cents(bonus)
    )


def salary_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each salary using the payroll notice's currency format."""
    return _derive_staff_columns(
        spark, data_dir, salary_text=format_euros(F.col("gross_salary"))
    )


def window_starts(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Compute the start of the lookback window as of each activity date."""
    window_start = F.add_months("activity_date", -policy.window_months)
    return _derive_activity_columns(spark, data_dir, window_start=window_start)


def credit_expiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when wellness day credits earned on each activity date would expire."""
    return _derive_activity_columns(
        spark, data_dir, expires_on=F.date_add("activity_date", CREDIT_VALIDITY_DAYS)
    )


def date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each activity date as an ISO 8601 string."""
    return _derive_activity_columns(
        spark, data_dir, date_text=format_iso_date("activity_date")
    )


def upload_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic UUID to each distinct activity upload."""
    uploads = read_table(spark, data_dir, "activities").select(
        "activity_id", "uploaded_at"
    )
    upload_id = stable_uuid(
        "upload", F.col("activity_id"), F.unix_micros("uploaded_at")
    )
    return uploads.distinct().withColumn("upload_id", upload_id)


def activities_in_window(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return the activities in the cost report's lookback window."""
    recent_activities = filter_to_window(
        read_table(spark, data_dir, "activities"), policy
    )
    return recent_activities.select("activity_id", "employee_id", "activity_date")


def answered_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questionnaire rows with a non-null declared sport."""
    return read_table(spark, data_dir, "declared_sports").filter(
        all_not_null("declared_sport")
    )


def _derive_staff_columns(
    spark: SparkSession, data_dir: str, *source_cols: str, **derived_cols: Column
) -> DataFrame:
    employees = read_table(spark, data_dir, "employees")
    return employees.withColumns(derived_cols).select(
        "employee_id", *source_cols, *derived_cols
    )


def _derive_activity_columns(
    spark: SparkSession, data_dir: str, **derived_cols: Column
) -> DataFrame:
    activities = read_table(spark, data_dir, "activities")
    return activities.select("activity_id", "activity_date").withColumns(derived_cols)
