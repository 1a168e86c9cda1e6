"""Data-quality checks and audit sampling for the HR table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.flags import finite_or_null, matching_labels, all_not_null
from perkmill.functions.money import round_cents
from perkmill.functions.rules import paid_bonus
from perkmill.operators.checks import RowCheck
from perkmill.operators.histograms import build_histogram, percentile
from perkmill.operators.joins import join_lookup, with_membership_flag
from perkmill.operators.sampling import sample_keys
from perkmill.plans.costs.build import STAFF_CHECKS
from perkmill.policy import Policy
from perkmill.sources.quarantine import ValidationResult, write_valid_and_quarantined
from perkmill.sources.scratch import materialize

AUDIT_SIZE = 20
AUDIT_SEED = 42
# A salary above this multiple of its business unit's median is assumed to have an extra digit.
SALARY_OUTLIER_FACTOR = 5
# A commute of this many km or more is implausible, so the value is assumed to be in metres.
SUSPECTED_METRES_THRESHOLD = 500


def quarantine_staff(employees: DataFrame, folder: str) -> ValidationResult:
    """Write the valid HR rows and quarantine those that fail an id or salary check."""
    flagged_df, failure_conditions = employees, {}
    for check in STAFF_CHECKS:
        if isinstance(check, RowCheck):
            failure_conditions[check.name] = check.fails()
        else:
            violations = materialize(check.violations(employees))
            flagged_df = with_membership_flag(
                flagged_df, violations, check.column, check.name
            )
            failure_conditions[check.name] = F.col(check.name)
    reasons = matching_labels(failure_conditions).alias("reasons")
    return write_valid_and_quarantined(
        flagged_df.select(*employees.columns, reasons), folder
    )


def explode_check_failures(quarantined_df: DataFrame) -> DataFrame:
    """Explode each quarantined HR row into one row per failed check."""
    return quarantined_df.select(
        F.explode("reasons").alias("check_name"),
        "employee_id",
        "gross_salary",
        "commute_mode",
    )


def find_duplicate_ids(employees: DataFrame) -> DataFrame:
    """Return each duplicate employee id with conflict flags and its cost report row count."""

    def has_conflict(column: str) -> Column:
        has_nulls = F.count(column) < F.count("*")
        return (F.count(column) > 0) & (has_nulls | (F.min(column) != F.max(column)))

    hr_rows = F.sum("copies")
    return (
        employees.filter(all_not_null("employee_id"))
        .groupBy(*employees.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("employee_id")
        .agg(
            hr_rows.alias("hr_rows"),
            F.count("*").alias("distinct_rows"),
            (hr_rows * hr_rows).alias("report_rows"),
            has_conflict("gross_salary").alias("salary_conflict"),
            has_conflict("commute_mode").alias("mode_conflict"),
        )
        .filter(F.col("hr_rows") > 1)
    )


def find_unit_errors(employees: DataFrame, policy: Policy) -> DataFrame:
    """Find HR rows whose salary appears ten times too high or whose distance appears to be in metres.

    Each row includes the suggested corrections and the bonus before and after them, for HR to
    confirm. Medians are computed in whole thousands, rounded up, to keep the histogram small.
    """
    salary = F.col("gross_salary")
    km = F.col("commute_km")
    unit_key = F.struct("business_unit")
    binned_df = employees.withColumns(
        {"unit": unit_key, "thousands": F.ceil(salary / 1000)}
    )
    medians = (
        build_histogram(binned_df.filter(salary > 0), ["unit"], "thousands")
        .groupBy("unit")
        .agg((percentile("thousands", 50) * 1000).alias("median"))
    )
    has_extra_digit = salary > SALARY_OUTLIER_FACTOR * F.col("median")
    is_in_metres = finite_or_null(km) >= SUSPECTED_METRES_THRESHOLD
    corrected_cols = {
        "gross_salary": F.when(has_extra_digit, round_cents(salary / 10)).otherwise(
            salary
        ),
        "commute_km": F.when(is_in_metres, km / 1000).otherwise(km),
    }
    declared_cols = {
        "declared_salary": salary,
        "declared_km": km,
        "bonus_paid": paid_bonus(policy),
    }
    return (
        join_lookup(binned_df, materialize(medians), "unit")
        .filter(has_extra_digit | is_in_metres)
        .withColumns(declared_cols | corrected_cols)
        .select(
            "employee_id",
            *declared_cols,
            salary.alias("likely_salary"),
            km.alias("likely_km"),
            paid_bonus(policy).alias("bonus_if_corrected"),
        )
    )


def draw_audit_sample(
    employees: DataFrame, size: int = AUDIT_SIZE, seed: int = AUDIT_SEED
) -> DataFrame:
    """Return all employee ids, flagging the audit sample. Duplicate rows do not bias the sample."""
    counts_by_id = (
        employees.filter(all_not_null("employee_id"))
        .groupBy("employee_id")
        .agg(F.count("*").alias("hr_rows"))
    )
    sampled_ids = sample_keys(employees, "employee_id", size, seed)
    return counts_by_id.join(sampled_ids, "employee_id", "left").select(
        "employee_id",
        "hr_rows",
        F.col("draw_no").isNotNull().alias("sampled"),
        "draw_no",
    )
