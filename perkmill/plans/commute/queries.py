"""Entry points that run the commute audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from perkmill.plans.commute import decisions, distances, shifts
from perkmill.policy import YEAR_END_POLICY, Policy
from perkmill.sources.dataset import read_table, read_tables


def commute_label_audit(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """List each distinct commute mode label and how each rule set classifies it."""
    return decisions.audit_commute_labels(
        read_table(spark, data_dir, "employees"), policy
    )


def bonus_decision_reasons(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Return the reason for each bonus eligibility decision."""
    return decisions.explain_bonus_decisions(
        read_table(spark, data_dir, "employees"), policy
    )


def distance_cap_curve(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Show how eligible headcount and cost vary with the distance cap."""
    return decisions.compute_cap_curve(read_table(spark, data_dir, "employees"), policy)


def commute_distance_check(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Geocode each claimant's home by postcode and compare the distance to work with the cap."""
    tables = read_tables(spark, data_dir, "employees", "postcodes", "sites")
    return distances.check_straight_line_distances(*tables, policy)


def commute_route_distance(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Compare each claimant's distance cap with the shortest walking or cycling route to work."""
    network_tables = read_tables(
        spark, data_dir, "paths", "postcode_junctions", "site_junctions"
    )
    employees = read_table(spark, data_dir, "employees")
    return distances.check_route_distances(
        employees, distances.RouteMap(*network_tables), policy
    )


def commute_mode_shifts(
    spark: SparkSession, data_dir: str, policy: Policy = YEAR_END_POLICY
) -> DataFrame:
    """Count transitions into and out of active commuting after applying the HR changes."""
    employees, hr_changes = read_tables(spark, data_dir, "employees", "hr_changes")
    return shifts.count_mode_transitions(employees, hr_changes, policy)
