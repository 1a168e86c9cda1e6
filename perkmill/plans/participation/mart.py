"""Reporting star schema: activity facts with sport, day and point-in-time HR dimensions."""

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkmill.functions.dates import month_start, utc_day, week_start
from perkmill.functions.flags import all_not_null
from perkmill.operators.joins import join_lookup
from perkmill.plans.changes.history import is_delete, get_latest_hr_changes
from perkmill.plans.common import get_current_activities, build_sport_lookup
from perkmill.sources.frames import literal_rows
from perkmill.sources.scratch import materialize
from perkmill.sources.tables import Table

FACT_TABLE = "fact_activity"
# Maps each dimension table to its foreign key column in the fact table.
DIMENSION_KEYS = {
    "dim_sport": "sport_key",
    "dim_day": "day_key",
    "dim_hr_record": "hr_key",
}
UNKNOWN_KEY = "unknown"
UNDATED_KEY = "undated"


class MartIntegrityError(ValueError):
    """Raised when mart tables violate referential integrity or come from different builds."""


def build_mart(
    activities: DataFrame,
    employees: DataFrame,
    hr_changes: DataFrame,
    targets: Mapping[str, Table],
) -> None:
    """Build and validate the facts and dimensions, then overwrite the four target tables.

    Keys are derived from the data, so they are stable across builds. Every row has a `build_id`,
    which `read_mart` uses to detect a partially written build. Rebuild the mart to recover.
    """
    hr_spans = materialize(_build_hr_spans(employees, hr_changes))
    sports = build_sport_lookup(activities)
    sports = sports.withColumn(
        "sport_key", F.coalesce(F.md5("sport"), F.lit(UNKNOWN_KEY))
    )
    facts = materialize(_build_facts(activities, hr_spans, sports))
    days = facts.select("day_key").distinct().filter(F.col("day_key") != UNKNOWN_KEY)
    days = days.withColumn("activity_date", F.col("day_key").cast("date")).withColumns(
        {"week": week_start("activity_date"), "month": month_start("activity_date")}
    )
    base_dimensions = {
        "dim_sport": sports.filter(all_not_null("sport"))
        .select("sport_key", "sport")
        .distinct(),
        "dim_day": materialize(days),
        "dim_hr_record": hr_spans.drop("is_first").withColumnRenamed(
            "employee_id", "staff_id"
        ),
    }
    dimensions = {
        name: _with_unknown_member(df, DIMENSION_KEYS[name])
        for name, df in base_dimensions.items()
    }
    validate_referential_integrity(facts, dimensions)
    build_id = F.lit(uuid.uuid4().hex)
    for name, df in (dimensions | {FACT_TABLE: facts}).items():
        targets[name].replace(df.withColumn("build_id", build_id), stored=True)


def validate_referential_integrity(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise `MartIntegrityError` unless every fact matches exactly one row in each dimension."""
    violations = (
        facts.select(key, F.lit(0).alias("rows"))
        .union(dimensions[name].select(key, F.lit(1)))
        .groupBy(key)
        .agg(F.sum("rows").alias("rows"), F.lit(name))
        .filter(F.col("rows") != 1)
        for name, key in DIMENSION_KEYS.items()
    )
    for key, row_count, name in reduce(DataFrame.union, violations).take(1):
        raise MartIntegrityError(
            f"{name} has {row_count} rows for the key {key}; nothing was published"
        )


def read_mart(spark: SparkSession, targets: Mapping[str, Table]) -> DataFrame:
    """Read the fact table and join it to its dimensions."""
    tables = {name: targets[name].read(spark) for name in (FACT_TABLE, *DIMENSION_KEYS)}
    build_ids = reduce(
        DataFrame.union, (df.select("build_id").limit(1) for df in tables.values())
    )
    if len(set(build_ids.collect())) > 1:
        raise MartIntegrityError(
            "The tables are of different builds; build the mart again"
        )
    facts = tables[FACT_TABLE]
    for name, key in DIMENSION_KEYS.items():
        facts = facts.join(tables[name].drop("build_id"), key)
    return facts


def _build_hr_spans(employees: DataFrame, hr_changes: DataFrame) -> DataFrame:
    """Build the full SCD Type 2 history of each known id, as [`valid_from`, `valid_to`) intervals.

    Changes are first deduplicated to one per id and day to bound the window and join sizes.
    """
    daily_changes = get_latest_hr_changes(
        hr_changes.withColumn("valid_from", utc_day("changed_at")), "valid_from"
    )
    change_versions = daily_changes.select(
        "employee_id",
        "valid_from",
        F.col("change_id").alias("hr_change_id"),
        F.when(is_delete(), "left").otherwise("employed").alias("staff_status"),
        F.when(~is_delete(), F.col("commute_mode")).alias("commute_mode"),
    )
    initial_versions = (
        employees.select(
            "employee_id", "commute_mode", F.lit("employed").alias("staff_status")
        )
        .union(hr_changes.select("employee_id", F.lit(None), F.lit("not_yet_hired")))
        .filter(all_not_null("employee_id"))
        .groupBy("employee_id")
        .agg(*(F.min(name).alias(name) for name in ("staff_status", "commute_mode")))
    )
    employee_window = Window.partitionBy("employee_id").orderBy("valid_from")
    return (
        change_versions.unionByName(initial_versions, allowMissingColumns=True)
        .withColumn("newest", F.max("hr_change_id").over(employee_window))
        .filter(F.col("hr_change_id").eqNullSafe(F.col("newest")))
        .drop("newest")
        .withColumn("valid_to", F.lead("valid_from").over(employee_window))
        .withColumn("hr_key", F.concat_ws("@", "employee_id", "hr_change_id"))
        .withColumn("is_first", F.isnull("valid_from"))
    )


def _build_facts(
    activities: DataFrame, hr_spans: DataFrame, sports: DataFrame
) -> DataFrame:
    """Build the activity facts with a point-in-time join to the HR spans.

    An undated activity joins to the employee's first span, only to confirm the employee exists.
    """
    columns = ("employee_id", "activity_date", "activity_type", "duration_min")
    current_activities = join_lookup(
        get_current_activities(activities, *columns), sports, "activity_type"
    )
    activity_date = F.col("activity_date")
    is_expired = F.coalesce(F.col("valid_to") <= activity_date, F.lit(False))
    is_effective = (
        F.col("is_first") | (F.col("valid_from") <= activity_date)
    ) & ~is_expired
    is_same_employee = F.col("employee_id") == F.col("staff_id")
    hr_spans = hr_spans.withColumnRenamed("employee_id", "staff_id")
    return current_activities.join(
        hr_spans, is_same_employee & is_effective, "left"
    ).select(
        "activity_id",
        "employee_id",
        "duration_min",
        _key_or_unknown(F.col("sport_key")).alias("sport_key"),
        _key_or_unknown(activity_date.cast("string")).alias("day_key"),
        F.when(all_not_null("hr_key") & activity_date.isNull(), UNDATED_KEY)
        .otherwise(_key_or_unknown(F.col("hr_key")))
        .alias("hr_key"),
    )


def _key_or_unknown(key: Column) -> Column:
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def _with_unknown_member(dimension: DataFrame, key: str) -> DataFrame:
    rows, schema = [(UNKNOWN_KEY,)], f"{key} string"
    if "staff_status" in dimension.columns:
        rows = [(UNKNOWN_KEY,) * 2, (UNDATED_KEY,) * 2]
        schema = f"{schema}, staff_status string"
    return dimension.unionByName(
        literal_rows(dimension.sparkSession, rows, schema), True
    )
