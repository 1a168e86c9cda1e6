"""Jobs for the HR and tracker CDC streams. Events may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null
from perkmill.functions.rules import bonus_columns, is_wellness_eligible
from perkmill.plans.changes.merges import get_latest_changes_by_key
from perkmill.plans.changes.payloads import is_rejected, parse_changes
from perkmill.plans.common import get_current_activities
from perkmill.policy import Policy
from perkmill.sources import schemas
from perkmill.sources.incremental import BatchLog, KeyedTable, TotalsTable
from perkmill.sources.scratch import materialize
from perkmill.streaming.job import StreamJob, append_unseen

OWNER_SCHEMA = "activity_id string, employee_id bigint"


class ChangeIngest(StreamJob):
    """Parse tracker JSON changes into a typed, deduplicated log and quarantine invalid messages."""

    sources = (schemas.ACTIVITY_CHANGE,)

    def __init__(self, spark: SparkSession, folder: str, policy: Policy) -> None:
        super().__init__(spark, folder, policy)
        parsed_schema = (
            f"{schemas.CHANGE_ENVELOPE}, status string, {schemas.ACTIVITY_VALUES}"
        )
        self.changes = BatchLog(
            spark, f"{folder}/changes", f"{parsed_schema}, payload string"
        )
        self.rejected = BatchLog(spark, f"{folder}/rejected", schemas.ACTIVITY_CHANGE)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_df = append_unseen(
            self.changes, parse_changes(batch_df), batch_id, ["change_id"], "change_id"
        )
        self.rejected.append(new_df.filter(is_rejected()), batch_id)

    def result(self) -> DataFrame:
        return self.changes.read().drop("payload")


class BonusState(StreamJob):
    """Maintain the bonus and new salary of each employee whose HR record has changed."""

    sources = (
        "change_id bigint, employee_id bigint, op string, gross_salary decimal(18,2), "
        "commute_mode string, commute_km double",
    )

    def __init__(self, spark: SparkSession, folder: str, policy: Policy) -> None:
        super().__init__(spark, folder, policy)
        schema = (
            "employee_id bigint, gross_salary decimal(18,2), bonus_eligible boolean, "
            "bonus_amount decimal(18,2), new_salary decimal(18,2)"
        )
        self.bonuses = KeyedTable(spark, f"{folder}/bonuses", schema, "employee_id")

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        latest_changes = get_latest_changes_by_key(batch_df, "employee_id")
        self.bonuses.upsert(
            latest_changes.withColumns(bonus_columns(self.policy)), batch_id
        )

    def result(self) -> DataFrame:
        return self.bonuses.read().select(
            "employee_id",
            "last_change_id",
            "gross_salary",
            "bonus_eligible",
            "bonus_amount",
            "new_salary",
        )


class RetractingCounts(StreamJob):
    """Maintain per-employee activity counts as activities are inserted, deleted or reassigned."""

    sources = ("change_id bigint, activity_id string, employee_id bigint, op string",)

    def __init__(self, spark: SparkSession, folder: str, policy: Policy) -> None:
        super().__init__(spark, folder, policy)
        counts_schema = "employee_id bigint, count_before bigint, count_after bigint"
        self.owners = KeyedTable(
            spark, f"{folder}/owners", OWNER_SCHEMA, "activity_id", indexed=True
        )
        self.counts = TotalsTable(
            spark, f"{folder}/counts", counts_schema, ["employee_id"]
        )

    def initialize(self, activities: DataFrame) -> None:
        """Bootstrap activity owners and counts from a snapshot. Later calls have no effect."""
        self.owners.initialize(get_current_activities(activities, "employee_id"))
        by_employee = (
            self.owners.read()
            .filter(all_not_null("employee_id"))
            .groupBy("employee_id")
        )
        self.counts.initialize(
            by_employee.agg(
                F.count("*").alias("count_before"), F.count("*").alias("count_after")
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        changes = materialize(get_latest_changes_by_key(batch_df, "activity_id"))
        deltas = compute_owner_deltas(self.owners, changes).withColumnRenamed(
            "move", "count_after"
        )
        self.counts.upsert(deltas.withColumn("count_before", F.lit(0)), batch_id)
        self.owners.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        was_eligible, is_eligible = (
            is_wellness_eligible(name, self.policy)
            for name in ("count_before", "count_after")
        )
        status = (
            F.when(is_eligible & ~was_eligible, "gained")
            .when(was_eligible & ~is_eligible, "lost")
            .otherwise("none")
        )
        changed_df = self.counts.read().filter("count_before != count_after")
        return changed_df.withColumn("status_change", status)


def compute_owner_deltas(owners: KeyedTable, changes: DataFrame) -> DataFrame:
    """Return each employee's net activity count delta as `move`, ignoring stale changes."""
    owner = F.when(~F.col("is_deleted"), F.col("employee_id"))
    state_df = owners.read_keys(changes).select(
        "activity_id",
        owner.alias("old_owner"),
        F.col("last_change_id").alias("old_change_id"),
    )
    return (
        changes.join(state_df, "activity_id", "left")
        .filter("old_change_id IS NULL OR old_change_id < last_change_id")
        .select(F.explode(F.create_map(F.lit(-1), "old_owner", F.lit(1), owner)))
        .toDF("move", "employee_id")
        .filter(all_not_null("employee_id"))
        .groupBy("employee_id")
        .agg(F.sum("move").alias("move"))
    )
