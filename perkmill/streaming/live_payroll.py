"""Incrementally maintain the full payroll table from the HR and tracker CDC streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.flags import all_of, all_not_null
from perkmill.functions.rules import bonus_columns, is_wellness_eligible
from perkmill.operators.joins import join_lookup
from perkmill.plans.changes.merges import get_latest_changes_by_key
from perkmill.plans.changes.payloads import is_rejected, parse_changes
from perkmill.plans.common import get_current_activities
from perkmill.plans.payroll.notice import (
    Sender,
    send_summary,
    bonus_aggregates,
    with_message,
)
from perkmill.policy import Policy
from perkmill.sources import schemas
from perkmill.sources.incremental import (
    BatchLog,
    KeyedTable,
    MergeOnReadTable,
    TotalsTable,
)
from perkmill.sources.scratch import materialize
from perkmill.sources.tables import Table
from perkmill.streaming.change_feeds import (
    OWNER_SCHEMA,
    BonusState,
    compute_owner_deltas,
)
from perkmill.streaming.job import StreamJob

_RECORD_COLUMNS = ("gross_salary", "bonus_eligible", "bonus_amount", "new_salary")
_VERSIONED_COLUMNS = (*_RECORD_COLUMNS, "last_change_id", "is_deleted")
_METRIC_COLUMNS = ("employee_count", "bonus_count", "bonus_total")


class PayrollRows(MergeOnReadTable):
    """Payroll by employee ID. A batch rewrites all rows of affected IDs with a higher `revision`.

    Employees who have left or are not yet hired have a tombstone that retains their activity count.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "employee_id bigint, gross_salary decimal(18,2), activity_count bigint, "
            "bonus_eligible boolean, bonus_amount decimal(18,2), new_salary decimal(18,2), "
            "last_change_id bigint, is_deleted boolean, revision bigint"
        )
        super().__init__(spark, folder, schema, key="employee_id")

    def read_ids(self, employee_ids: DataFrame) -> DataFrame:
        """Return the current rows for the given employee IDs."""
        return _get_latest_revisions(self.read_matching(employee_ids))

    def _merge(self, base_df: DataFrame, updates: DataFrame) -> DataFrame:
        updated_keys = updates.select(self.key).distinct()
        return join_lookup(base_df, updated_keys, self.key, "anti").unionByName(
            _get_latest_revisions(updates)
        )


class LivePayroll(StreamJob):
    """Maintain payroll from two snapshots and two CDC streams whose events may be out of order.

    Each batch reads and rewrites only the affected employees and activities, then sends the summary
    notification. If a `target` table is given, it is also fully overwritten after each batch.

    Attributes:
        rejected: Changes with unparseable payloads, deduplicated within each batch.
        totals: The headcount, the number of bonuses paid and their sum.
    """

    sources = (*BonusState.sources, schemas.ACTIVITY_CHANGE)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: Policy,
        target: Table | None = None,
        sender: Sender | None = None,
    ) -> None:
        super().__init__(spark, folder, policy)
        self.target, self.sender = target, sender
        totals_schema = (
            "employee_count bigint, bonus_count bigint, bonus_total decimal(28,2)"
        )
        self.payroll = PayrollRows(spark, f"{folder}/payroll")
        self.owners = KeyedTable(
            spark, f"{folder}/owners", OWNER_SCHEMA, "activity_id", indexed=True
        )
        self.rejected = BatchLog(spark, f"{folder}/rejected", schemas.ACTIVITY_CHANGE)
        self.totals = TotalsTable(spark, f"{folder}/totals", totals_schema, [])

    def initialize(self, employees: DataFrame, activities: DataFrame) -> None:
        """Bootstrap payroll from the two snapshots. Later calls leave the state unchanged."""
        current_activities = get_current_activities(
            activities, "employee_id", "activity_type"
        )
        self.owners.initialize(_clear_untyped_owners(current_activities))
        counts = (
            self.owners.read()
            .groupBy("employee_id")
            .agg(F.count("*").alias("activity_count"))
        )
        active_df = join_lookup(
            employees.withColumns(bonus_columns(self.policy)), counts, "employee_id"
        )
        unmatched_df = counts.filter(all_not_null("employee_id")).join(
            employees, "employee_id", "anti"
        )
        unmatched_df = unmatched_df.withColumn("is_deleted", F.lit(True))
        self.payroll.initialize(
            active_df.unionByName(unmatched_df, allowMissingColumns=True)
            .withColumns({"last_change_id": F.lit(None), "revision": F.lit(0)})
            .fillna({"activity_count": 0, "is_deleted": False})
        )
        self.totals.initialize(_aggregate_metrics(self.payroll.read()))
        self._publish()

    def prepare(self, hr_changes: DataFrame, activity_changes: DataFrame) -> DataFrame:
        return hr_changes.unionByName(activity_changes, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        # Write each table before the tables it is derived from, so that replays are idempotent.
        parsed_df = materialize(
            parse_changes(batch_df.filter(all_not_null("activity_id"))).drop(
                "description"
            )
        )
        self.rejected.append(
            parsed_df.filter(is_rejected()).dropDuplicates(["change_id"]), batch_id
        )
        valid_df = _clear_untyped_owners(parsed_df.filter(~is_rejected()))
        valid_df = valid_df.select("activity_id", "employee_id", "change_id", "op")
        activity_changes = materialize(
            get_latest_changes_by_key(valid_df, "activity_id")
        )
        hr_changes = batch_df.filter(F.isnull("activity_id"))
        updates = materialize(
            self._news(hr_changes, compute_owner_deltas(self.owners, activity_changes))
        )
        existing_df = materialize(self.payroll.read_ids(updates))
        updated_df = materialize(_apply_updates(existing_df, updates))
        retractions = _aggregate_metrics(existing_df).select(
            *(-F.col(name) for name in _METRIC_COLUMNS)
        )
        self.totals.upsert(_aggregate_metrics(updated_df).union(retractions), batch_id)
        self.payroll.upsert(updated_df, batch_id)
        self.owners.upsert(activity_changes, batch_id)
        self._publish()
        send_summary(with_message(self.totals.read()), self.sender)

    def result(self) -> DataFrame:
        active_df = self.payroll.read().filter(~F.col("is_deleted"))
        is_eligible = is_wellness_eligible("activity_count", self.policy).alias(
            "wellness_eligible"
        )
        return active_df.select(
            "employee_id",
            "gross_salary",
            "activity_count",
            is_eligible,
            *_RECORD_COLUMNS[1:],
        )

    def _news(self, hr_changes: DataFrame, deltas: DataFrame) -> DataFrame:
        """Return each affected employee's latest HR `change`, count delta (`move`), or both."""
        bonus_cols = bonus_columns(self.policy)
        latest_changes = get_latest_changes_by_key(
            hr_changes, "employee_id"
        ).withColumns(bonus_cols)
        changes = latest_changes.select(
            "employee_id", F.struct(*_VERSIONED_COLUMNS).alias("change")
        )
        return changes.join(deltas, "employee_id", "full")

    def _publish(self) -> None:
        if self.target:
            self.target.replace(self.result())


def _clear_untyped_owners(activities: DataFrame) -> DataFrame:
    """Set `employee_id` to null for activities without a type, so that they are not counted."""
    owner = F.when(all_not_null("activity_type"), F.col("employee_id"))
    return activities.withColumn("employee_id", owner)


def _apply_updates(existing_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Update activity counts, replacing all of an employee's rows if there is a newer HR change."""
    state_cols = ("activity_count", "last_change_id", "revision")
    state_df = existing_df.groupBy("employee_id").agg(
        *(F.max(name).alias(name) for name in state_cols)
    )
    is_stale = all_of(F.col("change.last_change_id") <= F.col("last_change_id"))
    merged_df = updates.join(state_df, "employee_id", "left").select(
        "employee_id",
        "change",
        (all_not_null("change") & ~is_stale | F.isnull("revision")).alias(
            "starts_anew"
        ),
        (F.zeroifnull("activity_count") + F.zeroifnull("move")).alias("activity_count"),
        (F.zeroifnull("revision") + 1).alias("revision"),
    )
    common_cols = ("employee_id", "activity_count", "revision")
    new_df = (
        merged_df.filter("starts_anew")
        .select(*common_cols, "change.*")
        .fillna({"is_deleted": True})
    )
    count_updates = merged_df.filter(~F.col("starts_anew")).select(*common_cols)
    retained_df = join_lookup(
        existing_df.select("employee_id", *_VERSIONED_COLUMNS),
        count_updates,
        "employee_id",
        "inner",
    )
    return new_df.unionByName(retained_df)


def _get_latest_revisions(df: DataFrame) -> DataFrame:
    latest_revisions = df.groupBy("employee_id").agg(
        F.max("revision").alias("revision")
    )
    return join_lookup(df, latest_revisions, ["employee_id", "revision"], "semi")


def _aggregate_metrics(df: DataFrame) -> DataFrame:
    active_df = df.filter(~F.col("is_deleted"))
    return active_df.agg(F.count("*").alias("employee_count"), *bonus_aggregates())
