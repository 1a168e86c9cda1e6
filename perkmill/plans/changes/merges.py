"""Tables updated incrementally from batches of changes or uploads.

Each batch has a label, which makes replaying it idempotent, even after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.dates import month_start
from perkmill.functions.flags import all_not_null
from perkmill.operators.versions import get_latest_records
from perkmill.plans.changes.history import is_delete
from perkmill.plans.changes.payloads import is_rejected, parse_changes
from perkmill.plans.common import get_current_activities
from perkmill.sources import schemas
from perkmill.sources.incremental import BatchLog, KeyedTable, TotalsTable
from perkmill.sources.scratch import materialize


def get_latest_changes_by_key(changes: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest `change_id` per key, ready for a `KeyedTable` upsert."""
    return get_latest_records(changes, [key], "change_id").withColumns(
        {"last_change_id": F.col("change_id"), "is_deleted": is_delete()}
    )


class StaffTable(KeyedTable):
    """Current HR records: an initial extract merged with CDC inserts, updates and deletes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, folder, f"employee_id bigint, {schemas.HR_VALUES}", "employee_id"
        )

    def merge(self, hr_changes: DataFrame, label: str) -> None:
        """Merge one batch of the HR change log. Batches may arrive out of order."""
        self.upsert(get_latest_changes_by_key(hr_changes, self.key), label)


class ActivityTable(KeyedTable):
    """Current activities, updated from the tracker's change log.

    Attributes:
        rejected: Changes with unparseable payloads, deduplicated within each batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, f"{folder}/activities", schemas.ACTIVITY, "activity_id")
        self.rejected = BatchLog(spark, f"{folder}/rejected", schemas.ACTIVITY_CHANGE)

    def initialize(self, df: DataFrame) -> None:
        """Initialize the table with the latest upload of each activity."""
        super().initialize(get_current_activities(df))

    def merge(self, activity_changes: DataFrame, label: str) -> None:
        """Merge one batch of the tracker's change log. Batches may arrive out of order."""
        parsed = materialize(parse_changes(activity_changes))
        self.rejected.append(
            parsed.filter(is_rejected()).dropDuplicates(["change_id"]), label
        )
        self.upsert(
            get_latest_changes_by_key(parsed.filter(~is_rejected()), self.key), label
        )


class MonthlyCounts(TotalsTable):
    """Activity counts per employee and month, updated without reprocessing earlier loads."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "employee_id bigint, activity_month date, row_count bigint, typed_count bigint, "
            "last_load int"
        )
        keys = ["employee_id", "activity_month"]
        super().__init__(spark, folder, schema, keys, folds={"last_load": F.max})

    def add_load(self, uploads: DataFrame, load_number: int) -> None:
        """Add a numbered load of new uploads. Late-arriving rows count in their activity month."""
        counts = (
            uploads.filter(all_not_null("employee_id"))
            .groupBy(
                "employee_id", month_start("activity_date").alias("activity_month")
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count("activity_type").alias("typed_count"),
                F.lit(load_number).alias("last_load"),
            )
        )
        self.upsert(counts, f"load-{load_number}")
