"""Streaming aggregation of weekly totals per sport."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.dates import make_utc_timestamp, week_start
from perkmill.functions.flags import all_not_null
from perkmill.functions.money import total
from perkmill.policy import Policy
from perkmill.session import run_concurrently
from perkmill.sources import schemas
from perkmill.sources.incremental import BatchLog, TotalsTable
from perkmill.streaming.job import StreamJob, append_unseen

# Days from a week's Monday to its late-data cutoff, two weeks after the week ends.
DAYS_OPEN = 21
# The totals do not use these, so they are nulled in on-time rows before the shuffle and write.
_LATE_UPLOAD_COLUMNS = ("employee_id", "distance_km", "calories_kcal", "description")


class WeeklyTotals(StreamJob):
    """Aggregate uploads by week and activity type, counting late uploads separately.

    Lateness is determined by each row's upload time. A watermark would silently drop late rows,
    and which rows it dropped would depend on the micro-batch boundaries.

    Attributes:
        late_rows: Full records of the uploads that missed their week's cutoff.
    """

    sources = (schemas.UPLOAD,)

    def __init__(self, spark: SparkSession, folder: str, policy: Policy) -> None:
        super().__init__(spark, folder, policy)
        totals_schema = (
            "week_start date, activity_type string, on_time_count bigint, late_count bigint, "
            "on_time_minutes bigint"
        )
        key_cols = ["week_start", "activity_type"]
        self.totals = TotalsTable(spark, f"{folder}/totals", totals_schema, key_cols)
        self.late_rows = BatchLog(spark, f"{folder}/late_rows", schemas.UPLOAD)
        self.seen = BatchLog(spark, f"{folder}/seen", schemas.UPLOAD)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        late_only_cols = {
            name: F.when(_is_late(), F.col(name)) for name in _LATE_UPLOAD_COLUMNS
        }
        return stream_df.filter(all_not_null("activity_date")).withColumns(
            late_only_cols
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        deduplicated_df = append_unseen(
            self.seen, batch_df, label, ["activity_id", "uploaded_at"], "uploaded_at"
        )
        is_late = _is_late()
        totals_df = deduplicated_df.groupBy(
            week_start("activity_date").alias("week_start"), "activity_type"
        ).agg(
            F.count_if(~is_late).alias("on_time_count"),
            F.count_if(is_late).alias("late_count"),
            total(F.when(~is_late, F.col("duration_min"))).alias("on_time_minutes"),
        )
        run_concurrently(
            self.spark,
            lambda: self.totals.upsert(totals_df, label),
            lambda: self.late_rows.append(deduplicated_df.filter(is_late), label),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def _is_late() -> Column:
    return F.col("uploaded_at") >= make_utc_timestamp(
        F.date_add(week_start("activity_date"), DAYS_OPEN)
    )
