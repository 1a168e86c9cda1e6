"""Detect accounts that reach the wellness threshold within a single upload session."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkmill.functions.dates import upload_lag_days
from perkmill.functions.flags import all_of, all_not_null
from perkmill.functions.rules import is_wellness_eligible
from perkmill.plans.common import BACKDATED_DAYS
from perkmill.policy import Policy
from perkmill.sources.incremental import BatchLog
from perkmill.sources.scratch import materialize
from perkmill.streaming.job import StreamJob

log = logging.getLogger(__name__)

# The inactivity gap that ends a session, and how far an upload may lag the maximum event time of
# previous batches while its session is still guaranteed to be open.
SESSION_GAP_MICROS = 10 * 60 * 10**6
ALLOWED_LATENESS_MICROS = 6 * SESSION_GAP_MICROS
_END = "end"
_SESSION_SCHEMA = (
    "employee_id bigint, started_at timestamp, ended_at timestamp, upload_count bigint, "
    "backdated_count bigint"
)


class UploadBursts(StreamJob):
    """Sessionize time-ordered uploads and emit closed sessions that meet the wellness threshold.

    Each batch is pre-aggregated into ten-minute buckets, since an account's uploads in one bucket
    always belong to the same session. A hot key, such as a shared terminal, therefore sends at most
    one row per bucket to the task that merges its sessions.

    Attributes:
        open_sittings: A snapshot of the sessions still open after each batch.
        late_rows: Uploads excluded for exceeding the allowed lateness.
    """

    sources = ("employee_id bigint, activity_date date, uploaded_at timestamp",)

    def __init__(self, spark: SparkSession, folder: str, policy: Policy) -> None:
        super().__init__(spark, folder, policy)
        self.sittings = BatchLog(spark, f"{folder}/sittings", _SESSION_SCHEMA)
        self.open_sittings = BatchLog(spark, f"{folder}/open_sittings", _SESSION_SCHEMA)
        self.late_rows = BatchLog(spark, f"{folder}/late_rows", self.sources[0])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if _END in self.sittings.labels():
            raise ValueError(
                "This stream has ended; its open sittings are already reported"
            )
        return stream_df.filter(all_not_null("employee_id"))

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        if batch_id in self.open_sittings.labels():
            return
        state_df = self._still_open()
        is_late = all_of(
            F.unix_micros("uploaded_at") < _newest(state_df) - ALLOWED_LATENESS_MICROS
        )
        if not batch_df.filter(is_late).isEmpty():
            late_count = self.late_rows.append(
                batch_df.filter(is_late), batch_id
            ).count()
            log.warning(
                "%d rows came too far out of order; see %s",
                late_count,
                self.late_rows.folder,
            )
        sessions = materialize(
            _merge_sessions(
                state_df.union(_aggregate_into_slots(batch_df.filter(~is_late)))
            )
        )
        is_closed = (
            F.unix_micros("ended_at") + SESSION_GAP_MICROS
            <= _newest(sessions) - ALLOWED_LATENESS_MICROS
        )
        self._report(sessions.filter(is_closed), batch_id)
        self.open_sittings.append(sessions.filter(~is_closed), batch_id)

    def end(self) -> None:
        """Flush the remaining open sessions. Call this once no more uploads will arrive."""
        self._report(self._still_open(), _END)

    def result(self) -> DataFrame:
        return self.sittings.read()

    def _still_open(self) -> DataFrame:
        return self.open_sittings.read_batch(
            next(reversed(self.open_sittings.labels()), _END)
        )

    def _report(self, sessions: DataFrame, batch_id: str) -> None:
        self.sittings.append(
            sessions.filter(is_wellness_eligible("upload_count", self.policy)), batch_id
        )


def _newest(sessions: DataFrame) -> Column:
    return F.lit(sessions.agg(F.max(F.unix_micros("ended_at"))).first()[0]).cast(
        "bigint"
    )


def _aggregate_into_slots(uploads: DataFrame) -> DataFrame:
    ts = F.unix_micros("uploaded_at")
    buckets = uploads.groupBy(
        "employee_id", (ts - F.pmod(ts, SESSION_GAP_MICROS)).alias("slot")
    ).agg(
        F.min("uploaded_at"),
        F.max("uploaded_at"),
        F.count("*"),
        F.count_if(upload_lag_days() > BACKDATED_DAYS),
    )
    return buckets.drop("slot")


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    window = Window.partitionBy("employee_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros(previous_end)
    return (
        partial_sessions.withColumn("after_pause", gap_micros >= SESSION_GAP_MICROS)
        .withColumn("sitting", F.count_if("after_pause").over(window))
        .groupBy("employee_id", "sitting")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in ("upload_count", "backdated_count")),
        )
    )
