"""Check whether active commute claims are followed by walking, running or cycling activities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkmill.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR
from perkmill.functions.flags import all_not_null
from perkmill.functions.money import total
from perkmill.functions.rules import has_bonus_label
from perkmill.operators.blocks import with_running_aggregates
from perkmill.operators.joins import join_lookup
from perkmill.plans.changes.history import is_delete
from perkmill.policy import COMMUTE_SPORTS, Policy
from perkmill.sources.incremental import AppendOnlyTable, TotalsTable
from perkmill.sources.scratch import materialize
from perkmill.streaming.job import StreamJob, lowest

# Times are in microseconds. The evidence window covers the 30 days after a claim.
MICROS_PER_DAY = SECONDS_PER_DAY * 10**6
EVIDENCE_SPAN_MICROS = 30 * MICROS_PER_DAY
BLOCK_SPAN_MICROS = SECONDS_PER_HOUR * 10**6


class ClaimEvidence(StreamJob):
    """Match each claim in the HR stream to supporting activities in the upload stream.

    Each batch reads stored events and recomputes claims only for the employees it contains, looking
    back 30 days from its earliest event. Results are therefore up to date even while a claim's
    evidence window is open, and either stream may run ahead of the other.
    """

    sources = (
        "change_id bigint, employee_id bigint, op string, changed_at timestamp, "
        "commute_mode string",
        "activity_id string, employee_id bigint, activity_type string, uploaded_at timestamp",
    )

    def __init__(self, spark: SparkSession, folder: str, policy: Policy) -> None:
        super().__init__(spark, folder, policy)
        events_schema = (
            "employee_id bigint, at bigint, change_id bigint, activity_id string"
        )
        claims_schema = (
            "change_id bigint, employee_id bigint, changed_at timestamp, evidence_count bigint, "
            "first_evidence_at timestamp"
        )
        self.events = AppendOnlyTable(
            spark, f"{folder}/events", events_schema, "employee_id"
        )
        self.claims = TotalsTable(
            spark,
            f"{folder}/claims",
            claims_schema,
            keys=["change_id", "employee_id", "changed_at"],
            folds={"evidence_count": F.max, "first_evidence_at": F.min},
        )

    def prepare(self, hr_changes: DataFrame, activities: DataFrame) -> DataFrame:
        claims = hr_changes.filter(~is_delete() & has_bonus_label(self.policy)).select(
            "employee_id", F.unix_micros("changed_at").alias("at"), "change_id"
        )
        evidence = activities.filter(
            all_not_null("employee_id") & F.col("activity_type").isin(*COMMUTE_SPORTS)
        ).select("employee_id", F.unix_micros("uploaded_at").alias("at"), "activity_id")
        return claims.unionByName(evidence, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.events.upsert(batch_df, batch_id)
        is_recent = F.col("at") > lowest(batch_df, "at") - EVIDENCE_SPAN_MICROS
        events = materialize(self.events.read_matching(batch_df).filter(is_recent))
        self.claims.upsert(
            _sweep_events(materialize(_build_sweep_events(events))), batch_id
        )

    def result(self) -> DataFrame:
        return self.claims.read()


def _build_sweep_events(events: DataFrame) -> DataFrame:
    """Build sweep-line events from claims, uploads and each activity's interval boundaries.

    Joining claims to uploads would produce a Cartesian product for each hot key. An upload only
    supports claims from the preceding 30 days, so in reverse time order its activity's interval
    opens (`step` 1) at the upload and closes (`step` -1) 30 days earlier. Intervals for the same
    activity are merged per 30-day bucket and clipped so that they never overlap.
    """
    ts = F.col("at")
    claims = (
        events.filter(all_not_null("change_id"))
        .select("employee_id", "at", "change_id")
        .distinct()
    )
    uploads = materialize(
        _filter_to_claim_windows(events.filter(all_not_null("activity_id")), claims)
    )
    buckets = uploads.groupBy(
        "employee_id", "activity_id", ts - F.pmod(ts, EVIDENCE_SPAN_MICROS)
    ).agg(F.min(ts).alias("first"), F.max(ts).alias("last"))
    previous_end = F.lag("last").over(
        Window.partitionBy("employee_id", "activity_id").orderBy("last")
    )
    boundaries = buckets.withColumn(
        "stop", F.greatest(F.col("first") - EVIDENCE_SPAN_MICROS, previous_end)
    ).select(
        "employee_id",
        F.explode(F.create_map(F.lit(1), "last", F.lit(-1), "stop")).alias(
            "step", "at"
        ),
    )
    upload_times = uploads.select("employee_id", "at", ts.alias("upload"))
    return (
        claims.unionByName(boundaries, allowMissingColumns=True)
        .unionByName(upload_times, allowMissingColumns=True)
        .groupBy("employee_id", "at", "change_id")
        .agg(total("step").alias("step"), F.min("upload").alias("upload"))
    )


def _filter_to_claim_windows(uploads: DataFrame, claims: DataFrame) -> DataFrame:
    """Keep uploads on days covered by the employee's claims. Joining on day also reduces skew."""
    day = F.col("at") - F.pmod("at", MICROS_PER_DAY)
    day_range = F.sequence(
        "day", F.col("day") + EVIDENCE_SPAN_MICROS, F.lit(MICROS_PER_DAY)
    )
    claim_days = claims.select("employee_id", day.alias("day")).distinct()
    covered_days = claim_days.withColumn("day", F.explode(day_range)).distinct()
    return join_lookup(
        uploads.withColumn("day", day), covered_days, ["employee_id", "day"], "semi"
    )


def _sweep_events(events: DataFrame) -> DataFrame:
    """Compute claim evidence by sweeping each employee's events newest first, in hourly blocks."""
    bucketed_df = events.withColumn("block", -F.floor(F.col("at") / BLOCK_SPAN_MICROS))
    running_df = with_running_aggregates(
        bucketed_df, ["employee_id"], F.desc("at"), sums=["step"], minimums=["upload"]
    )
    next_upload = F.when(
        F.col("running_step") > 0, F.timestamp_micros("running_upload")
    )
    return running_df.filter(all_not_null("change_id")).select(
        "change_id",
        "employee_id",
        F.timestamp_micros("at").alias("changed_at"),
        F.col("running_step").alias("evidence_count"),
        next_upload.alias("first_evidence_at"),
    )
