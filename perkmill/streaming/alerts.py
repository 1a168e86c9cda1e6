"""Emit one alert per employee and year when the wellness threshold is reached."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null
from perkmill.policy import Policy
from perkmill.sources.incremental import BatchLog, AppendOnlyTable
from perkmill.sources.scratch import materialize
from perkmill.streaming.job import StreamJob

_GROUP_KEYS = ["employee_id", "activity_year"]
_ALERT_SCHEMA = (
    "employee_id bigint, activity_year int, activity_id string, reached_at timestamp"
)


class WellnessAlerts(StreamJob):
    """Generate alerts from time-ordered uploads, counting only each activity's first upload.

    State is capped at the threshold for each employee and year, so it stays bounded for hot keys.
    Spark applies the same group limit within each partition before ranking.

    Attributes:
        outbox: The alerts, each stored under the batch that triggered it.
    """

    sources = (
        "activity_id string, employee_id bigint, activity_date date, uploaded_at timestamp",
    )

    def __init__(self, spark: SparkSession, folder: str, policy: Policy) -> None:
        super().__init__(spark, folder, policy)
        ranked_schema = f"{_ALERT_SCHEMA}, place int"
        self.counted = AppendOnlyTable(
            spark, f"{folder}/counted", ranked_schema, "employee_id"
        )
        self.outbox = BatchLog(spark, f"{folder}/outbox", _ALERT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null("employee_id", "activity_date")).select(
            "employee_id",
            F.year("activity_date").alias("activity_year"),
            "activity_id",
            F.col("uploaded_at").alias("reached_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        threshold = self.policy.min_activities
        state_df = self.counted.read_matching(batch_df)
        rank_window = Window.partitionBy(_GROUP_KEYS).orderBy(
            F.asc_nulls_last("earlier_place"), "reached_at", "activity_id"
        )
        new_activities = materialize(
            state_df.unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*_GROUP_KEYS, "activity_id")
            .agg(
                F.min("reached_at").alias("reached_at"),
                F.min("place").alias("earlier_place"),
            )
            .withColumn("place", F.row_number().over(rank_window))
            .filter((F.col("place") <= threshold) & F.col("earlier_place").isNull())
        )
        self.outbox.append(new_activities.filter(F.col("place") == threshold), batch_id)
        self.counted.upsert(new_activities, batch_id)

    def result(self) -> DataFrame:
        return self.outbox.read()
