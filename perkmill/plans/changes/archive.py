"""Activity archive partitioned by month, so reports scan only the months they need."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.functions.money import total
from perkmill.plans.common import get_current_activities
from perkmill.sources import schemas
from perkmill.sources.filesystem import exists, require_replaceable, temporary_folder
from perkmill.sources.frames import literal_rows
from perkmill.sources.incremental import BatchLog, KeyedTable
from perkmill.sources.scratch import materialize
from perkmill.sources.tables import ParquetTable

UNDATED_PARTITION = "undated"
_SCHEMA = f"{schemas.UPLOAD}, month_label string"


class ActivityArchive:
    """Stores each activity's latest upload as plain Parquet under `months/month_label=<yyyy-MM>`.

    Multiple partitions cannot be replaced atomically, so a load stages the affected partitions,
    overwrites them, and then records its completion. If it is interrupted, the next load repeats
    the overwrite from the staged data. A successful load removes its own staging directory.
    An activity-to-month index avoids scanning the ids in unaffected partitions.

    Attributes:
        loads: The rewritten partitions and their row counts for each completed load.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.months_folder = f"{folder}/months"
        self.loads = BatchLog(
            spark, f"{folder}/loads", "month_label string, rows bigint"
        )
        self._stages = f"{folder}/stages"
        self._begun = BatchLog(spark, f"{folder}/begun", "stage string")
        index_schema = "activity_id string, month_label string"
        self._index = KeyedTable(
            spark, f"{folder}/index", index_schema, "activity_id", indexed=True
        )

    def load(self, uploads: DataFrame, label: str) -> None:
        """Upsert new, late or corrected uploads. An older upload never overwrites a newer one."""
        for pending_label in sorted(
            set(self._begun.labels()) - set(self.loads.labels())
        ):
            self._publish(pending_label)
        if label in self.loads.labels():
            return
        month = F.coalesce(
            F.date_format("activity_date", "yyyy-MM"), F.lit(UNDATED_PARTITION)
        )
        incoming = get_current_activities(uploads).withColumn("month_label", month)
        if exists(self.spark, self.months_folder):
            self._index.initialize(self.read())
            with temporary_folder(
                self.spark, self._stages, keep_on_error=True
            ) as staging_dir:
                self._affected_months(materialize(incoming)).write.parquet(
                    f"{staging_dir}/rows"
                )
                self._begun.append(
                    literal_rows(self.spark, [(staging_dir,)], "stage string"), label
                )
                self._publish(label)
        else:
            self._replace_months(incoming)
            row_counts = (
                self.read().groupBy("month_label").agg(F.count("*").alias("rows"))
            )
            self.loads.append(row_counts, label)

    def read(self, since: date | None = None) -> DataFrame:
        """Read all activities, or only those dated on or after `since` using partition pruning."""
        if not exists(self.spark, self.months_folder):
            return literal_rows(self.spark, [], _SCHEMA)
        df = self.spark.read.schema(_SCHEMA).parquet(self.months_folder)
        if since is None:
            return df
        month = F.col("month_label")
        partition_filter = (month >= f"{since:%Y-%m}") & (month != UNDATED_PARTITION)
        return df.filter(partition_filter & (F.col("activity_date") >= since))

    def _affected_months(self, incoming: DataFrame) -> DataFrame:
        """Return all rows of the affected partitions, with `stays` false for superseded rows."""
        existing = self._months_of(
            self._index.read_keys(incoming), F.col("month_label")
        )
        previous = existing.select(
            "activity_id", F.struct("uploaded_at", "month_label").alias("before")
        )
        upserts = materialize(
            incoming.join(previous, "activity_id", "left").filter(
                F.col("before").isNull()
                | (F.col("uploaded_at") > F.col("before.uploaded_at"))
            )
        )
        affected_months = F.explode(F.array("month_label", "before.month_label"))
        superseded = upserts.filter("before IS NOT NULL").select(
            "activity_id", F.lit(False).alias("stays")
        )
        return (
            self._months_of(upserts, affected_months)
            .join(superseded, "activity_id", "left")
            .unionByName(upserts.drop("before").withColumn("is_new", F.lit(True)), True)
            .fillna({"stays": True})
        )

    def _months_of(self, df: DataFrame, month_expr: Column) -> DataFrame:
        """Read the partitions referenced by `df`.

        Only one label per month is collected. Filtering on these literals enables partition pruning.
        """
        months = [
            month for (month,) in df.select(month_expr).distinct().collect() if month
        ]
        return self.read().filter(F.col("month_label").isin(months))

    def _publish(self, label: str) -> None:
        staged = self.spark.read.parquet(
            f"{self._begun.read_batch(label).first().stage}/rows"
        )
        self._replace_months(staged.filter("stays").drop("stays", "is_new"))
        version_columns = {
            "last_change_id": F.unix_micros("uploaded_at"),
            "is_deleted": F.lit(False),
        }
        self._index.upsert(staged.filter("is_new").withColumns(version_columns), label)
        row_counts = staged.groupBy("month_label").agg(
            F.count_if("stays").alias("rows")
        )
        empty_df = literal_rows(self.spark, [], schemas.UPLOAD)
        for empty_partition in row_counts.filter(F.col("rows") == 0).collect():
            ParquetTable(
                f"{self.months_folder}/month_label={empty_partition.month_label}"
            ).replace(empty_df)
        self.loads.append(row_counts, label)

    def _replace_months(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. Rebalancing splits large ones across tasks."""
        require_replaceable(self.spark, self.months_folder, partition="month_label")
        (
            df.hint("rebalance", "month_label")
            .write.partitionBy("month_label")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.months_folder)
        )


def summarize_partitions(archived: DataFrame, recent_from: datetime) -> DataFrame:
    """Return the activity count, employee count and total minutes per partition.

    `recent_count` counts the activities uploaded at or after `recent_from`.
    """
    return archived.groupBy("month_label").agg(
        F.count("*").alias("activity_count"),
        F.count_if(F.col("uploaded_at") >= recent_from).alias("recent_count"),
        F.count_distinct("employee_id").alias("employee_count"),
        total("duration_min").alias("total_minutes"),
    )
