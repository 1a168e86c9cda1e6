"""Export the activity log as CSV input files for a payroll run."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.plans.ingest.feeds import ACTIVITY_HEADERS
from perkmill.sources import schemas
from perkmill.sources.csv_export import read_csv, write_csv

log = logging.getLogger(__name__)


def export_activities(activities: DataFrame, export_dir: str) -> int:
    """Write all activities to `export_dir`, overwriting any prior export; return the row count."""
    columns = [F.col(name).alias(header) for name, header in ACTIVITY_HEADERS.items()]
    row_count = write_csv(activities.select(*columns), export_dir)
    log.info("Exported %d activities to %s", row_count, export_dir)
    return row_count


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export with the activity schema. Only empty fields are null; `NA` stays a string."""
    return read_csv(spark, export_dir, schemas.ACTIVITY)
