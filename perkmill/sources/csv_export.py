"""Read and write CSV exports that round-trip values unchanged."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perkmill.sources.filesystem import require_replaceable

# Multiline CSV files are not splittable (one task per file), so keep them small.
RECORDS_PER_FILE = 1_000_000
# Spark's defaults would trim whitespace, escape with backslashes and write empty strings as "".
_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str) -> int:
    """Overwrite an export with UTF-8 CSV files, each with a header, and return the row count."""
    require_replaceable(df.sparkSession, folder)
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write.mode("overwrite")
    writer.options(**_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(folder)
    return observation.get["rows"]


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a `write_csv` export, matching columns by position. Empty fields are read as null."""
    return spark.read.options(**_OPTIONS).csv(
        folder, schema, multiLine=True, mode="FAILFAST"
    )
