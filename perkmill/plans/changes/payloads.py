"""JSON payload parsing for the tracker's change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.evaluation import evaluate_once
from perkmill.functions.parsing import (
    json_date,
    json_integer,
    json_number,
    parse_json_object,
    json_text,
)
from perkmill.plans.changes.history import is_delete

PAYLOAD_FIELD_PARSERS = {
    "activity_date": json_date,
    "activity_type": json_text,
    "duration_min": json_integer,
    "distance_km": json_number,
    "calories_kcal": json_integer,
    "description": json_text,
}


def is_rejected() -> Column:
    """Return whether a change was rejected because its payload could not be parsed."""
    return F.col("status") == "rejected"


def parse_changes(changes: DataFrame) -> DataFrame:
    """Parse each change's payload into typed columns and add a `status`.

    The status is `delete`, `rejected` (the payload is not a complete JSON object), or `parsed`.
    Missing or wrongly typed fields become null without affecting the other fields. Only rejected
    changes keep their raw `payload`.
    """
    fields = F.col("members")
    status = (
        F.when(is_delete(), "delete")
        .when(fields.isNull(), "rejected")
        .otherwise("parsed")
    )
    parsed = F.when(
        ~is_delete(), parse_json_object(F.col("payload"), PAYLOAD_FIELD_PARSERS)
    )
    return (
        changes.withColumn("members", evaluate_once(parsed))
        .withColumn("status", status)
        .withColumns(
            {
                name: parser(fields[name])
                for name, parser in PAYLOAD_FIELD_PARSERS.items()
            }
        )
        .withColumn("payload", F.when(is_rejected(), F.col("payload")))
        .drop("members")
    )
