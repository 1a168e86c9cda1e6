"""Payroll run summaries and notifications."""

import json
import logging
import urllib.request
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from perkmill.functions.money import MONEY_TOTAL_TYPE, format_euros, total

log = logging.getLogger(__name__)

# Takes the notification payload as a JSON string and raises if delivery fails.
Sender = Callable[[str], None]


def bonus_aggregates() -> list[Column]:
    """Return the bonus count and total aggregates. Zero bonuses are not counted, even if eligible."""
    return [
        F.count_if(F.col("bonus_amount") > 0).alias("bonus_count"),
        total("bonus_amount", MONEY_TOTAL_TYPE).alias("bonus_total"),
    ]


def summarize_payroll(payroll: DataFrame) -> DataFrame:
    """Return one row with the headcount, bonus count, bonus total and notification message."""
    return with_message(
        payroll.agg(F.count("*").alias("employee_count"), *bonus_aggregates())
    )


def with_message(run_metrics: DataFrame, run_name: Column | None = None) -> DataFrame:
    """Add the formatted bonus total and notification message to each row of run metrics."""
    run_label = F.lit("run") if run_name is None else F.concat(F.lit("run "), run_name)
    message = F.format_string(
        "Payroll %s finished: %s employees, %s bonuses granted, %s in total.",
        run_label,
        "employee_count",
        "bonus_count",
        "bonus_total_text",
    )
    formatted_metrics = run_metrics.withColumn(
        "bonus_total_text", format_euros(F.col("bonus_total"))
    )
    return formatted_metrics.withColumn("message", message)


def send_summary(summary: DataFrame, sender: Sender | None) -> Row:
    """Collect the summary row, send its message with `send_notification` and return the row."""
    summary_row = summary.first()
    send_notification(summary_row.message, sender)
    return summary_row


def send_notification(message: str, sender: Sender | None) -> None:
    """Send the JSON payload `{"text": message}` through `sender`.

    Payroll is already published at this point, so a missing or failing sender only logs a warning.
    """
    log.info("%s", message)
    if sender is None:
        log.warning("No sender is set; the payroll notice was not sent")
        return
    try:
        sender(json.dumps({"text": message}, ensure_ascii=False))
    except Exception as error:
        log.warning("The payroll notice was not sent: %s", type(error).__name__)


def webhook_sender(url: str, timeout_seconds: float = 10) -> Sender:
    """Return a sender that posts the notification to a chat webhook."""

    def post(payload: str) -> None:
        request = urllib.request.Request(
            url, payload.encode(), {"Content-Type": "application/json"}
        )
        urllib.request.urlopen(request, timeout=timeout_seconds).close()

    return post
