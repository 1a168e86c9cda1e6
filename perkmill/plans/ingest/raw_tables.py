"""Standardize column names in raw tables that may still use their French source headers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from perkmill.operators.columns import rename_by_header, require_columns
from perkmill.plans.ingest.feeds import ACTIVITY_FEED, build_hr_feed
from perkmill.policy import Policy
from perkmill.sources.csv_feeds import Feed


def conform_employees(
    raw_df: DataFrame, required: Iterable[str], policy: Policy
) -> DataFrame:
    """Rename raw HR columns to their canonical names and check for required columns."""
    return require_columns(
        _rename_feed_columns(raw_df, build_hr_feed(policy)), required, "The HR table"
    )


def conform_activities(raw_df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Rename raw activity columns to their canonical names and check for required columns."""
    return require_columns(
        _rename_feed_columns(raw_df, ACTIVITY_FEED), required, "The activity table"
    )


def _rename_feed_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    missing_fields = [
        field for field in feed.fields if field.name not in raw_df.columns
    ]
    rename_map = {
        header: field.name for field in missing_fields for header in field.headers
    }
    return (
        rename_by_header(raw_df, feed.clean_header, rename_map)
        if rename_map
        else raw_df
    )
