"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from perkmill.catalog import discover_queries
from perkmill.operators.joins import with_counts
from perkmill.operators.versions import get_latest_records
from perkmill.session import settings
from tests.support import data_folder, executed_plan

QUERIES = discover_queries()
# Simulate a large workload: disable auto-broadcast and lower the skew threshold to a few kilobytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_query_plan(spark, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return executed_plan(QUERIES[name](spark, data_folder("sf0.001")))


def test_payroll_prunes_activity_columns_and_aggregates_before_join(spark):
    plan = get_query_plan(spark, "payroll")
    assert "ReadSchema: struct<employee_id:bigint,activity_type:string>" in plan
    assert plan.index("Join") < plan.index("partial_count")


def test_cost_report_pushes_date_filter_down_to_scan(spark):
    plan = get_query_plan(spark, "unstored_cost_report")
    assert "GreaterThanOrEqual(activity_date,2024-01-31)" in plan
    assert "ReadSchema: struct<employee_id:bigint,activity_date:date>" in plan


def test_all_policies_share_one_activity_scan(spark):
    assert (
        get_query_plan(spark, "cost_report_by_policy").count("activities.parquet") == 1
    )


def test_leaderboard_applies_group_limit_before_shuffle_and_prunes_description(spark):
    plan = get_query_plan(spark, "site_leaderboard")
    assert re.search(r"WindowGroupLimit.*Partial", plan)
    assert "description" not in plan


@pytest.mark.parametrize("hot_key", [0, None])
def test_skewed_join_key_is_split_across_tasks(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    df = spark.range(240_000, numPartitions=16).withColumn("key", key)
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined = with_counts(df, df, "key", rows=F.count("*"))
        stats = joined.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("id"), F.max("rows")
        )
        partition_sizes = [row[1] for row in stats.collect()]
    assert sum(partition_sizes) == 240_000
    assert max(partition_sizes) < 24_000


def test_get_latest_records_aggregates_before_shuffle(spark):
    df = spark.range(9).withColumns(
        {"key": F.col("id") % 2, "text": F.col("id").cast("string")}
    )
    plan = executed_plan(get_latest_records(df, ["key"], "id"))
    assert plan.index("Exchange") < plan.index("partial_max_by")
    assert "Window" not in plan
