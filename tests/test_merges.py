"""Tests for incremental merges with late, replayed and partially written batches."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from perkmill.plans.changes import sql
from perkmill.plans.changes.archive import ActivityArchive
from perkmill.plans.changes.merges import ActivityTable, MonthlyCounts, StaffTable
from perkmill.sources.dataset import read_tables
from perkmill.sources.incremental import BatchLog
from tests.support import (
    Stop,
    assert_matches_sql,
    executed_plan,
    collect_sorted,
    table,
    utc,
)


def hr_changes(spark, *changes):
    columns = ("change_id", "employee_id", "op", "gross_salary")
    rows = [
        dict(zip(columns, (*change, Decimal(change[0])), strict=True))
        for change in changes
    ]
    return table(spark, "hr_changes", rows)


def uploads(spark, *rows):
    """Build an activities DataFrame from (activity ID, month in 2024, December upload day) tuples."""
    records = [
        {
            "activity_id": activity_id,
            "employee_id": 1,
            "activity_date": month and date(2024, month, 9),
            "uploaded_at": utc(2024, 12, day),
        }
        for activity_id, month, day in rows
    ]
    return table(spark, "activities", records)


@pytest.mark.parametrize("rewrite_every", [1, 16])
def test_stale_change_does_not_overwrite_newer_update_or_delete(
    spark, tmp_path, rewrite_every
):
    staff = StaffTable(spark, str(tmp_path))
    staff.rewrite_every = rewrite_every
    staff.initialize(
        table(spark, "employees", [{"employee_id": n} for n in (1, 1, 2, 3, 3, None)])
    )
    staff.merge(hr_changes(spark, (20, 1, "u"), (21, 2, "d")), "newer")
    staff.merge(hr_changes(spark, (10, 1, "d"), (11, 2, "u"), (12, 4, "c")), "older")
    staff.merge(hr_changes(spark, (20, 1, "u"), (21, 2, "d")), "newer-again")
    for folder in staff.superseded():
        for file in Path(folder).glob("*.parquet"):
            file.write_bytes(b"no longer readable")
    assert collect_sorted(
        staff.read(), "employee_id", "gross_salary", "last_change_id"
    ) == [
        (None, None, None),
        (1, 20, 20),
        (3, None, None),
        (3, None, None),
        (4, 12, 12),
    ]
    assert len(staff.superseded()) == (3 if rewrite_every == 1 else 0)


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.append(spark.range(1), "first")
    failing_expr = F.when(F.col("id") == 2, F.raise_error("stopped")).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException, match="stopped"):
        log.append(spark.range(1, 3).select(failing_expr.alias("id")), "second")
    assert (log.labels(), collect_sorted(log.read())) == (["first"], [(0,)])
    for _ in range(2):
        BatchLog(spark, str(tmp_path), "id bigint").append(spark.range(1, 3), "second")
    assert (log.labels(), collect_sorted(log.read())) == (
        ["first", "second"],
        [(0,), (1,), (2,)],
    )
    with pytest.raises(ValueError, match="batch name"):
        log.append(spark.range(1), "../elsewhere")


def test_interrupted_merge_completes_on_restart(
    spark, tmp_path, odd_folder, monkeypatch
):
    activities, changes = read_tables(
        spark, odd_folder, "activities", "activity_changes"
    )
    failing_table = ActivityTable(spark, str(tmp_path))
    failing_table.initialize(activities)
    monkeypatch.setattr(failing_table, "upsert", Stop.now)
    with pytest.raises(Stop):
        failing_table.merge(changes, "february")
    assert (
        failing_table.read().count()
        == activities.select("activity_id").distinct().count()
    )
    restarted_table = ActivityTable(spark, str(tmp_path))
    restarted_table.initialize(activities)
    restarted_table.merge(changes, "february")
    assert_matches_sql(restarted_table.read(), sql.MERGED_ACTIVITIES, odd_folder)
    rejected_sql = f"""
        SELECT DISTINCT * FROM activity_changes WHERE change_id IN (
            SELECT change_id FROM ({sql.PARSED_ACTIVITY_CHANGES}) WHERE status = 'rejected')"""
    assert_matches_sql(restarted_table.rejected.read(), rejected_sql, odd_folder)


def test_replayed_load_is_counted_once_after_compaction(spark, tmp_path):
    counts = MonthlyCounts(spark, str(tmp_path))
    counts.rewrite_every = 2
    for load_id, month in ((1, 1), (2, 2), (1, 1), (3, 1), (3, 1)):
        counts.add_load(uploads(spark, ("a", month, 1)), load_id)
    assert counts.labels() == ["load-1", "load-2", "load-3"]
    assert collect_sorted(
        counts.read(), "activity_month", "row_count", "last_load"
    ) == [
        (date(2024, 1, 1), 2, 3),
        (date(2024, 2, 1), 1, 2),
    ]


FIRST_LOAD = [
    ("stays", 1, 5),
    ("moves", 2, 5),
    ("neighbour", 3, 5),
    ("undated", None, 5),
]
SECOND_LOAD = [("moves", 3, 6), ("new", 4, 6), ("stays", 7, 4)]
ARCHIVED = [
    ("2024-01", "stays"),
    ("2024-03", "moves"),
    ("2024-03", "neighbour"),
    ("2024-04", "new"),
    ("undated", "undated"),
]


@pytest.fixture
def archive(spark, tmp_path):
    seeded_archive = ActivityArchive(spark, str(tmp_path))
    seeded_archive.load(uploads(spark, *FIRST_LOAD), "first")
    return seeded_archive


def test_load_moves_activities_and_overwrites_only_affected_partitions(spark, archive):
    january_partition = Path(archive.months_folder, "month_label=2024-01")
    original_files = set(january_partition.iterdir())
    for rows, label in (
        (SECOND_LOAD, "second"),
        (SECOND_LOAD, "second"),
        (FIRST_LOAD, "again"),
    ):
        archive.load(uploads(spark, *rows), label)
    archived_df = spark.read.parquet(archive.months_folder)
    assert collect_sorted(archived_df, "month_label", "activity_id") == ARCHIVED
    assert set(january_partition.iterdir()) == original_files
    assert not any((january_partition.parents[1] / "stages").iterdir())
    assert collect_sorted(archive.loads.read_batch("second")) == [
        ("2024-02", 0),
        ("2024-03", 2),
        ("2024-04", 1),
    ]


def test_interrupted_partition_overwrite_recovers_without_data_loss(
    spark, tmp_path, archive
):
    def partially_overwrite_and_crash(df):
        ActivityArchive._replace_months(archive, df.filter("activity_id = 'moves'"))
        raise Stop

    archive._replace_months = partially_overwrite_and_crash
    with pytest.raises(Stop):
        archive.load(uploads(spark, *SECOND_LOAD), "second")
    restarted_archive = ActivityArchive(spark, str(tmp_path))
    restarted_archive.load(uploads(spark, *SECOND_LOAD), "second")
    assert (
        collect_sorted(restarted_archive.read(), "month_label", "activity_id")
        == ARCHIVED
    )


def test_reading_recent_months_prunes_partitions(archive):
    recent_df = archive.read(since=date(2024, 2, 10))
    assert collect_sorted(recent_df, "activity_id") == [("neighbour",)]
    assert (
        ">= 2024-02"
        in executed_plan(recent_df).split("PartitionFilters")[1].split("]")[0]
    )
