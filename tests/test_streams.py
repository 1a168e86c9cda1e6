"""Streams that are stopped, restarted and fed in other batches and orders."""

import logging
import os
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from perkmill.plans.changes.sql import PARSED_ACTIVITY_CHANGES
from perkmill.policy import YEAR_END_POLICY
from perkmill.sources.dataset import read_table, read_tables
from perkmill.sources.incremental import BatchLog
from perkmill.sources.tables import ParquetTable
from perkmill.streaming import sql
from perkmill.streaming.alerts import WellnessAlerts
from perkmill.streaming.bursts import UploadBursts
from perkmill.streaming.change_feeds import BonusState, ChangeIngest, RetractingCounts
from perkmill.streaming.claim_evidence import ClaimEvidence
from perkmill.streaming.file_counts import FileCounts
from perkmill.streaming.live_payroll import LivePayroll
from perkmill.streaming.queries import TIME_COLUMNS
from perkmill.streaming.replay import replay_files, replay_logs
from perkmill.streaming.site_costs import SiteCosts
from perkmill.streaming.weekly_totals import WeeklyTotals
from tests.support import (
    Stop,
    assert_matches_sql,
    metered,
    collect_sorted,
    table,
    utc,
    write_file,
)

# Each job's expected result, the logs it reads and the tables it starts from.
JOBS = {
    ChangeIngest: (PARSED_ACTIVITY_CHANGES, ["activity_changes"], None),
    BonusState: (sql.BONUS_STATE, ["hr_changes"], None),
    RetractingCounts: (
        sql.COUNTS_AFTER_RETRACTIONS,
        ["activity_changes"],
        "activities",
    ),
    FileCounts: (sql.FILE_COUNTS, [], None),
    SiteCosts: (sql.SITE_COSTS, ["activities"], "employees"),
    WeeklyTotals: (sql.WEEKLY_TOTALS, ["activities"], None),
    ClaimEvidence: (sql.CLAIM_EVIDENCE, ["hr_changes", "activities"], None),
    WellnessAlerts: (sql.WELLNESS_ALERTS, ["activities"], None),
    UploadBursts: (sql.UPLOAD_BURSTS, ["activities"], None),
    LivePayroll: (
        sql.LIVE_PAYROLL,
        ["hr_changes", "activity_changes"],
        "employees activities",
    ),
}
ORDER_SENSITIVE_JOBS = (WellnessAlerts, UploadBursts)


def crash_after_every_write(job):
    """Make the job fail right after each write and start again; returns the list of its stops."""
    stops = []

    def then_stop(write):
        def write_and_stop(*arguments):
            write(*arguments)
            stops.append(arguments)
            raise Stop

        return write_and_stop

    for stored in vars(job).values():
        if isinstance(stored, BatchLog):
            stored._write, stored.rewrite_every = then_stop(stored._write), 2

    def keep_restarting(*streams):
        while True:
            before = len(stops)
            with suppress(StreamingQueryException):
                return type(job).catch_up(job, *streams)
            assert len(stops) > before, "the stream failed by itself"

    job.catch_up = keep_restarting
    return stops


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
def test_stops_and_arrival_order_do_not_change_the_result(
    spark, odd_folder, tmp_path, with_its_siblings, kind
):
    def log(name, in_order):
        rows = read_table(spark, odd_folder, name)
        scattered = F.hash(F.col("_metadata.row_index"))
        arrival = F.col(TIME_COLUMNS[name]) if in_order else scattered
        return rows.withColumn("arrival", arrival), "arrival"

    def check(kind):
        expected, logs, start = JOBS[kind]
        job = kind(spark, str(tmp_path / kind.__name__), YEAR_END_POLICY)
        if start:
            job.initialize(*read_tables(spark, odd_folder, *start.split()))
        stops = crash_after_every_write(job)
        if logs:
            replay_logs(
                job,
                *(log(name, kind in ORDER_SENSITIVE_JOBS) for name in logs),
                batches=2,
            )
        else:
            replay_files(
                job, read_table(spark, odd_folder, "activity_csv_records"), batches=2
            )
        assert len(stops) >= 2
        if kind is UploadBursts:
            with pytest.raises(Stop):
                job.end()
            job.end()
        assert_matches_sql(job.result(), expected, odd_folder)

    with_its_siblings(check)


@pytest.fixture
def feed(spark, tmp_path):
    """Let uploads, given as (activity, minutes after noon on 1 June 2024), arrive for a job."""

    def arrive(job, *uploads, day=date(2024, 6, 1)):
        noon = utc(2024, 6, 1, 12)
        rows = [
            (name, 1, day, "Yoga", 30, None, 99, "text", noon + timedelta(minutes=at))
            for name, at in uploads
        ]
        table(spark, "activities", rows).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        job.catch_up(*job.watch(str(tmp_path / "inbox")))

    return arrive


LOW_THRESHOLD_POLICY = replace(YEAR_END_POLICY, min_activities=2, budget=Decimal(1000))


def test_a_notice_goes_out_when_it_falls_due_and_never_again(spark, tmp_path, feed):
    job = WellnessAlerts(spark, str(tmp_path / "job"), LOW_THRESHOLD_POLICY)
    feed(job, ("a", 0), ("a", 1))
    assert job.outbox.read().isEmpty()
    feed(job, ("a", 2), ("c", 3), ("b", 3))
    feed(job, ("d", 4), ("e", 5))
    notice = (1, 2024, "b", utc(2024, 6, 1, 12, 3))
    assert (
        collect_sorted(job.outbox.read_batch("1"))
        == collect_sorted(job.result())
        == [notice]
    )


def test_a_backfilled_job_goes_on_with_a_live_folder(spark, tmp_path, feed):
    job = WellnessAlerts(spark, str(tmp_path / "job"), LOW_THRESHOLD_POLICY)
    earlier = ("a", 1, date(2024, 5, 1), *[None] * 5, utc(2024, 5, 1))
    replay_logs(job, (table(spark, "activities", [earlier]), "uploaded_at"))
    feed(job, ("b", 0))
    assert collect_sorted(job.result(), "activity_id") == [("b",)]


def test_a_job_that_keeps_running_follows_each_arrival(spark, tmp_path):
    job = BonusState(spark, str(tmp_path / "job"), YEAR_END_POLICY)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    running = job.start(*job.watch(str(inbox)), processingTime="100 milliseconds")
    try:
        for change_id, op, expected in ((1, "c", [(7, 1)]), (3, "d", []), (2, "u", [])):
            change = {"change_id": change_id, "employee_id": 7, "op": op}
            table(spark, "hr_changes", [change]).write.parquet(str(tmp_path / op))
            (tmp_path / op).rename(inbox / op)
            running.processAllAvailable()
            assert (
                collect_sorted(job.result(), "employee_id", "last_change_id")
                == expected
            )
    finally:
        running.stop()


def test_the_budget_is_checked_after_each_batch(spark, tmp_path, feed, caplog):
    job = SiteCosts(spark, str(tmp_path / "job"), LOW_THRESHOLD_POLICY)
    employees = table(spark, "employees", [{"employee_id": 1, "site_id": 7}])
    job.initialize(employees)
    with caplog.at_level(logging.WARNING):
        feed(job, ("a", 0))
        feed(job, ("b", 1))
    assert collect_sorted(job.budget_checks.read()) == [
        ("0", 0, False),
        ("1", 1250, True),
    ]
    assert caplog.text.count("over budget") == 1
    next_day = replace(LOW_THRESHOLD_POLICY, as_of=date(2025, 2, 1))
    with pytest.raises(ValueError, match="another reporting day"):
        SiteCosts(spark, str(tmp_path / "job"), next_day).initialize(employees)


def test_with_a_threshold_of_zero_everyone_has_the_days_once(spark, tmp_path, feed):
    job = SiteCosts(
        spark, str(tmp_path / "job"), replace(YEAR_END_POLICY, min_activities=0)
    )
    job.initialize(table(spark, "employees", [{"employee_id": 1}, {"employee_id": 2}]))
    feed(job, ("a", 0))
    assert collect_sorted(job.result(), "employee_count", "wellness_count") == [(2, 2)]


def test_late_uploads_are_stored_whole_and_once(spark, tmp_path, feed):
    job = WeeklyTotals(spark, str(tmp_path / "job"), YEAR_END_POLICY)
    feed(job, ("just in time", 0), day=date(2024, 5, 13))
    for _ in range(2):
        feed(job, ("late", 0), day=date(2024, 5, 12))
    assert collect_sorted(job.late_rows.read()) == [
        (
            "late",
            1,
            date(2024, 5, 12),
            "Yoga",
            30,
            None,
            99,
            "text",
            utc(2024, 6, 1, 12),
        )
    ]


def test_a_sitting_spans_batches_and_ends_after_exactly_ten_minutes(
    spark, tmp_path, feed, caplog
):
    job = UploadBursts(spark, str(tmp_path / "job"), LOW_THRESHOLD_POLICY)
    feed(job, ("a", 0))
    feed(job, ("b", 9), ("alone", 19), ("c", 300), ("d", 300))
    first = (1, utc(2024, 6, 1, 12), utc(2024, 6, 1, 12, 9), 2, 0)
    assert collect_sorted(job.result()) == [first]
    feed(job, ("hours out of order", 100))
    assert "1 rows came too far out of order" in caplog.text
    assert collect_sorted(job.late_rows.read()) == [
        (1, date(2024, 6, 1), utc(2024, 6, 1, 13, 40))
    ]
    job.end()
    assert collect_sorted(job.result()) == [
        first,
        (1, utc(2024, 6, 1, 17), utc(2024, 6, 1, 17), 2, 0),
    ]
    with pytest.raises(ValueError, match="has ended"):
        feed(job, ("e", 301))


def test_files_are_taken_in_as_they_arrive_whatever_their_name_or_age(spark, tmp_path):
    job = FileCounts(spark, str(tmp_path / "job"), LOW_THRESHOLD_POLICY)
    inbox = write_file(
        tmp_path / "inbox", "a [1] 5%.csv", "ID salarié,Type d'activité", "X,Yoga"
    )
    job.catch_up(*job.watch(inbox))
    write_file(
        tmp_path / "inbox", "{b}*.csv", "Type d'activité,ID salarié", "Yoga,x", ",y"
    )
    write_file(
        tmp_path / "inbox", "{b}long.csv", "Type d'activité,ID salarié", "Yoga,x,"
    )
    os.utime(tmp_path / "inbox" / "{b}*.csv", (1e9, 1e9))
    job.catch_up(*job.watch(inbox))
    assert collect_sorted(job.result()) == [("x", 2, 2, True), ("y", 0, 1, False)]
    assert collect_sorted(job.refused.read(), "file_name", "verdict") == [
        ("{b}long.csv", "long_record")
    ]


def test_a_backlog_of_files_is_worked_off_in_several_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("perkmill.streaming.file_counts.FILES_PER_BATCH", 2)
    job = FileCounts(spark, str(tmp_path / "job"), LOW_THRESHOLD_POLICY)
    for name in "abc":
        inbox = write_file(
            tmp_path / "inbox", name, "ID salarié,Type d'activité", "1,Yoga"
        )
    job.catch_up(*job.watch(inbox))
    assert (job.counts.labels(), collect_sorted(job.result())) == (
        ["0", "1"],
        [("1", 3, 3, True)],
    )


def test_a_sitting_before_1970_is_reported(spark, tmp_path, feed):
    job = UploadBursts(spark, str(tmp_path / "job"), YEAR_END_POLICY)
    start = (utc(1969, 12, 31, 23, 30) - utc(2024, 6, 1, 12)) // timedelta(minutes=1)
    feed(job, *(("a", start + minute) for minute in range(20)))
    job.end()
    sitting = (1, utc(1969, 12, 31, 23, 30), utc(1969, 12, 31, 23, 49), 20, 0)
    assert collect_sorted(job.result()) == [sitting]


def test_live_payroll_publishes_and_announces_each_batch(spark, tmp_path):
    target = ParquetTable(str(tmp_path / "payroll"))
    sender = Mock(side_effect=[None, OSError])
    job = LivePayroll(
        spark, str(tmp_path / "job"), LOW_THRESHOLD_POLICY, target, sender
    )
    rider = {"gross_salary": Decimal(100), "commute_mode": "velo", "commute_km": 1.0}
    owners = {"a": 1, "b": 1, "c": 2}
    logged = [
        (name, owners[name], None, "Yoga", *[None] * 4, utc(2024, 1, 1))
        for name in owners
    ]
    job.initialize(
        table(spark, "employees", [{"employee_id": 1, **rider}] * 2),
        table(spark, "activities", logged),
    )

    def after(label, hr_changes, activity_changes):
        changes = table(spark, "activity_changes", activity_changes)
        job.apply(job.prepare(table(spark, "hr_changes", hr_changes), changes), label)
        return collect_sorted(
            target.read(spark), "employee_id", "activity_count", "wellness_eligible"
        )

    assert (
        collect_sorted(target.read(spark), "activity_count", "new_salary")
        == [(2, 105)] * 2
    )
    hire = {"change_id": 5, "employee_id": 2, "op": "c", **rider}
    moved = (1, "a", 2, "u", None, '{"activity_type": ""}')
    broken = (2, "b", 2, "u", None, "{")
    assert after("0", [hire], [moved, broken]) == [
        (1, 1, False),
        (1, 1, False),
        (2, 2, True),
    ]
    deletes = [
        {"change_id": number, "employee_id": number, "op": "d"} for number in (1, 2)
    ]
    assert after("1", deletes, [(3, "c", 2, "u", None, "{}")]) == [(2, 1, False)]
    assert collect_sorted(job.rejected.read()) == [broken]
    assert "3 employees, 3 bonuses granted, 15.00 €" in sender.call_args_list[0].args[0]
    assert collect_sorted(job.totals.read()) == [(1, 1, 5)]


@pytest.mark.parametrize(
    "kind",
    [WellnessAlerts, RetractingCounts, SiteCosts, ClaimEvidence, LivePayroll],
    ids=lambda kind: kind.__name__,
)
def test_a_small_batch_reads_a_few_pages_of_a_large_history(spark, tmp_path, kind):
    def events(people):
        at = "timestamp'2024-06-01 12:00:00Z'"
        return spark.range(people).selectExpr(
            *(
                "id AS employee_id",
                "string(id) AS activity_id",
                f"id - {people} AS change_id",
            ),
            *(
                f"{at} AS uploaded_at",
                f"{at} AS changed_at",
                "date'2024-06-01' AS activity_date",
            ),
            *(
                "'u' AS op",
                "'Vélo' AS activity_type",
                "'Marche/running' AS commute_mode",
            ),
            *(
                "1 AS site_id",
                "1 AS gross_salary",
                "1.0 AS commute_km",
                "'{}' AS payload",
            ),
        )

    def take_in(rows, label):
        hr_changes = [rows.drop("activity_id")] * (len(job.sources) - 1)
        job.apply(job.prepare(*hr_changes, rows), label)

    history = events(100_000)
    job = kind(spark, str(tmp_path), replace(YEAR_END_POLICY, min_activities=1))
    if start := JOBS[kind][2]:
        job.initialize(*[history] * len(start.split()))
    if "activities" not in (start or ""):
        take_in(history, "history")
    with metered() as totals:
        take_in(events(2), "small")
    assert 0 < totals["Scan parquet"] < 10_000
