"""Tests for the runs that overwrite the payroll table."""

import json
import logging
import urllib.request
from dataclasses import replace
from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest

from perkmill.plans.ingest.loads import ReadOptions
from perkmill.plans.payroll import sql
from perkmill.plans.payroll.catch_up import catch_up
from perkmill.plans.payroll.notice import (
    send_summary,
    summarize_payroll,
    webhook_sender,
)
from perkmill.plans.payroll.runs import (
    RejectedFilesError,
    refresh_payroll,
    run_monthly_payroll,
)
from perkmill.plans.payroll.subsidiaries import run_subsidiaries
from perkmill.policy import YEAR_END_POLICY
from perkmill.sources.dataset import read_tables
from perkmill.sources.tables import ParquetTable
from tests.support import (
    Stop,
    assert_matches_sql,
    make_df,
    collect_sorted,
    table,
    write_file,
)

POLICY = replace(YEAR_END_POLICY, bonus_rate=Decimal("0.1"), min_activities=2)


@pytest.fixture
def folders(tmp_path):
    header = "ID salarié;Salaire brut;Moyen de déplacement;distance_domicile_travail_km"
    hr_dir = write_file(
        tmp_path / "hr",
        "a.csv",
        header,
        "EXT1;1000;velo;3",
        "2;2000;Bus;3",
        encoding="latin-1",
    )
    write_file(
        tmp_path / "log", "a.csv", "ID salarié,Type d'activité", "ext1,Yoga", "2,NA"
    )
    write_file(tmp_path / "log", "b.csv", "Type d'activité,ID salarié", "Yoga,Ext1")
    return hr_dir, write_file(tmp_path / "log", "refused.csv", "ID salarié", "2", "2")


@pytest.fixture
def target(tmp_path):
    return ParquetTable(str(tmp_path / "payroll"))


def test_monthly_run_overwrites_table_and_sends_summary(spark, folders, target):
    target.replace(spark.range(9))
    sender = Mock()
    result = run_monthly_payroll(spark, *folders, target, POLICY, sender=sender)
    assert collect_sorted(target.read(spark)) == [
        ("2", 2000, 0, False, False, 0, 2000),
        ("ext1", 1000, 2, True, True, 100, 1100),
    ]
    assert (result.hr_rows, result.activity_rows, *result.summary[:3]) == (
        2,
        3,
        2,
        1,
        100,
    )
    assert collect_sorted(result.refused_files) == [
        ("refused.csv", "missing_column", ["type_d_activit_"], ["id_salari_"])
    ]
    assert json.loads(*sender.call_args.args) == {"text": result.summary.message}


def test_missing_folder_or_strict_rejection_fails_before_write(spark, folders):
    mock_target = Mock()
    with pytest.raises(FileNotFoundError):
        run_monthly_payroll(
            spark, folders[0], f"{folders[1]}/absent", mock_target, POLICY
        )
    with pytest.raises(RejectedFilesError):
        run_monthly_payroll(spark, *folders, mock_target, POLICY, strict=True)
    mock_target.replace.assert_not_called()


@pytest.mark.parametrize("sender", [None, Mock(side_effect=OSError("secret address"))])
def test_undelivered_notification_only_logs_warning(spark, caplog, sender):
    summary = summarize_payroll(make_df(spark, "bonus_amount decimal(18,2)", []))
    with caplog.at_level(logging.WARNING):
        assert send_summary(summary, sender).bonus_total_text == "0.00 €"
    assert "not sent" in caplog.text
    assert "secret" not in caplog.text


def test_webhook_posts_notification_as_json(monkeypatch):
    monkeypatch.setattr(urllib.request, "urlopen", urlopen := Mock())
    webhook_sender("https://chat.invalid/hook")('{"text": "1 €"}')
    (request,) = urlopen.call_args.args
    assert (request.get_method(), request.data.decode()) == ("POST", '{"text": "1 €"}')
    assert request.get_header("Content-type") == "application/json"


def test_backfill_resumes_after_crash_and_publishes_latest_run(
    spark, odd_folder, tmp_path, target
):
    def run_backfill(target, first_month):
        return catch_up(
            *read_tables(spark, odd_folder, "employees", "hr_changes", "activities"),
            first_month=first_month,
            last_month=date(2025, 1, 1),
            target=target,
            log_folder=str(tmp_path / "runs"),
            policy=YEAR_END_POLICY,
            sender=sender,
        )

    sender = Mock()
    with pytest.raises(Stop):
        run_backfill(Mock(replace=Mock(side_effect=[None, Stop])), date(2024, 3, 1))
    target_spy = Mock(wraps=target)
    run_backfill(target_spy, date(2024, 3, 1))
    run_backfill(target_spy, date(2024, 2, 1))
    run_log = run_backfill(target_spy, date(2024, 2, 1))
    target_spy.replace.assert_called_once()
    assert sender.call_count == 12
    assert "Payroll run 2024-02-15 finished" in sender.call_args.args[0]
    assert_matches_sql(run_log, sql.RUN_LOG, odd_folder)
    metric_cols = ("employee_count", "bonus_count", "bonus_total")
    last_run = collect_sorted(run_log, "run_at", *metric_cols)[-1]
    assert collect_sorted(summarize_payroll(target.read(spark)), *metric_cols) == [
        last_run[1:]
    ]


@pytest.mark.parametrize("name", ["rh.csv", "_rh.csv"])
def test_empty_or_hidden_file_fails_strict_run_before_write(
    spark, tmp_path, folders, name
):
    mock_target = Mock()
    lines = ["made up"] * name.startswith("_")
    with pytest.raises(RejectedFilesError):
        hr_dir = write_file(tmp_path / "only", name, *lines)
        run_monthly_payroll(spark, hr_dir, folders[1], mock_target, POLICY, strict=True)
    mock_target.replace.assert_not_called()


def test_refresh_sends_notification(spark, target):
    data = {"employees": [{"employee_id": 1}], "activities": []}
    sender = Mock()
    sources = [
        Mock(read=Mock(return_value=table(spark, *source))) for source in data.items()
    ]
    refresh_payroll(spark, *sources, target, POLICY, sender)
    assert "1 employees, 0 bonuses" in sender.call_args.args[0]


def test_each_subsidiary_is_published_or_retains_rows_after_crash(
    spark, tmp_path, target
):
    header = "ID salarié;Salaire brut;Moyen de déplacement"
    activity_lines = (
        "ID salarié,Type d'activité",
        '7,VTT 26"',
        "07,Yoga",
        "7,#N/A",
        "x07,Yoga",
    )
    activity_dir = write_file(tmp_path / "log", "a.csv", *activity_lines)
    sender = Mock()

    def run_month(month, files, target=target):
        for name, lines in files.items():
            hr_dir = write_file(tmp_path / month, name, *lines, encoding="latin-1")
        options = {
            "reading": ReadOptions(("#N/A",), numeric_ids=True),
            "sender": sender,
        }
        return run_subsidiaries(
            spark,
            hr_dir,
            activity_dir,
            target,
            POLICY,
            run_folder=str(tmp_path / "runs"),
            **options,
        )

    def truncate_and_crash(df, stored):
        target.replace(df.limit(0))
        raise Stop

    may_files = dict.fromkeys("abcde", (header, "007 ;1000;velo"))
    with pytest.raises(Stop):
        run_month("may", may_files, Mock(wraps=target, replace=truncate_and_crash))
    june_files = {
        "a": (header, "7;500;velo", "8;#N/A;velo"),
        "b": (),
        "c": ("x", "1"),
        "d": (header,),
    }
    assert collect_sorted(run_month("june", june_files | {"_e": may_files["e"]})) == [
        ("_e", "refused", *[None] * 5),
        ("a", "published", 2, 2, 1, 1, 50),
        ("b", "empty", *[None] * 5),
        ("c", "refused", *[None] * 5),
        ("d", "published", 0, 0, 0, 0, 0),
    ]
    assert collect_sorted(
        target.read(spark), "subsidiary", "employee_id", "bonus_amount"
    ) == [
        *(("a", "7", 50), ("a", "8", None)),
        *((name, "7", 100) for name in "bce"),
    ]
    verdicts = spark.read.parquet(str(tmp_path / "runs" / "verdicts")).filter(
        "feed = 'hr'"
    )
    assert collect_sorted(
        verdicts.filter("verdict != 'accepted'"), "file_name", "verdict"
    ) == [
        ("_e", "hidden_name"),
        ("b", "empty"),
        ("c", "missing_column"),
    ]
    assert sender.call_count == 2
