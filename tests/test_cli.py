"""End-to-end tests that chain CLI commands into realistic workflows."""

from pathlib import Path

import pytest

from perkmill.catalog import discover_queries
from perkmill.cli import main
from perkmill.plans.changes import sql as changes_sql
from perkmill.plans.changes.erasure import ID_COLUMNS
from perkmill.plans.costs import sql as costs_sql
from perkmill.plans.ingest import sql as ingest_sql
from perkmill.plans.payroll import sql as payroll_sql
from perkmill.sources.dataset import read_table
from perkmill.sources.filesystem import list_names
from perkmill.sources.schemas import TABLES
from perkmill.sources.scratch import shared_folder
from tests.support import (
    assert_matches_sql,
    data_folder,
    make_df,
    collect_sorted,
    write_file,
)

SOURCES = "--employees {data}/employees.parquet --activities {data}/activities.parquet"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands {data} to the test data folder and {out} to `tmp_path`."""

    def run_command(command):
        folders = {"data": data_folder("sf0.001"), "out": tmp_path}
        return main([arg.format(**folders) for arg in command.split()])

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def assert_matches(df, sql):
    assert_matches_sql(df, sql, data_folder("sf0.001"))


def test_payroll_from_archived_files_end_to_end(run, stored):
    assert run("restore --archive {data}/hr_csv_records.parquet --folder {out}/hr") == 0
    assert (
        run("restore --archive {data}/activity_csv_records.parquet --folder {out}/log")
        == 0
    )
    assert run("inspect hr --folder {out}/hr") == 1
    assert run("load hr --folder {out}/hr --target {out}/raw") == 0
    assert_matches(stored("raw"), ingest_sql.LOADED_HR_FILES)
    assert run("roster --folder {out}/hr --target {out}/roster") == 0
    assert_matches(stored("roster"), ingest_sql.HR_ROSTER)
    payroll_cmd = "payroll --hr-folder {out}/hr --activity-folder {out}/log --target {out}/payroll"
    assert run(payroll_cmd) == 0
    assert run(f"{payroll_cmd} --rate 0.5 --strict") == 1
    assert_matches(stored("payroll"), payroll_sql.PAYROLL_FROM_FILES)


def test_options_override_policy_file(run, stored, tmp_path):
    (tmp_path / "policy.toml").write_text("bonus_rate = 0\nmin_activities = 9999")
    policy_args = "--policy {out}/policy.toml --threshold 0"
    assert run(f"refresh {SOURCES} --target {{out}}/payroll {policy_args}") == 0
    outcomes = (
        stored("payroll")
        .select("wellness_eligible", "bonus_amount")
        .dropna()
        .distinct()
    )
    assert collect_sorted(outcomes) == [(True, 0)]
    assert run(f"refresh {SOURCES} --target {{out}}/usual") == 0
    assert (
        run("compare --before {out}/payroll --after {out}/usual --target {out}/changes")
        == 0
    )
    total_diff = stored("changes").groupBy().sum("difference")
    assert collect_sorted(total_diff) == collect_sorted(
        stored("usual").groupBy().sum("bonus_amount")
    )


def test_catch_up(run, stored):
    backfill_args = "--first-month 2024-02 --last-month 2025-01 --run-log {out}/runs"
    change_args = "--hr-changes {data}/hr_changes.parquet --target {out}/payroll"
    assert run(f"catch-up {SOURCES} {change_args} {backfill_args}") == 0
    assert_matches(stored("runs/*"), payroll_sql.RUN_LOG)


def test_costs_command_fails_unless_all_checks_pass(run, stored):
    output_args = "--qualified {out}/qualified --report {out}/report --as-of 2025-01-31"
    assert run(f"costs {SOURCES} {output_args} --budget 1") == 1
    assert_matches(stored("report"), costs_sql.COST_REPORT)
    assert run(f"quarantine {SOURCES} --folder {{out}}") == 0
    valid_sources = "--employees {out}/employees/outcome=valid --activities {out}/activities/outcome=valid"
    assert run(f"costs {valid_sources} {output_args}") == 0
    assert stored("report").count() == stored("employees/outcome=valid").count()


def test_replaying_batch_is_idempotent(run, stored):
    change_args = (
        "--start-from {data}/employees.parquet --changes {data}/hr_changes.parquet"
    )
    upload_args = "--uploads {data}/activities.parquet --batch 1"
    for _ in range(2):
        assert (
            run(
                f"merge hr --folder {{out}}/hr {change_args} --batch 1 --target {{out}}/staff"
            )
            == 0
        )
        assert (
            run(f"count --folder {{out}}/counts {upload_args} --target {{out}}/monthly")
            == 0
        )
        assert run(f"archive --folder {{out}}/archive {upload_args}") == 0
    assert_matches(stored("staff"), changes_sql.MERGED_STAFF)
    single_load_sql = (
        f"SELECT * REPLACE (1 AS last_load) FROM ({changes_sql.MONTHLY_COUNTS})"
    )
    assert_matches(stored("monthly"), single_load_sql)
    archived = stored("archive/months").select("activity_id")
    assert_matches(archived, "SELECT DISTINCT activity_id FROM activities")


def test_file_stream_reads_exported_activities(run, stored):
    assert (
        run("export --activities {data}/activities.parquet --folder {out}/inbox") == 0
    )
    assert (
        run(
            "stream file-counts --folder {out}/job --watch {out}/inbox --target {out}/n"
        )
        == 0
    )
    ids_sql = "SELECT DISTINCT employee_id::VARCHAR AS employee_id FROM activities"
    assert_matches(
        stored("n").select("employee_id"), f"{ids_sql} WHERE employee_id IS NOT NULL"
    )


def test_routes_use_only_paths_allowed_for_commute_mode(spark, run, stored, tmp_path):
    claims = [
        (1, "01000", "marche/running", 12.0),
        (2, "03000", "marche/running", 4.0),
        (3, "01000", "velo", 4.0),
        (4, "02000", "marche/running", 4.0),
        (5, "02000", "velo", 4.0),
        (6, "09999", "velo", 4.0),
        (7, "01000", "Bus", 4.0),
    ]
    claim_schema = (
        "employee_id int, home_address string, commute_mode string, commute_km double"
    )
    tables = {
        "staff": (f"{claim_schema}, site_id int", [(*claim, 1) for claim in claims]),
        "paths": (
            TABLES["paths"],
            [
                (1, 1, 0, 15_000, True, False, True),
                (2, 1, 2, 1, True, True, True),
                (3, 1, 0, 400_000, None, True, None),
                (4, 0, 1, 10, False, True, True),
                (5, 2, 0, -1, True, True, False),
            ],
        ),
        "homes": (
            TABLES["postcode_junctions"],
            [("01000", 1), ("02000", 2), ("03000", 0)],
        ),
        "gates": (TABLES["site_junctions"], [(1, 0)]),
    }
    for name, (schema, rows) in tables.items():
        make_df(spark, schema, rows).write.parquet(str(tmp_path / name))
    network_args = "--paths {out}/paths --homes {out}/homes --gates {out}/gates"
    assert (
        run(f"routes --employees {{out}}/staff {network_args} --target {{out}}/checked")
        == 0
    )
    assert collect_sorted(stored("checked"), "employee_id", "route_m", "verdict") == [
        (1, 15_000, "within_cap"),
        (2, 0, "within_cap"),
        (3, 400_000, "over_cap"),
        (4, 15_001, "over_cap"),
        (5, None, "no_route"),
        (6, None, "unlocated"),
    ]


def test_mart_and_erase_commands(spark, run, stored, tmp_path):
    assert (
        run(
            f"mart {SOURCES} --hr-changes {{data}}/hr_changes.parquet --prefix {{out}}/"
        )
        == 0
    )
    ids = stored("fact_activity").select("activity_id")
    assert_matches(ids, "SELECT DISTINCT activity_id FROM activities")
    for name in ID_COLUMNS:
        read_table(spark, data_folder("sf0.001"), name).write.parquet(
            str(tmp_path / name)
        )
    table_args = " ".join(
        f"--{name.replace('_', '-')} {{out}}/{name}" for name in ID_COLUMNS
    )
    assert (
        run(
            f"erase {table_args} --before 2025-01-01 --journal {{out}}/j --target {{out}}/r"
        )
        == 0
    )
    assert_matches(stored("r"), changes_sql.LEAVER_ERASURE)


def test_failed_subsidiary_exits_nonzero_without_blocking_others(run, stored, tmp_path):
    header = "ID salarié;Salaire brut;Moyen de déplacement"
    write_file(
        tmp_path / "hr" / "nord", "rh.csv", header, "007;?;velo", encoding="latin-1"
    )
    write_file(tmp_path / "hr" / "sud", "rh.csv")
    write_file(tmp_path / "log", "a.csv", "ID salarié,Type d'activité", "7,Yoga")
    folder_args = (
        "--hr-folder {out}/hr --activity-folder {out}/log --run-folder {out}/runs"
    )
    assert (
        run(
            f"subsidiaries {folder_args} --target {{out}}/paid --numeric-ids --missing ?"
        )
        == 1
    )
    assert [row[:4] for row in collect_sorted(stored("paid"))] == [
        ("nord/rh.csv", "7", None, 1)
    ]


def test_query_prints_rows_and_cleans_up_scratch_files(spark, run, capsys):
    scratch_folder = (
        f"{shared_folder(spark)}/perkmill/{spark.sparkContext.applicationId}"
    )
    before = list_names(spark, scratch_folder)
    assert run("query cost_report --data {data}") == 0
    assert "total_cost" in capsys.readouterr().out
    assert list_names(spark, scratch_folder) == before


def test_query_applies_policy_options(run, stored):
    options = "--as-of 2024-06-10 --threshold 3 --target {out}/changes"
    assert run(f"query wellness_status_changes --data {{data}} {options}") == 0
    newly_eligible = stored("changes").filter("status_change = 'gained'")
    bounds = newly_eligible.selectExpr("string(max(run_date))", "min(activity_count)")
    assert collect_sorted(bounds) == [("2024-05-15", 3)]
    assert run(f"query weekly_streaks --data {{data}} {options}") == 0


def test_every_query_is_listed_and_documented(run, capsys):
    assert run("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    for name, description in (line.split(maxsplit=1) for line in lines):
        assert f"| `{name}` | {description} |" in docs


def test_invalid_arguments_report_error_and_exit_nonzero(run, caplog):
    assert (
        run("refresh --employees absent --activities absent --target {out}/payroll")
        == 1
    )
    assert "absent" in caplog.text
    assert run("stream site-costs --folder {out}/job --watch {out}") == 1
    with pytest.raises(SystemExit):
        run(f"refresh {SOURCES} --target {{out}}/payroll --rate five")
