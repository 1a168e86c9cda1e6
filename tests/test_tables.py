"""Tests for catalog, Parquet and JDBC tables, and for scratch directories."""

import logging
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from perkmill.plans.ingest.sport_catalog import build_sport_catalog
from perkmill.plans.payroll.runs import refresh_payroll
from perkmill.plans.quality.activity_log import quarantine_activities
from perkmill.plans.quality.staff import quarantine_staff
from perkmill.policy import YEAR_END_POLICY
from perkmill.session import run_concurrently
from perkmill.sources.dataset import read_tables
from perkmill.sources.filesystem import exists
from perkmill.sources.scratch import materialize, scratch_space, shared_folder
from perkmill.sources.tables import (
    CatalogTable,
    JdbcTable,
    ParquetTable,
    open_table,
    publish,
)
from perkmill.sources.workspace import Workspace
from tests.support import make_df, collect_sorted, utc, write_file

# Derby is bundled with Spark and runs embedded in the test JVM.
IN_MEMORY_JDBC_URL = "jdbc:derby:memory:benefits;create=true"


@pytest.fixture(params=["catalog", "parquet", "database"])
def new_table(request, spark, tmp_path):
    workspace = Workspace(spark, "test")
    return {
        "catalog": workspace.table,
        "parquet": lambda name: ParquetTable(str(tmp_path / name)),
        "database": lambda name: JdbcTable(
            IN_MEMORY_JDBC_URL, f"{workspace.name}_{name}"
        ),
    }[request.param]


def test_refresh_overwrites_schema_and_is_idempotent(spark, new_table):
    employees, activities, target = map(new_table, ("hr", "log", "payroll"))
    schema = "employee_id bigint, gross_salary decimal(18,2), commute_mode string"
    employees.replace(
        make_df(spark, schema, [(1, Decimal(100), "velo"), (None, None, "Bus")])
    )
    activities.replace(
        make_df(spark, "employee_id bigint, activity_type string", [(1, "Vélo")] * 15)
    )
    target.replace(spark.range(3))
    for _ in range(2):
        result = refresh_payroll(spark, employees, activities, target, YEAR_END_POLICY)
    assert collect_sorted(result) == [
        (None, None, 0, False, False, 0, None),
        ("1", 100, 15, True, True, 5, 105),
    ]


def test_failed_overwrite_preserves_existing_table(spark, new_table):
    target = new_table("payroll")
    existing = publish(spark.range(2), target)
    with pytest.raises(PySparkException, match="bad salary"):
        target.replace(
            existing.select(F.raise_error(F.lit("bad salary")).cast("int").alias("id"))
        )
    assert collect_sorted(publish(existing.filter("id = 1"), target)) == [(1,)]


def test_empty_result_is_published_as_readable_table(spark, new_table):
    assert publish(spark.range(0), new_table("nothing")).collect() == []


@pytest.mark.parametrize("column", ["at", "day", "id"])
def test_jdbc_read_is_partitioned_and_returns_all_rows(spark, column):
    rows = [
        (day, utc(2024, 1, day, 9, 0, 0, 7), utc(2024, 1, day).date())
        for day in range(1, 32)
    ]
    df = make_df(spark, "id int, at timestamp, day date", [*rows, (None,) * 3]).select(
        column
    )
    result = publish(
        df.toDF("Date d'envoi"),
        JdbcTable(IN_MEMORY_JDBC_URL, "log", {"numPartitions": "4"}),
    )
    assert result.select(F.spark_partition_id()).distinct().count() == 4
    assert collect_sorted(result) == collect_sorted(df)


def test_catalog_table_overwrites_unregistered_files_from_crashed_run(spark):
    workspace = Workspace(spark, "test")
    target = workspace.table("payroll")
    spark.range(5).write.parquet(workspace.folder("tables/payroll"))
    assert collect_sorted(publish(spark.range(1), target)) == [(0,)]


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    folder = write_file(tmp_path, "notes.txt", "keep me")
    with pytest.raises(FileExistsError, match=r"notes\.txt"):
        ParquetTable(folder).replace(spark.range(1))
    assert (tmp_path / "notes.txt").exists()
    workspace = Workspace(spark, "test")
    spark.range(1).write.parquet(workspace.folder("tables/payroll/backup"))
    with pytest.raises(FileExistsError, match="backup"):
        workspace.table("payroll").replace(spark.range(1))


def test_open_table_resolves_names_and_hides_credentials():
    # The URL and password are dummy test values.
    environment = {
        "PERKMILL_DB_URL": "jdbc:made-up://host",
        "PERKMILL_DB_PASSWORD": "made-up",
    }
    assert open_table("hr.payroll", {}) == CatalogTable("hr.payroll")
    assert open_table("./payroll", {}) == ParquetTable("./payroll")
    jdbc_table = open_table("db:payroll", environment)
    assert jdbc_table.options == {"password": "made-up"}
    assert "made-up" not in repr(jdbc_table)
    with pytest.raises(ValueError, match="PERKMILL_DB_URL"):
        open_table("db:payroll", {})


def test_sport_catalog_uses_defaults_only_when_questionnaire_is_missing(
    spark, tmp_path, caplog
):
    for missing_table in (
        ParquetTable(str(tmp_path / "absent")),
        CatalogTable("absent"),
    ):
        with caplog.at_level(logging.WARNING):
            sports = collect_sorted(
                build_sport_catalog(spark, missing_table), "sport", "is_default"
            )
        assert sports == [("Course à pied", True), ("Marche", True), ("Vélo", True)]
    assert caplog.text.count("does not exist") == 2
    with pytest.raises(Py4JJavaError):
        build_sport_catalog(
            spark, ParquetTable(write_file(tmp_path, "broken.parquet", "not Parquet"))
        )


def test_every_row_is_either_valid_or_quarantined(spark, tmp_path, odd_folder):
    employees, activities = read_tables(spark, odd_folder, "employees", "activities")
    quarantine_staff(employees, str(tmp_path / "staff"))
    for source, (valid, quarantined) in (
        (employees, quarantine_staff(employees, str(tmp_path / "staff"))),
        (
            activities,
            quarantine_activities(activities, employees, str(tmp_path / "log")),
        ),
    ):
        combined = valid.unionByName(quarantined.drop("reasons"))
        assert 0 < valid.count() < combined.count() == source.count()
        assert combined.exceptAll(source).isEmpty()


def test_scratch_space_cleans_up_only_its_own_files_and_tables(spark):
    def materialize_file():
        return materialize(spark.range(1)).inputFiles()[0]

    existing_path = materialize_file()
    with scratch_space(spark):
        temp_paths = [
            materialize_file(),
            *run_concurrently(spark, materialize_file, materialize_file),
        ]
        table = Workspace(spark, "test").table("passing")
        table.replace(spark.range(1))
        assert all(exists(spark, path) for path in temp_paths)
    assert not any(exists(spark, path) for path in temp_paths)
    assert not spark.catalog.tableExists(table.name)
    assert Path(urlparse(existing_path).path).exists()


@pytest.mark.parametrize("setting", ["hdfs:///shared/", None])
def test_cluster_requires_shared_checkpoint_dir(setting):
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": setting},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    if setting:
        assert shared_folder(cluster_session) == "hdfs:///shared"
    else:
        with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
            shared_folder(cluster_session)
