"""Tests for multi-table overwrite jobs, including recovery from partial failures."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from perkmill.plans.changes.erasure import (
    ID_COLUMNS,
    IncompleteErasureError,
    erase_leavers,
)
from perkmill.plans.participation import mart
from perkmill.sources.tables import ParquetTable
from tests.support import Stop, make_df, collect_sorted, table, utc

CUTOFF = utc(2025, 1, 1)
LEAVER, RETURNED, LEFT_LATER = 666, 2, 3
ROWS = {
    "hr_changes": [
        {
            "change_id": 1,
            "employee_id": LEAVER,
            "op": "d",
            "changed_at": utc(2024, 12, 31),
        },
        {
            "change_id": 2,
            "employee_id": RETURNED,
            "op": "d",
            "changed_at": utc(2024, 6, 1),
        },
        {
            "change_id": 3,
            "employee_id": RETURNED,
            "op": "c",
            "changed_at": utc(2024, 5, 1),
        },
        {"change_id": 4, "employee_id": LEFT_LATER, "op": "d", "changed_at": CUTOFF},
    ],
    "employees": [
        *[{"employee_id": LEAVER, "manager_id": LEAVER}] * 2,
        {"employee_id": RETURNED, "manager_id": LEAVER, "former_id": LEAVER},
        {"manager_id": LEFT_LATER},
    ],
    "activities": [
        {
            "activity_id": str(employee_id),
            "employee_id": employee_id,
            "uploaded_at": CUTOFF,
        }
        for employee_id in (LEAVER, LEAVER, LEFT_LATER, None)
    ],
}


@pytest.fixture
def tables(spark, tmp_path):
    targets = {name: ParquetTable(str(tmp_path / name)) for name in ID_COLUMNS}
    for name, target in targets.items():
        target.replace(table(spark, name, ROWS.get(name, [])))
    return targets


def test_erasure_removes_all_copies_and_is_idempotent(spark, tmp_path, tables):
    assert collect_sorted(
        erase_leavers(spark, tables, CUTOFF, str(tmp_path / "journal"))
    ) == [
        ("activities", 4, 0, 2, 4, 1),
        ("activity_changes", 0, 0, 0, 0, 0),
        ("declared_sports", 0, 0, 0, 0, 0),
        ("employees", 4, 2, 1, 2, 1),
        ("hr_changes", 4, 1, 0, 3, 2),
    ]
    files = set(tmp_path.rglob("*.parquet"))
    stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert not any(LEAVER in row.values() for row in stored_rows)
    assert not any((tmp_path / "journal" / "stages").iterdir())
    erase_leavers(spark, tables, CUTOFF, str(tmp_path / "journal"))
    assert set(tmp_path.rglob("*.parquet")) == files


def test_erasure_restart_recovers_truncated_table(spark, tmp_path, tables):
    def truncate_and_crash(rows, stored):
        tables["activities"].replace(rows.limit(0))
        raise Stop

    failing_tables = tables | {
        "activities": Mock(wraps=tables["activities"], replace=truncate_and_crash)
    }
    with pytest.raises(Stop):
        erase_leavers(spark, failing_tables, CUTOFF, str(tmp_path / "journal"))
    erase_leavers(spark, tables, CUTOFF, str(tmp_path / "journal"))
    assert collect_sorted(tables["activities"].read(spark), "employee_id") == [
        (None,)
    ] * 3 + [(3,)]
    ids = collect_sorted(
        tables["employees"].read(spark), "employee_id", "manager_id", "former_id"
    )
    assert ids == [(None, LEFT_LATER, None), (RETURNED, None, None)]


def test_erasure_fails_if_table_still_contains_leaver(spark, tmp_path, tables):
    stale_tables = tables | {
        "employees": Mock(wraps=tables["employees"], replace=Mock())
    }
    with pytest.raises(IncompleteErasureError, match="employees"):
        erase_leavers(spark, stale_tables, CUTOFF, str(tmp_path / "journal"))


def test_partially_published_mart_is_rejected_until_rebuilt(spark, tmp_path):
    sources = [
        table(spark, name, ROWS[name])
        for name in ("activities", "employees", "hr_changes")
    ]
    targets = {
        name: ParquetTable(str(tmp_path / name))
        for name in (mart.FACT_TABLE, *mart.DIMENSION_KEYS)
    }
    targets[mart.FACT_TABLE].replace(make_df(spark, "build_id string", [("earlier",)]))
    with pytest.raises(Stop):
        mart.build_mart(
            *sources, targets | {mart.FACT_TABLE: Mock(replace=Mock(side_effect=Stop))}
        )
    with pytest.raises(mart.MartIntegrityError, match="different builds"):
        mart.read_mart(spark, targets)
    mart.build_mart(*sources, targets)
    facts = collect_sorted(
        mart.read_mart(spark, targets), "employee_id", "staff_status"
    )
    assert facts == [(None, "unknown"), (LEFT_LATER, "undated"), (LEAVER, "undated")]


@pytest.mark.parametrize("rows", [0, 2])
def test_fact_must_match_exactly_one_row_per_dimension(spark, rows):
    facts = make_df(
        spark, "sport_key string, day_key string, hr_key string", [("k", "k", "k")]
    )
    dimensions = dict.fromkeys(mart.DIMENSION_KEYS, facts)
    mart.validate_referential_integrity(facts, dimensions)
    with pytest.raises(mart.MartIntegrityError, match=f"dim_day has {rows} rows"):
        mart.validate_referential_integrity(
            facts, dimensions | {"dim_day": facts.union(facts).limit(rows)}
        )
