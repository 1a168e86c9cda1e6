"""Erasure of former employees' data, keeping their unlinked activities for aggregate totals."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.operators.joins import join_lookup
from perkmill.operators.versions import get_latest_records
from perkmill.plans.changes.history import is_delete
from perkmill.sources.frames import literal_rows
from perkmill.sources.journal import Journal
from perkmill.sources.scratch import materialize, scratch_space
from perkmill.sources.tables import Table


class IdColumns(NamedTuple):
    """A table's employee id columns, grouped by erasure action.

    A leaver's id in a `delete_by` column deletes the row. In an `unlink` column, it is set to null.
    """

    delete_by: tuple[str, ...] = ()
    unlink: tuple[str, ...] = ()


ID_COLUMNS = {
    "employees": IdColumns(("employee_id",), ("manager_id", "former_id")),
    "hr_changes": IdColumns(("employee_id",)),
    "declared_sports": IdColumns(("employee_id",)),
    "activities": IdColumns(unlink=("employee_id",)),
    "activity_changes": IdColumns(unlink=("employee_id",)),
}
_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_deleted bigint, rows_unlinked bigint, "
    "rows_after bigint, ids_after bigint"
)


class IncompleteErasureError(ValueError):
    """Raised when a table still references a leaver after erasure."""


def erase_leavers(
    spark: SparkSession,
    tables: Mapping[str, Table],
    cutoff: datetime,
    journal_folder: str,
) -> DataFrame:
    """Erase employees whose latest HR change is a delete before `cutoff`, and report per table.

    `tables` must have an entry for each key of `ID_COLUMNS`. Affected tables are replaced together
    through a `Journal`, whose staged data never contains erased values. All tables are then read
    back and verified. The job is idempotent, and rerunning it completes an interrupted erasure.
    """
    journal = Journal(spark, journal_folder, tables)
    with scratch_space(spark):
        journal.recover()
        leavers = materialize(_find_leavers(tables["hr_changes"].read(spark), cutoff))

        def read_flagged_tables() -> dict[str, DataFrame]:
            return {
                name: _marked(tables[name].read(spark), name, leavers)
                for name in ID_COLUMNS
            }

        flagged_tables = read_flagged_tables()
        stats_before = _collect_erasure_stats(flagged_tables)
        affected_tables = [
            name for name, row in stats_before.items() if row.deleted + row.unlinked
        ]
        if affected_tables:
            journal.replace(
                {
                    name: _apply_erasure(flagged_tables[name], name)
                    for name in affected_tables
                }
            )
        stats_after = _collect_erasure_stats(read_flagged_tables())
    if failed_tables := [
        name for name, row in stats_after.items() if row.deleted + row.unlinked
    ]:
        raise IncompleteErasureError(
            f"Leavers are still named in {', '.join(failed_tables)}"
        )
    report = [
        (
            name,
            row.rows,
            row.deleted,
            row.unlinked,
            stats_after[name].rows,
            stats_after[name].ids,
        )
        for name, row in stats_before.items()
    ]
    return literal_rows(spark, report, _REPORT_SCHEMA)


def _find_leavers(hr_changes: DataFrame, cutoff: datetime) -> DataFrame:
    changes = hr_changes.select("employee_id", "change_id", "op", "changed_at")
    latest = get_latest_records(changes, ["employee_id"], "change_id")
    return latest.filter(is_delete() & (F.col("changed_at") < cutoff)).select(
        "employee_id"
    )


def _leaver_flag_name(column: str) -> str:
    return f"_leaver_in_{column}"


def _marked(df: DataFrame, table_name: str, leavers: DataFrame) -> DataFrame:
    for column in sum(ID_COLUMNS[table_name], ()):
        df = join_lookup(
            df,
            leavers.toDF(column).withColumn(_leaver_flag_name(column), F.lit(True)),
            column,
        )
    return df


def _references_leaver(*columns: str) -> Column:
    return reduce(
        or_,
        (F.isnotnull(_leaver_flag_name(column)) for column in columns),
        F.lit(False),
    )


def _apply_erasure(flagged_df: DataFrame, table_name: str) -> DataFrame:
    delete_by, unlink = ID_COLUMNS[table_name]
    unlink_exprs = {
        column: F.when(~_references_leaver(column), F.col(column)) for column in unlink
    }
    retained_df = flagged_df.filter(~_references_leaver(*delete_by)).withColumns(
        unlink_exprs
    )
    return retained_df.drop(*map(_leaver_flag_name, delete_by + unlink))


def _collect_erasure_stats(flagged_tables: Mapping[str, DataFrame]) -> dict:
    """Collect per-table counts of `rows`, distinct `ids`, and rows to be `deleted` or `unlinked`."""
    counts = []
    for table_name, df in flagged_tables.items():
        should_delete, should_unlink = (
            _references_leaver(*columns) for columns in ID_COLUMNS[table_name]
        )
        counts.append(
            df.agg(
                F.lit(table_name).alias("table"),
                F.count("*").alias("rows"),
                F.count_distinct("employee_id").alias("ids"),
                F.count_if(should_delete).alias("deleted"),
                F.count_if(should_unlink & ~should_delete).alias("unlinked"),
            )
        )
    return {row.table: row for row in reduce(DataFrame.union, counts).collect()}
