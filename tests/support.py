"""Helpers for building small tables and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perkmill.sources.schemas import TABLES


def data_folder(scale: str) -> str:
    """Return the folder of the shared test tables for a scale factor, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


class Stop(Exception):
    """Raised by a test to simulate a crash."""

    @classmethod
    def now(cls, *_args):
        """Raise immediately. Patch this over any step to inject a failure there."""
        raise cls


def write_file(folder: Path, name: str, *lines: str, encoding: str = "utf-8") -> str:
    """Write lines to a file, and return its folder."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode(encoding))
    return str(folder)


def utc(*parts: int) -> datetime:
    """Build a timezone-aware UTC datetime."""
    return datetime(*parts, tzinfo=UTC)


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuples or dicts. Missing keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    names = arrow_schema.names
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows, as accepted by `arrow_table`."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """Build a DataFrame with the schema of the named raw table."""
    return make_df(spark, TABLES[name], rows)


def evaluate(spark: SparkSession, column_fn, input_type: str, values) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = make_df(spark, f"number int, value {input_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted(
            input_df.select("number", column_fn(F.col("value")))
        )
    ]


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples, preserving timestamp time zones."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(to_tuples(table), key=_sort_key)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert columns, types and rows match the SQL result, ignoring row order and float noise."""
    actual = result.toArrow()
    expected = run_sql(sql, folder)
    assert _column_types(actual) == _column_types(expected)
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(to_tuples(expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"extra {extra[:3]}, lacking {missing[:3]}"
    for row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, row, expected_row)
        ), f"got {row}, expected {expected_row}"


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def metered() -> Iterator[Counter]:
    """Count output or shuffled rows per plan node type, across all writes in the block.

    Each query runs one extra time to collect its metrics. `Write` is the number of rows written.
    """
    totals = Counter()
    original_init = DataFrameWriter.__init__

    def accumulate_metrics(node):
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            return accumulate_metrics(node.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return accumulate_metrics(node.plan())
        node_name = node.nodeName().strip()
        metric_name = (
            "shuffleRecordsWritten" if node_name == "Exchange" else "numOutputRows"
        )
        metric = node.metrics().get(metric_name)
        totals[node_name] += metric.get().value() if metric.isDefined() else 0
        for index in range(node.children().size()):
            accumulate_metrics(node.children().apply(index))

    def instrumented_init(writer, df):
        execution = df.select("*")._jdf.queryExecution()
        totals["Write"] += execution.toRdd().count()
        accumulate_metrics(execution.executedPlan())
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", instrumented_init)
        yield totals


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(", tz=")[0]) for field in table.schema]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other


def _sort_key(row: tuple) -> tuple:
    def value_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 6))
        return (0, 0) if value is None else (1, value)

    return tuple(map(value_key, row))
