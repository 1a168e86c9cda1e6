"""Compare every exact query with its reference SQL on shared, edge-case and empty tables.

Queries and their intermediate writes must not use Cartesian products, nested loop joins or
Python UDFs.
"""

import re

import pytest
from pyspark.sql import DataFrameWriter

from perkmill.catalog import discover_queries
from tests.sql_pairs import SQL_BY_QUERY
from tests.support import assert_matches_sql, data_folder, executed_plan

# These have no exact result; separate tests check their error bounds and accuracy.
APPROXIMATE_QUERIES = {
    "approx_active_employees",
    "approx_heavy_accounts",
    "approx_salary_quantiles",
    "approx_trailing_participants",
    "activity_type_imputation",
    "benefit_abuse_scores",
    "benefit_cost_forecast",
    "employee_activity_segments",
    "wellness_forecast",
}
SLOW_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


def assert_no_slow_operators(df):
    assert not SLOW_OPERATOR_PATTERN.findall(executed_plan(df))
    return df


@pytest.fixture(scope="module", autouse=True)
def _checked_writes():
    original_init = DataFrameWriter.__init__
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda self, df: original_init(self, assert_no_slow_operators(df)),
        )
        yield


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["shared", "odd", "empty"])
def test_query_matches_reference_sql(
    spark, odd_folder, empty_folder, with_its_siblings, query, tables
):
    folders = {
        "shared": data_folder("sf0.01"),
        "odd": odd_folder,
        "empty": empty_folder,
    }

    def compare(query, tables):
        result = assert_no_slow_operators(query(spark, folders[tables]))
        assert_matches_sql(result, SQL_BY_QUERY[query], folders[tables])

    with_its_siblings(compare)


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_query_has_no_slow_operators(
    spark, odd_folder, with_its_siblings, name
):
    with_its_siblings(
        lambda name: assert_no_slow_operators(
            discover_queries()[name](spark, odd_folder)
        )
    )


def test_every_exact_query_has_sql():
    assert {
        name for name, query in discover_queries().items() if query not in SQL_BY_QUERY
    } == APPROXIMATE_QUERIES
