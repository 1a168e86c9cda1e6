"""Catalog of named queries. Each takes a session, a data directory and optionally a policy."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from perkmill.policy import Policy

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    "plans.payroll.queries",
    "plans.ingest.queries",
    "plans.costs.queries",
    "plans.quality.queries",
    "plans.commute.queries",
    "plans.wellness.queries",
    "plans.participation.queries",
    "plans.changes.queries",
    "plans.learning.queries",
    "streaming.queries",
    "plans.steps.storage",
    "plans.steps.row_rules",
    "plans.steps.tallies",
)


def discover_queries() -> dict[str, Query]:
    """Find the public functions in `QUERY_MODULES` that require only `spark` and `data_dir`."""
    modules = [import_module(f"perkmill.{name}") for name in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_query(function)
    }


def run_query(
    name: str, spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    """Run a named query, passing the policy if the query accepts one."""
    query = discover_queries()[name]
    takes_policy = "policy" in inspect.signature(query).parameters
    return query(spark, data_dir, policy) if takes_policy else query(spark, data_dir)


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
