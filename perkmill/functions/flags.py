"""Null-safe predicates and helpers for labelling rows by the conditions they match."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(*conditions: Column) -> Column:
    """Combine conditions with AND, treating null as false."""
    return F.coalesce(reduce(and_, conditions), F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
