"""Data-quality checks, declared per table and column.

`copies` says how many equal rows each row stands for, so that a table need not be expanded just to
be checked.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null
from perkmill.functions.money import COST_TOTAL_TYPE, total


@dataclass(frozen=True)
class Check(ABC):
    """A named assertion about one column."""

    name: str
    column: str

    @abstractmethod
    def violations(self, rows: DataFrame, copies: Column | int = 1) -> DataFrame:
        """What breaks the assertion; no rows means that it holds."""


class ScanCheck(Check):
    """A check that an aggregate can answer, so that all those of a table share one scan."""

    @abstractmethod
    def failures(self, copies: Column | int) -> Column:
        """Aggregate: the number of violations."""

    def measured(self, copies: Column | int) -> Column:
        """Aggregate: the figure that the check compares with a limit, if it has one."""
        return F.lit(None)


class RowCheck(ScanCheck):
    """A check that each row passes or fails on its own."""

    @abstractmethod
    def fails(self) -> Column:
        """Whether the row breaks the assertion."""

    def violations(self, rows: DataFrame, copies: Column | int = 1) -> DataFrame:
        return rows.filter(self.fails())

    def failures(self, copies: Column | int) -> Column:
        return total(F.when(self.fails(), copies))


class NotNull(RowCheck):
    """Every row has a value."""

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class GreaterThan(RowCheck):
    """Every value exceeds a bound. Nulls are left to `NotNull`."""

    bound: Decimal | float

    def fails(self) -> Column:
        return F.col(self.column) <= self.bound


@dataclass(frozen=True)
class MaxTotal(ScanCheck):
    """The column's sum stays within a limit."""

    limit: Decimal

    def measured(self, copies: Column | int) -> Column:
        # Narrow enough that the product keeps all its decimals.
        return total(
            F.col(self.column) * F.lit(copies).cast("decimal(9,0)"), COST_TOTAL_TYPE
        )

    def failures(self, copies: Column | int) -> Column:
        return (self.measured(copies) > self.limit).cast("bigint")

    def violations(self, rows: DataFrame, copies: Column | int = 1) -> DataFrame:
        measured = rows.agg(self.measured(copies).alias(self.column))
        return measured.filter(F.col(self.column) > self.limit)


class Unique(Check):
    """No non-null value repeats. Each repeated value is one violation."""

    def violations(self, rows: DataFrame, copies: Column | int = 1) -> DataFrame:
        return (
            rows.filter(all_not_null(self.column))
            .groupBy(self.column)
            .agg(total(F.lit(copies)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
        )


def run_checks(
    tables: Mapping[str, DataFrame],
    declared: Mapping[str, Sequence[Check]],
    copies: Column | int = 1,
) -> DataFrame:
    """One row per declared check: `check_name`, `failures`, `passed` and `measured`."""
    parts = []
    for table, checks in declared.items():
        shared = []
        for check in checks:
            if isinstance(check, ScanCheck):
                shared.append(
                    _build_check_result(
                        check, check.failures(copies), check.measured(copies)
                    )
                )
            else:
                alone = _build_check_result(check, F.count("*"), F.lit(None))
                violations = check.violations(tables[table], copies)
                parts.append(violations.agg(F.array(alone).alias("outcomes")))
        if shared:
            parts.append(tables[table].agg(F.array(*shared).alias("outcomes")))
    if not parts:
        raise ValueError("No checks are declared")
    return (
        reduce(DataFrame.unionByName, parts)
        .select(F.inline("outcomes"))
        .select(
            "check_name",
            "failures",
            (F.col("failures") == 0).alias("passed"),
            "measured",
        )
    )


def _build_check_result(check: Check, failures: Column, measured: Column) -> Column:
    return F.struct(
        F.lit(check.name).alias("check_name"),
        failures.alias("failures"),
        measured.cast(COST_TOTAL_TYPE).alias("measured"),
    )
