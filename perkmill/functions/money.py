"""Exact monetary arithmetic. Amounts are decimals throughout and are rounded once, at the end."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(9,6)"
# Types for unrounded costs (amount * rate) and their sums.
COST_TYPE = "decimal(28,8)"
COST_TOTAL_TYPE = "decimal(38,8)"


def money_literal(amount: Decimal) -> Column:
    """Create a literal column of `MONEY_TYPE`."""
    return F.lit(amount).cast(MONEY_TYPE)


def rate_literal(rate: Decimal) -> Column:
    """Create a literal column of `RATE_TYPE`."""
    return F.lit(rate).cast(RATE_TYPE)


def to_money(value: Column) -> Column:
    """Cast a number or string to `MONEY_TYPE`, rounding half to even. Bad values fail the job."""
    amount = F.bround(value.try_cast("decimal(38,20)"), 2).try_cast(MONEY_TYPE)
    error_message = F.concat(F.lit("Not an amount of money: "), value.cast("string"))
    return F.when(
        value.isNotNull() & amount.isNull(), F.raise_error(error_message)
    ).otherwise(amount)


def round_cents(amount: Column) -> Column:
    """Round to two decimal places using half-even (banker's) rounding."""
    return F.bround(amount, 2).cast(MONEY_TYPE)


def amount_if(condition: Column, amount: Column) -> Column:
    """Return the amount, even if null, when the condition is true; otherwise zero."""
    return F.when(condition, amount).otherwise(0)


def total(value: Column | str, data_type: str = "bigint") -> Column:
    """Sum the non-null values, returning zero if there are none."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(data_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def format_euros(amount: Column) -> Column:
    """Format an amount in euros, such as `8,500.12 €`."""
    return F.concat(F.format_number(amount, 2), F.lit(" €"))
