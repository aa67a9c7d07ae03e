"""Ratio and money expressions. Metrics use decimals: as doubles, 100 * 23 / 160 can round down."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, zeroifnull

_COUNT_TYPE = "decimal(20,0)"
_MONEY_TOTAL_TYPE = "decimal(20,2)"


def decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts to 18 decimal places, returning null if the denominator is 0."""
    return try_divide(numerator.cast(_COUNT_TYPE), denominator.cast(_COUNT_TYPE))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, rounding half up to two decimal places."""
    return F.round(decimal_ratio(numerator, denominator), 2).cast(_MONEY_TOTAL_TYPE)


def rate_per_hundred(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, rounded half up to two places. It can exceed 100."""
    return rounded_ratio(numerator * 100, denominator)


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded half up to one place; 0 if `total` is 0."""
    return zeroifnull(F.round(decimal_ratio(part * 100, total), 1)).cast("decimal(4,1)")


def cast_money_total(amount: Column) -> Column:
    """Cast an amount to the decimal type used for all money totals."""
    return amount.cast(_MONEY_TOTAL_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Cast an amount to a money total, replacing null (e.g. from an outer join) with 0."""
    return cast_money_total(zeroifnull(amount))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return total_or_zero(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Return the sum of a group's non-null counts, or 0 if there are none."""
    return zeroifnull(F.sum(count))
