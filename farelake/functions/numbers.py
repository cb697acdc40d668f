"""Exact monetary arithmetic and guards against invalid device measurements."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from farelake.functions.columns import ColumnOrName, as_column
from farelake.schemas import MONEY

MONEY_TOTAL = DecimalType(28, 2)


def money_or_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def money_total(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def count_total(count: ColumnOrName) -> Column:
    """Aggregate function: sum pre-aggregated counts, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents. A single amount always fits in a bigint."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents) * F.lit(Decimal("0.01"))).cast(MONEY)


def whole_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform exact integer division, truncating toward zero without converting to floating point."""
    return F.call_function("div", dividend, divisor)


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a ratio to two decimals, rounding the scaled double half to even: 1/8 gives 0.12, 23/40 gives 0.57."""
    return F.rint(as_column(numerator) / as_column(denominator) * 100) / 100


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, which Spark sorts outside the finite range, and null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    value = as_column(value)
    return F.when(value > 0, value)
