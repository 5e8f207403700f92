"""Integer arithmetic for results that must not depend on floating point or on partition order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    try_divide,
    when,
)


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to ``decimal(38,0)``, for products of counts that could overflow 64 bits."""
    column = col(value) if isinstance(value, str) else value
    return column.cast("decimal(38,0)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def floor_divide(numerator: Column, denominator: Column) -> Column:
    """Return the floor of the quotient. The denominator must be positive."""
    return call_function("div", numerator - pmod(numerator, denominator), denominator)


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """Divide integers or decimals and round to the nearest integer, with ties rounded away from zero.

    The denominator must be a non-negative whole number. Returns null when it is zero.
    """
    divisor = to_wide_decimal(when(denominator > 0, denominator))
    rounding_offset = when(numerator < 0, -divisor).otherwise(divisor)
    return call_function(
        "div", numerator * lit(Decimal(2)) + rounding_offset, divisor * 2
    )


def divide_to_two_decimals(numerator: Column, denominator: Column) -> Column:
    """Divide like ``divide_half_up``, but round the exact quotient once to ``decimal(12,2)``."""
    hundredths = divide_half_up(numerator * lit(Decimal(100)), denominator)
    return (hundredths * lit(Decimal("0.01"))).cast("decimal(12,2)")


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name, for combining partial totals."""
    return [F.sum(name).alias(name) for name in names]


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))
