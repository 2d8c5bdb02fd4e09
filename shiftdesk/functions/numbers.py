"""Arithmetic and number parsing that never raise, whether or not ANSI mode is enabled."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return null_to_zero(F.sum(value))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    divisor = F.lit(divisor).cast("long")
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def parse_number(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent. Other input, such as `12,5` or `NaN`, is null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
