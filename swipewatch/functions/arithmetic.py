"""Exact integer arithmetic, and null-safe sums and ratios that default to 0."""

from __future__ import annotations

from fractions import Fraction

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


def column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to floating point."""
    return call_function("div", floor_to_multiple(value, divisor), lit(divisor))


def to_exact_fraction(proportion: float) -> Fraction:
    """Convert a proportion such as 0.95 to a ``Fraction`` so that derived row counts are exact."""
    if not 0 <= proportion <= 1:
        raise ValueError(f"a share must lie between 0 and 1, got {proportion}")
    return Fraction(proportion).limit_denominator(1_000_000)


def floor_fraction_of(total: Column, proportion: float) -> Column:
    """Compute ``floor(proportion * total)`` using exact integer arithmetic."""
    fraction = to_exact_fraction(proportion)
    return floor_div(total * fraction.numerator, fraction.denominator)


def number_or_zero(value: Column | str) -> Column:
    """Cast a numeric or boolean feature to double, mapping true to 1 and null to 0."""
    return coalesce(column(value).cast("double"), lit(0.0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are no non-null values."""
    filtered_value = (
        column(value) if condition is None else when(condition, column(value))
    )
    return coalesce(F.sum(filtered_value), lit(0))
