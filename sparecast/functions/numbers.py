"""Numeric expressions that are independent of row order and robust to floating-point error."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    nanvl,
    rint,
    try_divide,
    when,
)

TOLERANCE = 1e-9

# The ERP stores four decimal places, so every quantity is an integer number of fixed-point "ticks" (0.0001 units).
# Doubles sum integers exactly up to 2^53, several times faster than high-precision decimals.
TICKS_PER_UNIT = 10_000


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def ticks(quantity: Column | str) -> Column:
    """Convert a quantity to an integer number of ticks, stored as a double."""
    return rint(as_column(quantity).cast("double") * TICKS_PER_UNIT)


def quantity_sum(quantity: Column | str) -> Column:
    """Aggregate quantities into an exact sum as a double, treating null as 0."""
    return coalesce(F.sum(ticks(quantity)) / TICKS_PER_UNIT, lit(0.0))


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round to `decimals` places using half-even rounding, matching NumPy and pandas."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def snap_to_zero(value: Column | str, tolerance: float = TOLERANCE) -> Column:
    """Set values within `tolerance` of 0 to exactly 0, so that floating-point error cannot trip a threshold."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(as_column(value))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null.

    `value % inf` is NaN for non-finite values and `value` otherwise. Unlike a CASE expression, this evaluates an
    expensive `value` only once.
    """
    return nanvl(as_column(value) % float("inf"), lit(None))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def whole_units(rate: Column | str) -> Column:
    """Round a forecast up to a non-negative integer, ignoring floating-point error: 13.000000000000002 gives 13."""
    return greatest(ceil(round_half_even(rate, 9)), lit(0))


def first_match(rules: Iterable[tuple[Column, str]], otherwise: str) -> Column:
    """Return the label of the first matching (condition, label) rule. Null conditions are treated as false."""
    (condition, label), *remaining_rules = rules
    case_expr = when(condition, label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
