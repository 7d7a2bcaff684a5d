"""Spark SQL expressions over a monthly series: an `array<double>` with the oldest month first.

A series has one element per calendar month regardless of the number of source documents, so all
computations are row-local and need no shuffle. The helpers take and return SQL strings, which are
more readable than Python lambdas when nested.
"""

from __future__ import annotations

import math

from sparecast.functions.numbers import TICKS_PER_UNIT
from sparecast.functions.sql import double_literal


def first(series: str, months: int | str) -> str:
    return f"slice({series}, 1, {months})"


def last(series: str, months: int | str) -> str:
    """Return the last `months` elements, or the entire series if it is shorter."""
    return f"slice({series}, greatest(size({series}) - {months} + 1, 1), {months})"


def positives(series: str) -> str:
    return f"filter({series}, y -> y > 0)"


def clip_negatives(series: str) -> str:
    return f"transform({series}, y -> greatest(y, 0d))"


def sum_of(series: str, term: str = "y") -> str:
    """Sum the SQL expression `term` over the series, with `y` bound to each element."""
    return f"aggregate({series}, 0d, (acc, y) -> acc + {term})"


def total_ticks(series: str) -> str:
    return sum_of(series, f"rint(y * {TICKS_PER_UNIT})")


def total(series: str) -> str:
    """Return the exact sum of ERP quantities, so that offsetting sales and returns net to exactly 0."""
    return f"({total_ticks(series)} / {TICKS_PER_UNIT})"


def mean(series: str) -> str:
    """Return the mean, or null for an empty series."""
    return f"try_divide({sum_of(series)}, size({series}))"


def is_constant(series: str) -> str:
    return f"(array_min({series}) = array_max({series}))"


def subtract_scalar(series: str, scalar: str) -> str:
    """Subtract a scalar from every element.

    The scalar is kept outside the lambda so that Spark does not re-evaluate it for each element.
    """
    return f"zip_with({series}, array_repeat({scalar}, size({series})), (y, amount) -> y - amount)"


def subtract_mean(series: str) -> str:
    return subtract_scalar(series, mean(series))


def sum_squared_deviations(series: str) -> str:
    """Return the sum of squared deviations from the mean; exactly 0 for a constant series."""
    return f"if({is_constant(series)}, 0d, {sum_of(subtract_mean(series), 'y * y')})"


def dot(left: str, right: str) -> str:
    return sum_of(f"zip_with({left}, {right}, (a, b) -> a * b)")


def quantile(sorted_series: str, length: int, probability: float) -> str:
    """Return a linearly interpolated quantile of a series of known length, already sorted in ascending order."""
    position = probability * (length - 1)
    lower = f"{sorted_series}[{math.floor(position)}]"
    upper = f"{sorted_series}[{math.ceil(position)}]"
    return f"({lower} + ({upper} - {lower}) * {double_literal(position % 1)})"


def sale_positions(series: str) -> str:
    """Return the 1-based positions of the months with positive demand."""
    return f"array_remove(transform({series}, (y, i) -> if(y > 0, i + 1, 0)), 0)"


def steps(positions: str) -> str:
    """Return the differences between consecutive elements of the `positions` column, with an implicit leading 0."""
    return f"transform({positions}, (p, i) -> double(p - coalesce(get({positions}, i - 1), 0)))"


def longest_zero_run(series: str) -> str:
    """Return the maximum number of consecutive months with a value of exactly 0."""
    return (
        f"aggregate({series}, struct(0 AS run, 0 AS longest), "
        "(acc, y) -> struct(if(y = 0, acc.run + 1, 0) AS run, greatest(acc.longest, acc.run) AS longest), "
        "acc -> greatest(acc.longest, acc.run))"
    )


def exp_smoothing_level(series: str, alpha: float) -> str:
    """Return the final simple exponential smoothing level, initialized to the first value; null for an empty series.

    The error-correction form keeps the level of a constant series exactly constant.
    """
    return f"aggregate({series}, get({series}, 0), (level, y) -> level + {double_literal(alpha)} * (y - level))"


def ticks_at(series: str, index: int | str) -> str:
    """Return the quantity at a 0-based index in ticks, or 0 if the index is out of bounds."""
    return f"coalesce(rint(get({series}, {index}) * {TICKS_PER_UNIT}), 0d)"


def rounded_monthly_mean(ticks: str, months: str) -> str:
    """Convert a total in ticks to a monthly mean, rounded half-even to 2 decimals; null if `months` is 0.

    A single division of integer ticks preserves exact rounding ties.
    """
    return f"(rint(try_divide({ticks}, {months} * {TICKS_PER_UNIT // 100})) / 100)"
