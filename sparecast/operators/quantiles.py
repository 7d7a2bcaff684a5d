"""Exact quantiles for groups of any size, using distributed selection.

Spark's exact `percentile` collects all distinct values of a group in one task. This module instead brackets each target
rank between two values. Each pass counts the values below each bracket and builds a quantile sketch of those strictly
inside, narrowing its rank range about 200x regardless of distribution or ties. Once every bracket is within a fixed
row limit, a final pass sorts the remaining values. All groups and probabilities share each pass: groups of up to ten
million rows need two passes, and each additional pass supports 200 times as many rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, inline, percentile_approx, sort_array

from sparecast.errors import ConfigurationError
from sparecast.frames import broadcast_if_small
from sparecast.functions.sql import array_of, double_literal, explode_with_keys

_ACCURACY = 10_000
# The sketch's rank error is at most a quarter of a step, and each bracket has a one-step margin on both sides.
_ERRORS_PER_STEP = 4
_STEPS_PER_BRACKET = 5


@dataclass(frozen=True)
class QuantileSearchConfig:
    """Search settings: `steps` equal-rank intervals per bracket, and at most `most_rows` values sorted per quantile."""

    steps: int = 1000
    most_rows: int = 50_000

    def __post_init__(self) -> None:
        if min(self.steps, self.most_rows) < 2 * _STEPS_PER_BRACKET:
            raise ConfigurationError(f"Brackets would not narrow with {self}")


def compute_exact_quantiles(
    values: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    beside: Sequence[Column] = (),
    selection: QuantileSearchConfig = QuantileSearchConfig(),
) -> DataFrame:
    """Return one row per group with a column for each named quantile of `value`, using linear interpolation.

    The extra aggregates in `beside` are computed in the final pass. Null values and rows with a null in `by` are
    ignored. The input is scanned several times, so it should be stored or materialized.
    """
    interpolation = "if({0}.lower = {0}.upper, {0}.lower, {0}.lower + ({0}.upper - {0}.lower) * {0}.fraction)"
    columns = [
        f"{interpolation.format(f'found[{i}]')} AS {name}"
        for i, name in enumerate(quantiles)
    ]
    return _select_neighbours(
        values, by, list(quantiles.values()), beside, selection
    ).selectExpr("* EXCEPT (found)", *columns)


def find_quantile_neighbours(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """For each group and `probability`, find the sorted values on either side of position p(n-1).

    They are returned as `lower` and `upper`, along with the interpolation `fraction` between them.
    """
    return _select_neighbours(
        values, by, probabilities, (), QuantileSearchConfig()
    ).select(*by, inline("found"))


def find_quantile_brackets(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    selection: QuantileSearchConfig = QuantileSearchConfig(),
) -> DataFrame:
    """Return each group's value count `_n` and the bracket bounds `_low_i` and `_high_i` for the i-th probability.

    Both neighbours of the quantile lie within the inclusive bounds, and at most `most_rows` values lie strictly inside.
    """
    steps = selection.steps
    indices = range(len(probabilities))
    fractions = ",".join(repr(step / steps) for step in range(steps + 1))
    sketch = f"percentile_approx(value, CAST(split('{fractions}', ',') AS array<double>), {steps * _ERRORS_PER_STEP})"

    group_aggs = (
        "count(value) AS _n",
        "min(value) AS _min",
        "max(value) AS _max",
        f"{sketch} AS _grid",
    )
    group_stats = values.groupBy(*by).agg(*map(expr, group_aggs))
    initial_cols = (
        "_min AS _low_{}",
        "_max AS _high_{}",
        "0 AS _below_{}",
        "_n AS _inside_{}",
        "_grid AS _grid_{}",
    )
    bracket_stats = group_stats.selectExpr(
        *by, "_n", *(column.format(i) for i in indices for column in initial_cols)
    )
    while True:
        brackets = broadcast_if_small(
            _narrow_brackets(bracket_stats, by, probabilities, steps)
        )
        if brackets.where(f"_most_inside > {selection.most_rows}").isEmpty():
            return brackets.drop("_most_inside")
        bracket_stats = _tallied(
            values, by, brackets, indices, {"_inside": "count(*)", "_grid": sketch}
        )


def compute_approx_percentiles(
    values: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles in one pass, with one row per group and `pct` and a relative rank error of at most 1e-4."""
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _ACCURACY
    )
    return (
        values.groupBy(*by)
        .agg(estimates.alias("estimates"), count("value").alias("n"))
        .select(
            *by, "n", explode_with_keys(percentiles, "estimates").alias("pct", "value")
        )
        .select(*by, "pct", "n", "value")
    )


def _quantile_position(probability: float) -> str:
    return f"({double_literal(probability)} * (_n - 1))"


def _tallied(
    values: DataFrame,
    by: Sequence[str],
    brackets: DataFrame,
    indices: range,
    interior_aggs: Mapping[str, str],
    beside: Sequence[Column] = (),
) -> DataFrame:
    """In one pass, count the values at or below each bracket's lower bound and aggregate those strictly inside."""
    aggregates = [
        f"first({name}) AS {name}" for name in brackets.columns if name not in by
    ]
    for i in indices:
        aggregates.append(f"count_if(value <= _low_{i}) AS _below_{i}")
        interior_filter = f"FILTER (WHERE value > _low_{i} AND value < _high_{i})"
        aggregates += [
            f"{aggregate} {interior_filter} AS {name}_{i}"
            for name, aggregate in interior_aggs.items()
        ]
    return (
        values.join(brackets, list(by))
        .groupBy(*by)
        .agg(*beside, *map(expr, aggregates))
    )


def _narrow_brackets(
    bracket_stats: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    steps: int,
) -> DataFrame:
    """Tighten each bound to the nearest safe sketch step. If the target rank is on a bound, collapse to that bound."""
    bounds, sizes = [], ["0"]
    for i, probability in enumerate(probabilities):
        lower, upper = (
            f"({func}({_quantile_position(probability)}) - _below_{i})"
            for func in ("floor", "ceil")
        )
        step_below = f"int(floor({lower} / _inside_{i} * {steps})) - 1"
        step_above = f"int(ceil(({upper} + 1) / _inside_{i} * {steps})) + 1"
        boundary_cases = (
            f"WHEN {upper} < 0 THEN _low_{i} WHEN {lower} >= _inside_{i} THEN _high_{i}"
        )
        bounds += [
            f"CASE {boundary_cases} WHEN _inside_{i} = 0 THEN {bound} ELSE nvl(get(_grid_{i}, {step}), {bound}) END AS {bound}"
            for bound, step in [(f"_low_{i}", step_below), (f"_high_{i}", step_above)]
        ]
        sizes.append(f"if({upper} < 0 OR {lower} >= _inside_{i}, 0, _inside_{i})")
    max_interior_rows = f"greatest({', '.join(sizes)}) * {_STEPS_PER_BRACKET} / {steps} + 2 AS _most_inside"
    return bracket_stats.selectExpr(*by, "_n", *bounds, max_interior_rows)


def _select_neighbours(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    beside: Sequence[Column],
    selection: QuantileSearchConfig,
) -> DataFrame:
    """Return each group's `beside` aggregates and a `found` array with the neighbouring values of each quantile."""
    brackets = find_quantile_brackets(values, by, probabilities, selection)
    indices = range(len(probabilities))
    bracket_stats = _tallied(
        values, by, brackets, indices, {"_values": "collect_list(value)"}, beside
    )

    def build_neighbours_expr(i: int, probability: float) -> str:
        position = _quantile_position(probability)
        lower, upper = (
            f"CASE WHEN {idx} < 0 THEN _low_{i} WHEN {idx} < size(_values_{i}) THEN _values_{i}[{idx}] ELSE _high_{i} END"
            for idx in (
                f"floor({position}) - _below_{i}",
                f"ceil({position}) - _below_{i}",
            )
        )
        fields = f"{lower} AS lower, {upper} AS upper, {position} - floor({position}) AS fraction"
        return f"struct({double_literal(probability)} AS probability, {fields})"

    neighbours = expr(
        array_of(map(build_neighbours_expr, indices, probabilities))
    ).alias("found")
    sorted_values = bracket_stats.withColumns(
        {f"_values_{i}": sort_array(f"_values_{i}") for i in indices}
    )
    return sorted_values.select(
        *bracket_stats.columns[: len(by) + len(beside)], neighbours
    )
