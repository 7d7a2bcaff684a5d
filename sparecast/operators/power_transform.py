"""The Yeo-Johnson (2000) power transform, fitted over all items by maximum likelihood.

The log-likelihood is an aggregate, so a single pass evaluates a grid of candidate powers for every feature.
It is concave in the power, so each pass can refine the grid around the best candidate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sparecast.frames import unpivot_features, create_lookup_df

_POWER_LIMIT = 5.0
_GRID_POINTS = 17
_SEARCH_PASSES = 3
_INTERPOLATED_POINTS = 7
# Digits beyond this precision depend on floating-point summation order.
_POWER_DECIMALS = 8


class PowerFit(NamedTuple):
    power: float
    log_likelihood: float | None


def yeo_johnson(value: str, power: str, shift: str = "0d") -> str:
    """Return SQL for the Yeo-Johnson transform of `value`, first dividing 1 + |value| by exp(`shift`)."""
    exponent = f"if({value} >= 0, {power}, 2 - ({power}))"
    log_abs = f"(log1p(abs({value})) - {shift})"
    return f"(if({value} >= 0, 1, -1) * if({exponent} = 0, {log_abs}, expm1({exponent} * {log_abs}) / {exponent}))"


def fit_powers(items: DataFrame, features: Sequence[str]) -> dict[str, PowerFit]:
    """Fit each feature's maximum-likelihood power in [-5, 5]. Constant features get 1, the identity transform."""
    default_fits = dict.fromkeys(features, PowerFit(1.0, None))
    shifts = _compute_feature_shifts(items, features) if features else {}
    if not shifts:
        return default_fits

    grids = dict.fromkeys(
        shifts, np.linspace(-_POWER_LIMIT, _POWER_LIMIT, _GRID_POINTS)
    )
    scores = _compute_log_likelihoods(items, grids, shifts)
    for _ in range(_SEARCH_PASSES - 1):
        grids = {
            name: np.linspace(*_bracket_maximum(grid, scores[name]), _GRID_POINTS)
            for name, grid in grids.items()
        }
        scores = _compute_log_likelihoods(items, grids, shifts)
    return default_fits | {
        name: _interpolate_maximum(grid, scores[name]) for name, grid in grids.items()
    }


def _compute_feature_shifts(
    items: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Compute a log-space shift for each non-constant feature from the point in its range closest to 0.

    Without the shift, a negative power compresses large values until their variance is lost to rounding error.
    """
    ranges = (
        unpivot_features(items, features)
        .groupBy("feature")
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    return {
        name: math.log1p(abs(min(max(0.0, low), high)))
        for name, low, high in ranges
        if low is not None and low < high
    }


def _compute_log_likelihoods(
    items: DataFrame,
    grids: Mapping[str, np.ndarray],
    shifts: Mapping[str, float],
) -> dict[str, np.ndarray]:
    trials = [
        (name, power, shifts[name]) for name, grid in grids.items() for power in grid
    ]
    trial_lookup = create_lookup_df(
        items.sparkSession,
        [(trial_id, *trial) for trial_id, trial in enumerate(trials)],
        "trial int, feature string, power double, shift double",
    )
    log_variance = f"ln(var_pop({yeo_johnson('value', 'power', 'shift')})) + 2 * max(shift * if(value >= 0, power, 2 - power))"
    log_jacobian = "sum((power - 1) * signum(value) * log1p(abs(value)))"
    rows = (
        unpivot_features(items, list(grids))
        .join(trial_lookup, "feature")
        .groupBy("trial")
        .agg(expr(f"-count(value) / 2 * ({log_variance}) + {log_jacobian}"))
        .collect()
    )
    scores = np.array([score for _, score in sorted(rows)], dtype=float)
    return dict(
        zip(
            grids,
            np.where(np.isfinite(scores), scores, -np.inf).reshape(len(grids), -1),
            strict=True,
        )
    )


def _bracket_maximum(grid: np.ndarray, scores: np.ndarray) -> tuple[float, float]:
    best_idx = int(np.argmax(scores))
    return grid[max(best_idx - 1, 0)], grid[min(best_idx + 1, len(grid) - 1)]


def _interpolate_maximum(grid: np.ndarray, scores: np.ndarray) -> PowerFit:
    """Estimate the maximum by polynomial interpolation around the best grid point, saving several more passes."""
    nearest_idx = np.argsort(np.abs(grid - grid[np.argmax(scores)]))[
        :_INTERPOLATED_POINTS
    ]
    polynomial = np.polynomial.Polynomial.fit(
        grid[nearest_idx], scores[nearest_idx], _INTERPOLATED_POINTS - 1
    )
    low, high = _bracket_maximum(grid, scores)
    power = max(
        [low, high, *np.clip(polynomial.deriv().roots().real, low, high)],
        key=polynomial,
    )
    return PowerFit(round(float(power), _POWER_DECIMALS), float(polynomial(power)))
