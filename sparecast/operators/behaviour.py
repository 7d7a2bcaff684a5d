"""Bin demand features into human-readable behaviour classes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import ge, gt, le, lt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from sparecast.functions.numbers import first_match, round_half_even


class BinningRule(NamedTuple):
    """A feature, its ordered (comparison, threshold, label) bins, and a default label. The first match applies."""

    feature: str
    bands: Sequence[tuple[Callable[[Column, float], Column], float, str]]
    otherwise: str

    def label(self) -> Column:
        value = round_half_even(self.feature, 9)
        return first_match(
            [(op(value, threshold), label) for op, threshold, label in self.bands],
            self.otherwise,
        )


_VARIABILITY_BANDS = [(le, 0.5, "low"), (le, 1, "moderate"), (le, 2, "high")]

BEHAVIOUR_CLASSES = {
    "frequency_class": BinningRule(
        "active_months",
        [(ge, 18, "high"), (ge, 12, "medium"), (ge, 6, "low"), (ge, 3, "sporadic")],
        "very_low",
    ),
    "seasonality_class": BinningRule(
        "seasonal_corr",
        [(ge, 0.7, "strong"), (ge, 0.4, "moderate"), (ge, 0.2, "weak")],
        "none",
    ),
    "intermittency_class": BinningRule(
        "longest_zero_run",
        [(le, 2, "low"), (le, 5, "moderate"), (le, 11, "high")],
        "critical",
    ),
    "recency_class": BinningRule(
        "months_since_sale",
        [
            (le, 1, "very_recent"),
            (le, 3, "recent"),
            (le, 6, "moderately_recent"),
            (le, 12, "old"),
        ],
        "very_old",
    ),
    "variability_class": BinningRule("cv", _VARIABILITY_BANDS, "extreme"),
    "active_variability_class": BinningRule("active_cv", _VARIABILITY_BANDS, "extreme"),
    "concentration_class": BinningRule(
        "concentration", [(le, 1.5, "low"), (le, 3, "moderate")], "high"
    ),
    "trend_class": BinningRule(
        "trend_slope", [(gt, 0.1, "rising"), (lt, -0.1, "falling")], "stable"
    ),
}


def with_behaviour_classes(
    features: DataFrame, class_cols: Sequence[str] = tuple(BEHAVIOUR_CLASSES)
) -> DataFrame:
    """Add the requested behaviour class columns to a DataFrame of item demand features."""
    return features.withColumns(
        {name: BEHAVIOUR_CLASSES[name].label() for name in class_cols}
    )
