"""Feature correlations and correlation-based feature selection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame

from sparecast.frames import create_local_df
from sparecast.functions.sql import point

REDUNDANCY_THRESHOLD = 0.85
PRUNING_THRESHOLDS = (REDUNDANCY_THRESHOLD, 0.70)


def compute_correlation_matrix(items: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute the Pearson correlation matrix, treating nulls as 0. Undefined correlations are NaN.

    `items` should be stored or materialized.
    """
    vectors = items.fillna(0, list(features)).select(
        array_to_vector(point(features)).alias("point")
    )
    if len(vectors.take(2)) < 2:
        return np.full((len(features), len(features)), np.nan)
    return Correlation.corr(vectors, "point").first()[0].toArray()


def compute_feature_correlations(
    items: DataFrame, features: Sequence[str], threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Return one row per feature pair, flagged `redundant` if the absolute correlation is at least `threshold`."""
    matrix = compute_correlation_matrix(items, features)
    rows = [
        (
            features[a],
            features[b],
            None if np.isnan(matrix[a, b]) else matrix[a, b],
            abs(matrix[a, b]) >= threshold,
        )
        for a, b in combinations(range(len(features)), 2)
    ]
    return create_local_df(
        items.sparkSession,
        rows,
        "feature_a string, feature_b string, correlation double, redundant boolean",
    )


def prune_features(
    items: DataFrame,
    features: Sequence[str],
    thresholds: Sequence[float] = PRUNING_THRESHOLDS,
) -> DataFrame:
    """Drop features that correlate with an earlier one, in one step per threshold.

    Within a step, an earlier feature can eliminate a later one even if it is dropped itself. Only the remaining
    features are considered in the next step.
    """
    abs_corr = np.abs(compute_correlation_matrix(items, features))
    dropped_in: dict[int, int] = {}
    for step, threshold in enumerate(thresholds, start=1):
        remaining = [index for index in range(len(features)) if index not in dropped_in]
        dropped_in |= {
            later: step
            for earlier, later in combinations(remaining, 2)
            if abs_corr[earlier, later] >= threshold
        }
    rows = [
        (name, index + 1, dropped_in.get(index), index not in dropped_in)
        for index, name in enumerate(features)
    ]
    return create_local_df(
        items.sparkSession,
        rows,
        "feature string, place int, dropped_in int, kept boolean",
    )
