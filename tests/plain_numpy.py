"""Single-machine reference implementations used to verify fitted and estimated values in tests."""

from __future__ import annotations

import numpy as np
import pandas as pd


def yeo_johnson(values: np.ndarray, power: float) -> np.ndarray:
    exponent = np.where(values >= 0, power, 2 - power)
    return np.sign(values) * np.expm1(exponent * np.log1p(np.abs(values))) / exponent


def log_likelihood(values: np.ndarray, power: float) -> float:
    jacobian = (power - 1) * (np.sign(values) * np.log1p(np.abs(values))).sum()
    return -len(values) / 2 * np.log(yeo_johnson(values, power).var()) + jacobian


def find_best_power(values: np.ndarray) -> float:
    low, high = -5.0, 5.0
    while high - low > 1e-8:
        left = low + (high - low) * 0.4
        right = low + (high - low) * 0.61
        low, high = (
            (left, high)
            if log_likelihood(values, left) < log_likelihood(values, right)
            else (low, right)
        )
    return low


def scaled(values: np.ndarray) -> np.ndarray:
    feature = pd.Series(values, dtype=float)
    q1, q3 = feature.quantile([0.25, 0.75])
    if q3 > q1 and (feature.kurt() >= 5 or abs(feature.skew()) >= 2):
        feature = feature.clip(3 * q1 - 2 * q3, 3 * q3 - 2 * q1)
    if feature.min() >= 0 and (feature.skew() >= 1 or feature.kurt() >= 5):
        feature = np.log1p(feature)
    elif feature.min() < 0 and (abs(feature.skew()) >= 1 or feature.kurt() >= 5):
        feature = yeo_johnson(feature, find_best_power(feature.to_numpy()))
    q1, median, q3 = np.quantile(feature, [0.25, 0.5, 0.75])
    return np.asarray((feature - median) / ((q3 - q1) or 1))


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(other_points - point, axis=1) for point in points])


def means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def best_inertia_of_ten(points: np.ndarray, n_clusters: int) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, n_clusters, replace=False)
        labels = None
        while not np.array_equal(
            labels, labels := distances(centroids, points).argmin(axis=0)
        ):
            centroids = means(points, labels)
        inertias.append(inertia(points, labels))
    return min(inertias)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(points))
    masks = {label: labels == label for label in np.unique(labels)}
    for index, (label, point_distances) in enumerate(
        zip(labels, distances(points, points), strict=True)
    ):
        if masks[label].sum() > 1 and len(masks) > 1:
            intra_distance = point_distances[masks[label]].sum() / (
                masks[label].sum() - 1
            )
            inter_distance = min(
                point_distances[mask].mean()
                for other_label, mask in masks.items()
                if other_label != label
            )
            scores[index] = (inter_distance - intra_distance) / (
                max(inter_distance, intra_distance) or 1
            )
    return scores
