"""Exact inner-product search by norm and coordinate pruning (Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015).

A score is the product of two norms and a cosine. Vectors are bucketed by norm, so a query's score threshold translates
into a maximum angle for each bucket. That angle bounds each coordinate of a normalized vector to a feasible range.
Each bucket keeps one sorted list per coordinate. A search intersects the feasible ranges for the query's
largest-magnitude coordinates and computes exact inner products only for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Widen bounds by this tolerance so rounding errors can add extra candidates but never drop a true match.
PRUNING_TOLERANCE = 1e-6

_FLOAT64_EXACT_LIMIT = 2.0**52


class PruningSettings(NamedTuple):
    """Index tuning parameters. These do not affect search results.

    A bucket closes at `most_rows`, or after `least_rows` once norms drop below `length_ratio` times its largest norm.
    """

    focus_coordinates: int = 8
    least_rows: int = 256
    most_rows: int = 4096
    length_ratio: float = 0.9


class TopK:
    """Running top `count` rows with scores in [`low`, `high`]. Ties are broken by the lower row index."""

    def __init__(self, low: int, high: int, count: int) -> None:
        self.low = low
        self._high = high
        self._count = count
        self.rows = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored rows into the top k. Once it is full, raise `low` to the kth-best score."""
        in_range = np.flatnonzero((scores >= self.low) & (scores <= self._high))
        if not len(in_range):
            return
        rows = np.append(self.rows, rows[in_range])
        scores = np.append(self.scores, scores[in_range])
        if len(rows) >= self._count:
            self.low = int(np.partition(scores, -self._count)[-self._count])
            rows = rows[scores >= self.low]
            scores = scores[scores >= self.low]
        order = np.lexsort((rows, -scores))[: self._count]
        self.rows, self.scores = rows[order], scores[order]


class Bucket:
    """Vectors of similar norm in descending norm order, with one sorted list per normalized coordinate."""

    def __init__(
        self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.rows = rows
        self.longest = lengths[0]
        self._shortest = lengths[-1]
        self._vectors = vectors.astype(np.float64)
        unit_vectors = (self._vectors / np.maximum(lengths, 1)[:, None]).T
        self._members = np.argsort(unit_vectors, axis=1).astype(np.int32)
        self._values = np.take_along_axis(unit_vectors, self._members, axis=1)
        self._places = np.argsort(self._members, axis=1).astype(np.int32)

    def candidates(
        self, query: np.ndarray, length: float, focus_axes: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return the sorted bucket-local indices of vectors whose focus coordinates allow a score >= `threshold`."""
        # The loosest cosine bound comes from the smallest norm for a negative threshold, the largest for a positive one.
        norm_product = length * (self.longest if threshold > 0 else self._shortest)
        if threshold <= -norm_product or not len(focus_axes):
            return np.arange(len(self.rows))
        lows, highs = feasible_ranges(
            query[focus_axes] / length, threshold / norm_product
        )
        scan_ranges = [
            (axis, *self._values[axis].searchsorted(bounds))
            for axis, *bounds in zip(focus_axes, lows, highs, strict=True)
        ]
        (axis, start, stop), *other_ranges = sorted(
            scan_ranges, key=lambda scan_range: scan_range[2] - scan_range[1]
        )
        indices = self._members[axis, start:stop]
        for axis, start, stop in other_ranges:
            if stop - start < len(self.rows):
                ranks = self._places[axis, indices]
                indices = indices[(ranks >= start) & (ranks < stop)]
        return np.sort(indices)

    def scores(
        self, query: np.ndarray, length: float, indices: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, using the much faster float64 path when every sum is exactly representable."""
        vectors = self._vectors.take(indices, axis=0)
        if length * self.longest < _FLOAT64_EXACT_LIMIT:
            return (vectors @ query.astype(np.float64)).astype(np.int64)
        return vectors.astype(np.int64) @ query


class CoordinateIndex:
    """Index over the rows of an integer matrix, bucketed by descending norm."""

    def __init__(
        self, vectors: np.ndarray, pruning: PruningSettings = PruningSettings()
    ) -> None:
        lengths = np.linalg.norm(vectors, axis=1)
        self._focus_coordinates = pruning.focus_coordinates
        self._buckets = [
            Bucket(rows, vectors[rows], lengths[rows])
            for rows in _split_into_buckets(lengths, pruning)
        ]

    def search(
        self, query: np.ndarray, top_k_lists: list[TopK], eligible_mask: np.ndarray
    ) -> int:
        """Populate `top_k_lists` from the rows selected by `eligible_mask` and return the number of rows scored."""
        length = float(np.linalg.norm(query))
        num_scored = 0
        focus_axes = np.argsort(-np.abs(query))[: self._focus_coordinates]
        for bucket in self._buckets:
            threshold = min(top_k.low for top_k in top_k_lists)
            if threshold > length * bucket.longest * (1 + PRUNING_TOLERANCE):
                break
            candidates = bucket.candidates(query, length, focus_axes, threshold)
            candidates = candidates[eligible_mask[bucket.rows[candidates]]]
            rows = bucket.rows[candidates]
            scores = bucket.scores(query, length, candidates)
            for top_k in top_k_lists:
                top_k.offer(rows, scores)
            num_scored += len(candidates)
        return num_scored


def feasible_ranges(
    coordinates: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-coordinate bounds for unit vectors with similarity >= `min_cosine` to one with `coordinates`.

    Each coordinate is the cosine of the angle to its axis, so the bounds follow from the triangle inequality on angles.
    """
    axis_angles = np.arccos(np.clip(coordinates, -1, 1))
    max_angle = np.arccos(min(max(min_cosine, -1), 1))
    return (
        np.cos(np.minimum(axis_angles + max_angle, np.pi)) - PRUNING_TOLERANCE,
        np.cos(np.maximum(axis_angles - max_angle, 0)) + PRUNING_TOLERANCE,
    )


def _split_into_buckets(
    lengths: np.ndarray, pruning: PruningSettings
) -> Iterator[np.ndarray]:
    rows = np.argsort(-lengths, kind="stable")
    while len(rows):
        num_similar = np.count_nonzero(
            lengths[rows[: pruning.most_rows]]
            >= lengths[rows[0]] * pruning.length_ratio
        )
        bucket, rows = np.split(rows, [max(num_similar, pruning.least_rows, 1)])
        yield bucket
