"""K-Means with restarts, fitting several values of k in shared passes over the data.

MLlib's KMeans fits one k from one initialization, and its seeding depends on how the rows are partitioned. Ten
restarts for eight values of k would take eighty fits and thousands of passes. Here the restarts run on a bounded
summary of all items (see `cells`), and only the best result for each k is refined on the full dataset. Each
pass is a single grouped aggregation for all values of k.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, count, expr, get, lit

from sparecast.errors import ConfigurationError, ConvergenceError
from sparecast.functions.distances import (
    CellSummary,
    distances_to,
    nearest_centres,
    squared_distances,
)
from sparecast.functions.sql import point
from sparecast.operators.cells import sample_anchors, mean_point, aggregate_cells

_NUM_ANCHORS = 512
_NUM_RESTARTS = 40
_MAX_ITERATIONS = 300
# A fit has converged when both the fraction of reassigned items and the largest centre shift are within tolerance.
_REASSIGNMENT_TOLERANCE = 0.005
_CENTRE_SHIFT_TOLERANCE = 0.03


@dataclass(frozen=True, eq=False)
class Clustering:
    """The `centres` used for cluster assignment, with the `means` and `sizes` of the resulting clusters."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    @property
    def step(self) -> float:
        return float(np.linalg.norm(self.means - self.centres, axis=1).max())


def fit_kmeans(
    items: DataFrame, features: Sequence[str], k_values: Sequence[int], seed: int = 42
) -> dict[int, Clustering]:
    """Fit K-Means for each k in `k_values`. `items` should be stored or materialized.

    Clusters are numbered by size descending, then by their smallest `item_id`. If there are fewer than k
    distinct points, each becomes its own cluster.
    """
    if not all(0 < k <= _NUM_ANCHORS for k in k_values):
        raise ConfigurationError(
            f"Cluster counts must lie between 1 and {_NUM_ANCHORS}, but are {list(k_values)}"
        )
    points = items.select(
        "item_id", lit(0).alias("group"), point(features).alias("point")
    )
    anchors = sample_anchors(points, _NUM_ANCHORS, seed)
    if len(anchors) == 0:
        empty_centres = np.empty((0, len(features)))
        return dict.fromkeys(
            k_values,
            Clustering(empty_centres, empty_centres, np.empty(0, dtype=np.int64)),
        )

    (cells,) = aggregate_cells(points, [anchors])
    initial_centres = {
        k: _select_initial_centres(cells, min(k, len(anchors)), seed) for k in k_values
    }
    return {
        k: _renumber_by_size(points, fit)
        for k, fit in _run_distributed_lloyd(points, initial_centres, anchors).items()
    }


def with_nearest_centre(
    items: DataFrame, features: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add the index of the nearest centre as `cluster` (the lowest on ties) and the `distance` to it."""
    return (
        items.withColumn("distances", distances_to(features, centres))
        .withColumn("distance", array_min("distances"))
        .withColumn("cluster", expr("int(array_position(distances, distance)) - 1"))
        .drop("distances")
    )


def with_clusters(
    items: DataFrame, features: Sequence[str], clustering: Clustering
) -> DataFrame:
    """Add `cluster`, its size `cluster_items` and the `distance` to its mean to the items used for fitting."""
    sizes = lit(clustering.sizes.tolist()).cast("array<bigint>")
    return with_nearest_centre(items, features, clustering.centres).withColumns(
        {
            "cluster_items": get(sizes, "cluster"),
            "distance": get(distances_to(features, clustering.means), "cluster"),
        }
    )


def _select_initial_centres(cells: CellSummary, k: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng([seed, k])
    candidates = (
        _run_local_lloyd(cells, _init_kmeans_plus_plus(cells, k, rng))
        for _ in range(_NUM_RESTARTS)
    )
    return min(
        candidates,
        key=lambda centres: cells.sizes
        @ squared_distances(cells.means, centres).min(axis=1),
    )


def _init_kmeans_plus_plus(
    cells: CellSummary, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centres with k-means++ (Arthur and Vassilvitskii, 2007), weighting each cell by its size."""
    centres = []
    weights = cells.sizes
    min_sq_distances = np.inf
    while len(centres) < k and weights.any():
        centres.append(cells.means[rng.choice(len(weights), p=weights / weights.sum())])
        min_sq_distances = np.minimum(
            min_sq_distances, ((cells.means - centres[-1]) ** 2).sum(axis=1)
        )
        weights = cells.sizes * min_sq_distances
    return np.array(centres)


def _run_local_lloyd(cells: CellSummary, centres: np.ndarray) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        assignments = squared_distances(cells.means, centres).argmin(axis=1)
        weights = (assignments == np.arange(len(centres))[:, None]) * cells.sizes
        sizes = weights.sum(axis=1, keepdims=True)
        means = np.divide(
            weights @ cells.means, sizes, out=centres.copy(), where=sizes > 0
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return centres


def _run_distributed_lloyd(
    points: DataFrame, initial_centres: Mapping[int, np.ndarray], anchors: np.ndarray
) -> dict[int, Clustering]:
    """Run Lloyd's algorithm on all items until it has converged for every k."""
    fits = {
        k: fit
        for k, (fit, _) in _assign_clusters(
            points, initial_centres, initial_centres
        ).items()
    }
    unconverged = [
        k
        for k, fit in fits.items()
        if not (fit.sizes.all() and np.isclose(fit.step, 0))
    ]
    for _ in range(_MAX_ITERATIONS):
        if not unconverged:
            return fits
        new_centres = {k: _update_centres(fits[k], anchors) for k in unconverged}
        results = _assign_clusters(
            points, new_centres, {k: fits[k].centres for k in unconverged}
        )
        for k, (new_fit, num_reassigned) in results.items():
            fit = fits[k]
            if (
                fit.sizes.all()
                and fit.step <= _CENTRE_SHIFT_TOLERANCE
                and num_reassigned <= _REASSIGNMENT_TOLERANCE * fit.sizes.sum()
            ):
                unconverged.remove(k)
            else:
                fits[k] = new_fit
    raise ConvergenceError(
        f"K-Means with {unconverged} clusters has not settled after {_MAX_ITERATIONS} passes"
    )


def _update_centres(fit: Clustering, anchors: np.ndarray) -> np.ndarray:
    """Return the cluster means, reinitializing each empty cluster at the anchor farthest from its nearest centre."""
    centres = fit.means.copy()
    for empty_cluster in np.flatnonzero(fit.sizes == 0):
        centres[empty_cluster] = anchors[
            squared_distances(anchors, centres).min(axis=1).argmax()
        ]
    return centres


def _assign_clusters(
    points: DataFrame,
    centres: Mapping[int, np.ndarray],
    prev_centres: Mapping[int, np.ndarray],
) -> dict[int, tuple[Clustering, int]]:
    """Assign items to clusters in one pass, returning the clustering and number of reassigned items for each k."""
    k_values = list(centres)
    num_features = centres[k_values[0]].shape[1]
    rows = (
        points.withColumn(
            "nearest",
            nearest_centres(
                "point", [*centres.values(), *(prev_centres[k] for k in k_values)]
            ),
        )
        .selectExpr(
            "point",
            "nearest",
            f"posexplode(slice(nearest, 1, {len(k_values)})) AS (fit, cluster)",
        )
        .groupBy("fit", "cluster")
        .agg(
            count("*").alias("size"),
            mean_point(num_features).alias("mean"),
            expr(f"count_if(cluster <> nearest[fit + {len(k_values)}]) AS switched"),
        )
        .collect()
    )
    results = {}
    for fit_index, k in enumerate(k_values):
        cluster_rows = [row for row in rows if row.fit == fit_index]
        means = centres[k].copy()
        sizes = np.zeros(len(centres[k]), dtype=np.int64)
        for row in cluster_rows:
            means[row.cluster], sizes[row.cluster] = row.mean, row.size
        results[k] = Clustering(centres[k], means, sizes), sum(
            row.switched for row in cluster_rows
        )
    return results


def _renumber_by_size(points: DataFrame, fit: Clustering) -> Clustering:
    min_item_ids: dict[int, str] = {}
    if len(set(fit.sizes)) < len(fit.sizes):
        assignments = points.withColumn(
            "cluster", get(nearest_centres("point", [fit.centres]), 0)
        )
        min_item_ids = dict(
            assignments.groupBy("cluster").agg(F.min("item_id")).collect()
        )
    order = sorted(
        range(len(fit.sizes)),
        key=lambda cluster: (-fit.sizes[cluster], min_item_ids.get(cluster, "")),
    )
    return Clustering(fit.centres[order], fit.means[order], fit.sizes[order])
