"""Euclidean distances from each row's feature vector to a fixed, bounded set of centres.

Small sets of centres use plain SQL. Hundreds of centres, or several sets at once, use matrix multiplication per Arrow
batch, which also avoids repeating code generation on every iteration of a fit.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from sparecast.functions.sql import array_of, double_literal, quoted

# Pickle this module by value so that executors can run the UDFs without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_DISTANCE_BINS = 8


class CellSummary(NamedTuple):
    """Per-cell means, sizes and mean squared radii for a set of points partitioned into small cells."""

    means: np.ndarray
    sizes: np.ndarray
    scatter: np.ndarray


def distances_to(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return an array column with the row's distance to each centre in a small set."""

    def distance_sql(centre: np.ndarray) -> str:
        diffs = (
            f"{quoted(name)} - {double_literal(coord)}"
            for name, coord in zip(features, centre, strict=True)
        )
        return "sqrt(" + " + ".join(f"pow({diff}, 2)" for diff in diffs) + ")"

    return expr(array_of(map(distance_sql, centres))).cast("array<double>")


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, with one row per point and one column per centre."""
    sq_distances = points @ (-2 * centres.T)
    sq_distances += np.einsum("ij,ij->i", points, points)[:, None]
    sq_distances += np.einsum("ij,ij->i", centres, centres)
    return np.maximum(sq_distances, 0, out=sq_distances)


def nearest_centres(points: Column | str, centre_sets: Sequence[np.ndarray]) -> Column:
    """Return an array column with the index of the nearest centre in each set."""

    def find_nearest(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch)
        indices = [
            squared_distances(matrix, centres).argmin(axis=1) for centres in centre_sets
        ]
        return _to_list_array(np.column_stack(indices).astype(np.int32))

    return arrow_udf(find_nearest, "array<int>")(points)


def nearest_cell(
    points: Column | str, group: Column | str, anchors: Sequence[np.ndarray]
) -> Column:
    """Assign each point a cell ID based on the nearest anchor in its group and a log2 distance bin.

    Binning by distance prevents distant outliers from being averaged with the points close to the anchor.
    """

    def assign_cells(batch: pa.Array, groups: pa.Array) -> pa.Array:
        matrix = to_matrix(batch)
        group_ids = groups.to_numpy()
        cell_ids = np.empty(len(group_ids), np.int32)
        for group_id in np.unique(group_ids):
            mask = group_ids == group_id
            sq_distances = squared_distances(matrix[mask], anchors[group_id])
            bin_ids = np.minimum(
                np.log2(1 + np.sqrt(sq_distances.min(axis=1))), _NUM_DISTANCE_BINS - 1
            ).astype(np.int32)
            cell_ids[mask] = sq_distances.argmin(axis=1) * _NUM_DISTANCE_BINS + bin_ids
        return pa.array(cell_ids)

    return arrow_udf(assign_cells, "int")(points, group)


def summed_distances(
    points: Column | str, group_summaries: Sequence[CellSummary]
) -> Column:
    """Return an array column with the estimated sum of distances from the row to all members of each group.

    A cell's mean and scatter give the exact mean squared distance to its members. The square root gets a
    second-order correction for within-cell spread, and is exact for a cell of identical points.
    """

    def estimate_sums(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch)
        sums = []
        for means, sizes, scatter in group_summaries:
            sq_dist_to_mean = squared_distances(matrix, means)
            mean_sq_dist = sq_dist_to_mean + (scatter + np.finfo(float).tiny)
            correction = 1 - (1 - (sq_dist_to_mean / mean_sq_dist) ** 2) / (
                4 * matrix.shape[1]
            )
            sums.append((np.sqrt(mean_sq_dist) * correction) @ sizes)
        return _to_list_array(np.column_stack(sums))

    return arrow_udf(estimate_sums, "array<double>")(points)


def to_matrix(batch: pa.Array) -> np.ndarray:
    return batch.flatten().to_numpy().reshape(len(batch), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
