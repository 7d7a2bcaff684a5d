"""A Gaussian mixture with full covariances, fitted by expectation-maximization (EM).

MLlib's implementation initializes from a sample that depends on how the rows are partitioned, and lets a component
collapse onto identical items. This one initializes from given clusters and applies a variance floor. Each iteration
is a single aggregation.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from sparecast.errors import ConvergenceError
from sparecast.functions.distances import squared_distances, to_matrix
from sparecast.functions.sql import point

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VARIANCE_FLOOR = 1e-4
# A fit has converged when an iteration changes the mean log-likelihood per item by less than this.
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_ITERATIONS = 500


class Mixture(NamedTuple):
    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def memberships(self, points: np.ndarray) -> tuple[np.ndarray, float]:
        """Return each point's responsibilities (component posteriors) and the total log-likelihood up to a constant."""
        cov_chol = np.linalg.cholesky(self.covariances)
        whitened = np.linalg.inv(cov_chol) @ (points.T - self.means[:, :, None])
        log_probs = (
            np.log(self.shares)
            - np.linalg.slogdet(cov_chol)[1]
            - (whitened**2).sum(axis=1).T / 2
        )
        log_norm = np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
        return np.exp(log_probs - log_norm), log_norm.sum()


def with_mixture_clusters(
    items: DataFrame, features: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Fit a mixture initialized from `centres`, and add `mixture_cluster` and its `mixture_probability`."""
    mixture = (
        _fit_mixture(items.select(point(features).alias("point")), centres)
        if len(centres)
        else None
    )

    def predict_cluster(batch: pa.Array) -> pa.Array:
        responsibilities, _ = mixture.memberships(to_matrix(batch))
        fields = responsibilities.argmax(axis=1).astype(np.int32), responsibilities.max(
            axis=1
        )
        return pa.StructArray.from_arrays(fields, ["cluster", "probability"])

    prediction = arrow_udf(predict_cluster, "cluster int, probability double")(
        point(features)
    )
    return items.withColumns(
        {
            "mixture_cluster": prediction.cluster,
            "mixture_probability": prediction.probability,
        }
    )


def _fit_mixture(points: DataFrame, centres: np.ndarray) -> Mixture:
    def assign_to_nearest_centre(matrix: np.ndarray) -> tuple[np.ndarray, float]:
        return (
            np.eye(len(centres))[squared_distances(matrix, centres).argmin(axis=1)],
            -np.inf,
        )

    mixture, prev_log_likelihood = _run_em_step(
        points, assign_to_nearest_centre, centres.shape
    )
    for _ in range(_MAX_ITERATIONS):
        mixture, log_likelihood = _run_em_step(
            points, mixture.memberships, centres.shape
        )
        if abs(log_likelihood - prev_log_likelihood) < _CONVERGENCE_TOLERANCE:
            return mixture
        prev_log_likelihood = log_likelihood
    raise ConvergenceError(
        f"The mixture has not settled after {_MAX_ITERATIONS} passes"
    )


def _run_em_step(
    points: DataFrame, e_step, shape: tuple[int, int]
) -> tuple[Mixture, float]:
    """Run one EM iteration, returning the updated mixture and the mean log-likelihood from the E-step."""

    def compute_sufficient_stats(batches):
        for batch in batches:
            matrix = to_matrix(batch["point"])
            responsibilities, log_likelihood = e_step(matrix)
            # Prepend a column of ones so one matrix product yields each component's size, sums and cross-products.
            augmented = np.column_stack([np.ones(len(matrix)), matrix])
            stats = np.append(
                (augmented.T * responsibilities.T[:, None, :]) @ augmented,
                log_likelihood,
            )
            yield pa.record_batch({"cell": np.arange(len(stats)), "total": stats})

    rows = (
        points.mapInArrow(compute_sufficient_stats, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    *stats, log_likelihood = (total for _, total in sorted(rows))
    num_components, num_features = shape
    moments = np.reshape(stats, (num_components, num_features + 1, num_features + 1))
    sizes = moments[:, 0, 0] + np.finfo(float).eps
    means = moments[:, 0, 1:] / sizes[:, None]
    second_moments = moments[:, 1:, 1:] / sizes[:, None, None]
    covariances = (
        second_moments
        - means[:, :, None] * means[:, None, :]
        + _VARIANCE_FLOOR * np.eye(num_features)
    )
    return (
        Mixture(sizes / sizes.sum(), means, covariances),
        log_likelihood / sizes.sum(),
    )
