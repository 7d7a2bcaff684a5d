"""Fitted feature scaling and cluster centres, which can be persisted and used to assign new items to clusters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sparecast.frames import collect_bounded, create_local_df
from sparecast.guards import require_columns
from sparecast.operators.kmeans import fit_kmeans, with_clusters, with_nearest_centre
from sparecast.operators.preprocessing import (
    FeatureScaling,
    Scaling,
    apply_scaling,
    fit_scaling,
    build_scaling_table,
)
from sparecast.scratch import materialize

_MAX_FEATURES = 1_000


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """A fitted k-means model. `centres` has a row per cluster and a column per `scaling` feature, in scaled space."""

    scaling: Scaling
    centres: np.ndarray

    @property
    def features(self) -> list[str]:
        return [feature_scaling.feature for feature_scaling in self.scaling]

    def assign(self, items: DataFrame) -> DataFrame:
        """Scale the items' raw features, and add the nearest `cluster` and the `distance` to its centre."""
        require_columns(items, self.features, "items")
        return with_nearest_centre(
            apply_scaling(items, self.scaling), self.features, self.centres
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per feature, with its scaling and its coordinate in every centre."""
        rows = zip(
            self.features,
            range(len(self.scaling)),
            self.centres.T.tolist(),
            strict=True,
        )
        coordinates = create_local_df(
            spark, rows, "feature string, position int, centres array<double>"
        )
        return build_scaling_table(spark, self.scaling).join(coordinates, "feature")

    @classmethod
    def from_table(cls, table: DataFrame) -> ClusterModel:
        rows = [
            row.asDict() for row in collect_bounded(table, _MAX_FEATURES, "features")
        ]
        rows.sort(key=lambda row: row.pop("position"))
        centres = np.array([row.pop("centres") for row in rows]).T
        return cls([FeatureScaling(**row) for row in rows], centres)


def fit_cluster_model(
    items: DataFrame,
    features: Sequence[str],
    count: int = 4,
    seed: int = 42,
) -> tuple[ClusterModel, DataFrame]:
    """Scale the features and fit k-means with `count` clusters. `items` should be stored or materialized.

    Returns the model and a DataFrame of `item_id`, scaled features, `cluster`, `cluster_items` and `distance`.
    """
    require_columns(items, ["item_id", *features], "items")
    scaling = fit_scaling(items, features)
    scaled = materialize(apply_scaling(items.select("item_id", *features), scaling))
    clustering = fit_kmeans(scaled, features, [count], seed)[count]
    return ClusterModel(scaling, clustering.centres), with_clusters(
        scaled, features, clustering
    )
