"""Principal component analysis (PCA) for visualizing features in three dimensions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from sparecast.functions.sql import double_literal, point, quoted
from sparecast.operators.cells import mean_point


def with_principal_components(
    items: DataFrame, features: Sequence[str], num_components: int = 3
) -> DataFrame:
    """Add component scores (`pc1`, `pc2`, ...) and explained variance ratios (`explained_1`, ...).

    MLlib computes the components, but its scores are not centred and their signs are arbitrary. Here scores
    have mean 0, and each component is oriented so that its largest-magnitude coefficient is positive.
    """
    points = items.select(point(features).alias("point"))
    row_count, means = points.agg(count("*"), mean_point(len(features))).first()
    components = np.zeros((num_components, len(features)))
    explained_variance = np.zeros(num_components)
    if row_count > 1:
        model = PCA(k=num_components, inputCol="point").fit(
            points.select(array_to_vector("point").alias("point"))
        )
        components = model.pc.toArray().T
        explained_variance = np.nan_to_num(model.explainedVariance.toArray())

    centred = [
        f"({quoted(name)} - {double_literal(mean or 0)})"
        for name, mean in zip(features, means, strict=True)
    ]
    columns = {}
    for i, component in enumerate(components, start=1):
        weights = component * np.sign(component[np.abs(component).argmax()])
        terms = (
            f"{value} * {double_literal(weight)}"
            for value, weight in zip(centred, weights, strict=True)
        )
        columns[f"pc{i}"] = expr(" + ".join(terms))
    for i, variance_ratio in enumerate(explained_variance.tolist(), start=1):
        columns[f"explained_{i}"] = lit(variance_ratio)
    return items.withColumns(columns)
