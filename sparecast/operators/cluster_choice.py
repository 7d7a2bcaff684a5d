"""Reports that help a planner choose the number of clusters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from sparecast.frames import run_concurrently, create_local_df
from sparecast.functions.distances import nearest_centres
from sparecast.functions.numbers import percent
from sparecast.functions.sql import point, explode_with_keys
from sparecast.operators.kmeans import Clustering, fit_kmeans
from sparecast.operators.preprocessing import Scaling, apply_scaling
from sparecast.operators.segments import (
    compute_segment_quality,
    compute_segment_silhouettes,
)
from sparecast.scratch import materialize

_SWEEP_SCHEMA = "k int, n bigint, inertia double, silhouette double, calinski_harabasz double, davies_bouldin double, place int"


def sweep_cluster_counts(
    scaled: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int] = range(2, 10),
    seed: int = 42,
) -> DataFrame:
    """Fit k-means for each k below the number of distinct points, and rank the results by silhouette score."""
    spark = scaled.sparkSession
    num_distinct_points = scaled.select(*features).distinct().count()
    k_by_column = {f"k{k}": k for k in k_values if k < num_distinct_points}
    if not k_by_column:
        return create_local_df(spark, [], _SWEEP_SCHEMA)

    fits = fit_kmeans(scaled, features, list(k_by_column.values()), seed)
    cluster_columns = [
        f"clusters[{position}] AS {name}" for position, name in enumerate(k_by_column)
    ]
    labelled = materialize(
        _with_cluster_per_k(scaled, features, fits).selectExpr(
            "item_id", *features, *cluster_columns
        )
    )
    quality_rows, silhouette_rows = run_concurrently(
        spark,
        [
            lambda: compute_segment_quality(
                labelled, features, list(k_by_column)
            ).collect(),
            lambda: compute_segment_silhouettes(
                labelled, features, list(k_by_column), seed
            )
            .where("label IS NULL")
            .collect(),
        ],
    )
    silhouettes = {row.variable: row.silhouette for row in silhouette_rows}
    ranked = sorted(quality_rows, key=lambda row: (-silhouettes[row.variable], row.k))
    rows = [
        (
            row.k,
            row.n,
            row.inertia,
            silhouettes[row.variable],
            row.calinski_harabasz,
            row.davies_bouldin,
            rank,
        )
        for rank, row in enumerate(ranked, start=1)
    ]
    return create_local_df(spark, rows, _SWEEP_SCHEMA)


def compare_clusterings(
    items: DataFrame,
    scaling: Scaling,
    k_values: Sequence[int] = (3, 4, 5),
    seed: int = 42,
) -> DataFrame:
    """For each k, return every cluster's size and each feature's scaled `centre` and `raw_mean`."""
    features = [feature_scaling.feature for feature_scaling in scaling]
    scaled = materialize(
        apply_scaling(
            items.select("item_id", *features, point(features).alias("raw")), scaling
        )
    )
    fits = fit_kmeans(scaled, features, k_values, seed)
    exploded_clusters = explode_with_keys(fits, "clusters").alias("k", "cluster")
    exploded_features = explode_with_keys(features, point(features), "raw").alias(
        "feature", "scaled", "unscaled"
    )
    return (
        _with_cluster_per_k(scaled, features, fits)
        .select(*features, "raw", exploded_clusters)
        .select("k", "cluster", exploded_features)
        .groupBy("k", "cluster", "feature")
        .agg(
            count("*").alias("items"),
            avg("scaled").alias("centre"),
            avg("unscaled").alias("raw_mean"),
        )
        .withColumn(
            "pct",
            percent("items", F.sum("items").over(Window.partitionBy("k", "feature"))),
        )
        .select("k", "cluster", "feature", "items", "pct", "centre", "raw_mean")
    )


def _with_cluster_per_k(
    scaled: DataFrame, features: Sequence[str], fits: Mapping[int, Clustering]
) -> DataFrame:
    return scaled.withColumn(
        "clusters",
        nearest_centres(point(features), [fit.centres for fit in fits.values()]),
    )
