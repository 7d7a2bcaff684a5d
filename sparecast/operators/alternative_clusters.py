"""Validate K-Means clusters against alternative methods that assume different cluster shapes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, var_pop, when

from sparecast.config import ClusterSettings
from sparecast.frames import run_concurrently, join_by_item
from sparecast.functions.distances import distances_to
from sparecast.operators.density import NOISE, with_density_clusters
from sparecast.operators.kmeans import fit_kmeans
from sparecast.operators.mixture import with_mixture_clusters
from sparecast.operators.profiling import unpivot_class_labels

METHODS = ("mixture_cluster", "hierarchical_cluster", "density_cluster")


def with_alternative_clusters(
    scaled_items: DataFrame, centroids: np.ndarray, settings: ClusterSettings
) -> DataFrame:
    """Add a label column for each of the three `METHODS`, `mixture_probability`, and the `fits_no_group` noise flag.

    `scaled_items` must be stored or materialized, and `centroids` are its K-Means centroids. All methods use every
    feature, run to convergence, and are deterministic regardless of partitioning.
    """
    features = settings.features
    items = scaled_items.select("item_id", *features)
    fit_jobs = [
        lambda: with_mixture_clusters(items, features, centroids),
        lambda: with_hierarchical_clusters(
            items, features, settings.count, settings.seed
        ),
        lambda: with_density_clusters(
            items, features, settings.density_radius, settings.density_min_items
        ),
    ]
    labelled = join_by_item(
        scaled_items,
        *(
            df.drop(*features)
            for df in run_concurrently(scaled_items.sparkSession, fit_jobs)
        ),
    )
    return labelled.select(
        *scaled_items.columns,
        *METHODS,
        "mixture_probability",
        expr(f"density_cluster = {NOISE} AS fits_no_group"),
    )


def with_hierarchical_clusters(
    items: DataFrame, features: Sequence[str], k: int, seed: int = 42
) -> DataFrame:
    """Add `hierarchical_cluster` by bisecting the highest-SSE cluster until there are `k` or none can be split."""
    cluster = col("hierarchical_cluster")
    sse = sum(
        when(F.min(name) < F.max(name), var_pop(name)).otherwise(0) for name in features
    ) * count("*")
    items = items.withColumn("hierarchical_cluster", lit(0))
    for new_cluster_id in range(1, k):
        sse_by_cluster = dict(sorted(items.groupBy(cluster).agg(sse).collect()))
        if not any(sse_by_cluster.values()):
            break
        in_split_cluster = cluster == max(sse_by_cluster, key=sse_by_cluster.get)
        distances = distances_to(
            features,
            fit_kmeans(items.where(in_split_cluster), features, [2], seed)[2].centres,
        )
        should_reassign = in_split_cluster & (get(distances, 1) < get(distances, 0))
        items = items.withColumn(
            "hierarchical_cluster",
            when(should_reassign, new_cluster_id).otherwise(cluster),
        )
    return items


def compute_adjusted_rand_index(
    items: DataFrame, base_col: str, other_cols: Sequence[str]
) -> DataFrame:
    """Compute the adjusted Rand index of each of `other_cols` against `base_col`: 1 if identical, about 0 if random.

    The index is derived from cluster sizes (Hubert and Arabie, 1985), so item pairs are never materialized.
    """
    grouping_sets = [
        ["variable", "label", base_col],
        ["variable", "label"],
        ["variable", base_col],
        ["variable"],
    ]
    pair_counts = (
        unpivot_class_labels(items, other_cols, keep=[base_col])
        .groupingSets(grouping_sets, "variable", "label", base_col)
        .agg(
            F.grouping_id().alias("grouping"),
            expr("count(*) * (count(*) - 1d) / 2 AS pairs"),
        )
    )
    expected = "try_divide(in_other * in_base, in_total)"
    return (
        pair_counts.groupBy(col("variable").alias("method"))
        .agg(
            expr("int(count_if(grouping = 1)) AS groups"),
            *[
                expr(f"sum(pairs) FILTER (WHERE grouping = {grouping_id}) AS {name}")
                for grouping_id, name in enumerate(
                    ("in_both", "in_other", "in_base", "in_total")
                )
            ],
        )
        .selectExpr(
            "method",
            "groups",
            f"try_divide(in_both - {expected}, (in_other + in_base) / 2 - {expected}) AS adjusted_rand",
        )
    )
