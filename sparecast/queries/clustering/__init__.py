"""Queries that cluster forecastable items by demand: model selection, evaluation, profiling and reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparecast.config import Settings
from sparecast.jobs.clustering import load_cluster_model
from sparecast.operators import alternative_clusters, cluster_choice, labels, segments
from sparecast.operators.cluster_model import fit_cluster_model
from sparecast.operators.features import with_demand_features
from sparecast.operators.preprocessing import apply_scaling, fit_scaling
from sparecast.operators.profiling import compute_class_profiles
from sparecast.operators.projection import with_principal_components
from sparecast.queries.context import (
    DEFAULT_SETTINGS,
    create_scratch_store,
    create_planning,
)
from sparecast.scratch import materialize


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score and rank K-Means models with 2 to 9 clusters so that a planner can choose the cluster count."""
    options = settings.clustering
    return cluster_choice.sweep_cluster_counts(
        _load_scaled_features(spark, data_dir, settings),
        options.features,
        seed=options.seed,
    )


def clustering_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare cluster sizes, centroids and feature means for 3, 4 and 5 clusters."""
    options = settings.clustering
    items = create_planning(spark, data_dir, settings).forecastable_features(
        options.features
    )
    return cluster_choice.compare_clusterings(
        items, fit_scaling(items, options.features), seed=options.seed
    )


def cluster_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cluster's labels and the count, mean, median, spread and range of its unscaled features."""
    options = settings.clustering
    items, cluster_labels = create_planning(spark, data_dir, settings).clustered_items(
        options.features
    )
    profiles = compute_class_profiles(materialize(items), ["cluster"], options.features)
    profile_cols = profiles.columns[profiles.columns.index("feature") :]
    return labels.with_cluster_labels(
        profiles.selectExpr("int(label) AS cluster", *profile_cols), cluster_labels
    )


def segment_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the compactness and separation of the frequency, trend and variability classes."""
    label_cols = ("frequency_class", "trend_class", "variability_class")
    return segments.compute_segment_quality(
        _load_scaled_features(spark, data_dir, settings, *label_cols),
        settings.clustering.features,
        label_cols,
    )


def segment_silhouette(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the mean silhouette per trend class and overall, without computing all pairwise distances."""
    options = settings.clustering
    scaled_df = _load_scaled_features(spark, data_dir, settings, "trend_class")
    silhouettes = segments.compute_segment_silhouettes(
        scaled_df, options.features, ["trend_class"], options.seed
    )
    return silhouettes.selectExpr(
        "coalesce(label, 'all') AS segment", "items", "silhouette"
    )


def segment_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each frequency class with the overall population and flag its most distinctive features."""
    features = settings.clustering.features
    items = create_planning(spark, data_dir, settings).forecastable_features(
        [*features, "frequency_class"]
    )
    return segments.compute_segment_profiles(
        items,
        apply_scaling(items, fit_scaling(items, features)),
        features,
        "frequency_class",
    )


def pca_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project each item onto the first three principal components of the scaled features."""
    features = settings.clustering.features
    return with_principal_components(
        _load_scaled_features(spark, data_dir, settings), features
    ).drop(*features)


def cluster_model_reuse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign clusters to planned items with positive net sales, using a saved model `fitted` on eligible items only."""
    options = settings.clustering
    run_date = settings.calendar.run_date
    items_with_sales = (
        create_planning(spark, data_dir, settings)
        .eligibility(options.features)
        .where("units_24m > 0")
    )
    items = materialize(
        with_demand_features(items_with_sales).selectExpr(
            "item_id", "eligible AS fitted", *options.features
        )
    )
    model, _ = fit_cluster_model(
        items.where("fitted"), options.features, options.count, options.seed
    )
    store = create_scratch_store(spark)
    store.save("cluster_model", run_date, model=model.to_table(spark))
    return (
        load_cluster_model(store, run_date, "cluster_model")
        .assign(items)
        .select("item_id", "fitted", "cluster", "distance")
    )


def alternative_clusterings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each item's K-Means, mixture model, hierarchical and density-based clusters, and flag outliers."""
    options = settings.clustering
    items = create_planning(spark, data_dir, settings).forecastable_features(
        options.features
    )
    model, clustered_df = fit_cluster_model(
        items, options.features, options.count, options.seed
    )
    scaled_df = clustered_df.selectExpr(
        "item_id", "cluster AS kmeans_cluster", *options.features
    )
    return alternative_clusters.with_alternative_clusters(
        scaled_df, model.centres, options
    ).drop(*options.features)


def clustering_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the adjusted Rand index between K-Means and each alternative clustering method."""
    assignments = alternative_clusterings(spark, data_dir, settings)
    return alternative_clusters.compute_adjusted_rand_index(
        assignments, "kmeans_cluster", alternative_clusters.METHODS
    )


def _load_scaled_features(
    spark: SparkSession, data_dir: str, settings: Settings, *class_cols: str
) -> DataFrame:
    features = settings.clustering.features
    items = create_planning(spark, data_dir, settings).forecastable_features(
        [*features, *class_cols]
    )
    return materialize(apply_scaling(items, fit_scaling(items, features)))
