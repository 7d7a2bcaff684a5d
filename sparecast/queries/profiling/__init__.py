"""Feature profiling queries for forecastable items: distributions, redundancy and scaling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sparecast.config import CANDIDATE_FEATURES, PROFILE_FEATURES, Settings
from sparecast.frames import unpivot_features, create_local_df, log_findings
from sparecast.operators import correlation, preprocessing, profiling
from sparecast.operators.behaviour import BEHAVIOUR_CLASSES
from sparecast.operators.power_transform import fit_powers
from sparecast.operators.quantiles import compute_approx_percentiles
from sparecast.queries.context import (
    DEFAULT_SETTINGS,
    create_scratch_store,
    create_planning,
)

logger = logging.getLogger(__name__)


def behaviour_class_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the forecastable item count and feature statistics for each behaviour class."""
    items = create_planning(spark, data_dir, settings).forecastable_features(
        [*PROFILE_FEATURES, *BEHAVIOUR_CLASSES]
    )
    return profiling.compute_class_profiles(
        items, list(BEHAVIOUR_CLASSES), PROFILE_FEATURES
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return pairwise correlations of the candidate features, flagging redundant pairs."""
    items = create_planning(spark, data_dir, settings).forecastable_features(
        CANDIDATE_FEATURES
    )
    return correlation.compute_feature_correlations(items, CANDIDATE_FEATURES)


def feature_pruning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which candidate features remain after dropping those highly correlated with an earlier feature."""
    items = create_planning(spark, data_dir, settings).forecastable_features(
        CANDIDATE_FEATURES
    )
    return correlation.prune_features(items, CANDIDATE_FEATURES)


def feature_distributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the range, exact percentiles and distribution shape of each clustering feature."""
    features = settings.clustering.features
    return profiling.compute_feature_distributions(
        create_planning(spark, data_dir, settings).forecastable_features(features),
        features,
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate percentiles of each clustering feature in a single pass."""
    features = settings.clustering.features
    values = unpivot_features(
        create_planning(spark, data_dir, settings).forecastable_features(features),
        features,
    )
    return compute_approx_percentiles(values, ["feature"], (1, 5, 25, 50, 75, 95, 99))


def feature_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return item counts in 30 equal-width bins for each clustering feature."""
    features = settings.clustering.features
    return profiling.compute_feature_histograms(
        create_planning(spark, data_dir, settings).forecastable_features(features),
        features,
    )


def feature_box_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return box plot statistics (quartiles, whiskers and outliers) for each clustering feature."""
    features = settings.clustering.features
    return profiling.compute_boxplot_stats(
        create_planning(spark, data_dir, settings).forecastable_features(features),
        features,
    )


def power_transform_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the Yeo-Johnson lambda that brings each clustering feature closest to a normal distribution."""
    features = settings.clustering.features
    fits = fit_powers(
        create_planning(spark, data_dir, settings).forecastable_features(features),
        features,
    )
    rows = [(feature, *fit) for feature, fit in fits.items()]
    return create_local_df(
        spark, rows, "feature string, yj_lambda double, log_likelihood double"
    )


def preprocessing_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the clipping and transform chosen for each clustering feature and their effect on its distribution."""
    features = settings.clustering.features
    items = create_planning(spark, data_dir, settings).forecastable_features(features)
    return preprocessing.audit_scaling(
        items, preprocessing.fit_scaling(items, features)
    )


def scaled_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the clustering features after clipping, transforming and robust scaling. Save the fitted parameters."""
    features = settings.clustering.features
    items = create_planning(spark, data_dir, settings).forecastable_features(features)
    scaling = preprocessing.fit_scaling(items, features)
    create_scratch_store(spark).save(
        "scaling",
        settings.calendar.run_date,
        scaling=preprocessing.build_scaling_table(spark, scaling),
    )
    scaled = preprocessing.apply_scaling(items, scaling)
    log_findings(
        logger,
        "Features that may dominate",
        profiling.flag_dominant_features(scaled, features).where("needs_review"),
    )
    return scaled


def scale_dominance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the dispersion of each scaled feature, flagging those that could still dominate the distance metric."""
    features = settings.clustering.features
    items = create_planning(spark, data_dir, settings).forecastable_features(features)
    return profiling.flag_dominant_features(
        preprocessing.apply_scaling(items, preprocessing.fit_scaling(items, features)),
        features,
    )
