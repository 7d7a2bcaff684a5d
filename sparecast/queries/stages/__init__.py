"""Query wrappers for the planning stages. Each runs its job against a new store and returns the main output table.

A standalone stage reads its input directly from the ERP tables instead of from upstream stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparecast.config import CANDIDATE_FEATURES, Settings
from sparecast.jobs import (
    baselines,
    clustering,
    cycle,
    eligibility,
    features,
    model_selection,
)
from sparecast.queries.context import (
    DEFAULT_SETTINGS,
    create_scratch_store,
    create_planning,
)
from sparecast.scratch import materialize

_HISTORY_COLUMNS = (
    "description",
    "category",
    "subcategory",
    "item_type",
    "brand",
    "uom",
    "series",
)


def forecast_eligibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each planned item's forecast eligibility, with the reason for any exclusion."""
    history = create_planning(spark, data_dir, settings).planned_history()
    return eligibility.run_eligibility(
        history, create_scratch_store(spark), settings
    ).table("decisions")


def clustering_input(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the clustering input features for the forecastable items."""
    eligible_items = create_planning(spark, data_dir, settings).identified_forecastable(
        CANDIDATE_FEATURES
    )
    snapshot = features.run_features(
        eligible_items, create_scratch_store(spark), settings
    )
    return snapshot.table("features").select(
        "item_id", "brand", *settings.clustering.features
    )


def item_clustering(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each forecastable item's cluster, with the cluster's demand type and candidate models."""
    items = create_planning(spark, data_dir, settings).forecastable_features(
        [*settings.clustering.features, *_HISTORY_COLUMNS]
    )
    return clustering.run_clustering(
        items, items, create_scratch_store(spark), settings
    ).table("clusters")


def cluster_baseline_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each forecastable item the best fixed and rolling baselines for its cluster."""
    clustered_items, _ = create_planning(spark, data_dir, settings).clustered_items(
        _HISTORY_COLUMNS
    )
    return baselines.run_baselines(
        materialize(clustered_items), create_scratch_store(spark), settings
    ).table("selection")


def best_model_per_item(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the model with the best holdout accuracy for each forecastable item."""
    history = create_planning(spark, data_dir, settings).forecastable()
    return model_selection.run_model_selection(
        history, create_scratch_store(spark), settings
    ).table("winners")


def planning_cycle_resume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stop a planning cycle after its second stage, resume it, and return the final result."""
    planning = create_planning(spark, data_dir, settings)
    store = create_scratch_store(spark)
    cycle.run_cycle(planning, store, stop_after=eligibility.STAGE)
    cycle.run_cycle(planning, store)
    return cycle.load_cycle_result(store, settings.calendar.run_date)
