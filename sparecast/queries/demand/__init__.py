"""Queries for monthly demand, demand features and behaviour classes per article."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparecast.config import Settings
from sparecast.operators import demand
from sparecast.operators.behaviour import BEHAVIOUR_CLASSES, with_behaviour_classes
from sparecast.operators.features import GAP_FEATURES, SIZE_FEATURES, TREND_FEATURES
from sparecast.queries.context import DEFAULT_SETTINGS, create_planning


def monthly_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return net units per article and month of history, including months with no sales."""
    return demand.to_panel(
        create_planning(spark, data_dir, settings).catalogue_history(),
        settings.calendar.months,
    )


def annual_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return net units per article and calendar year, including the current partial year."""
    return demand.aggregate_annual_demand(
        create_planning(spark, data_dir, settings).catalogue_history(),
        settings.calendar.months,
    )


def negative_demand_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the item-months where returns exceed sales. Forecasting clips these to zero."""
    return demand.audit_negative_demand(
        create_planning(spark, data_dir, settings).catalogue_history(),
        settings.calendar.months,
    )


def demand_size_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the level, dispersion and peak features of each article's monthly demand."""
    return (
        create_planning(spark, data_dir, settings)
        .catalogue_features()
        .select("item_id", *SIZE_FEATURES)
    )


def demand_gap_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return demand intermittency features for each article."""
    return (
        create_planning(spark, data_dir, settings)
        .catalogue_features()
        .select("item_id", *GAP_FEATURES)
    )


def demand_trend_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return trend and year-over-year seasonality features for each article."""
    return (
        create_planning(spark, data_dir, settings)
        .catalogue_features()
        .select("item_id", *TREND_FEATURES)
    )


def behaviour_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return eight human-readable demand behaviour labels for each article."""
    classified = with_behaviour_classes(
        create_planning(spark, data_dir, settings).catalogue_features()
    )
    return classified.select("item_id", *BEHAVIOUR_CLASSES)
