"""Queries for monthly demand forecasts and their accuracy on the holdout period."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sparecast.config import Settings
from sparecast.jobs import backtests
from sparecast.operators import evaluation, intermittent
from sparecast.operators.demand import clip_negative_demand
from sparecast.operators.policy import with_available_stock
from sparecast.queries.context import (
    DEFAULT_SETTINGS,
    create_scratch_store,
    create_planning,
)
from sparecast.scratch import materialize

logger = logging.getLogger(__name__)


def croston_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each article's monthly demand rate using Croston's method and its bias-corrected SBA variant."""
    rates = intermittent.with_croston(_load_training_history(spark, data_dir, settings))
    return rates.select("item_id", "size_level", "gap_level", "croston", "croston_sba")


def croston_optimized_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast monthly demand rates using Croston's method with smoothing parameters optimized per article."""
    rates = intermittent.with_optimized_croston(
        _load_training_history(spark, data_dir, settings)
    )
    return rates.selectExpr(
        "item_id", "size_alpha", "gap_alpha", "croston_optimized AS forecast"
    )


def imapa_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each article's monthly demand rate using IMAPA, which averages over temporal aggregation levels."""
    return intermittent.with_imapa(
        _load_training_history(spark, data_dir, settings)
    ).selectExpr("item_id", "levels", "imapa AS forecast")


def tsb_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each article's monthly demand rate using TSB, whose estimate decays when an item stops selling."""
    rates = intermittent.with_tsb(_load_training_history(spark, data_dir, settings))
    return rates.selectExpr("item_id", "size_level", "probability", "tsb AS forecast")


def holdout_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return actual demand and whole-unit forecasts from six models for each article and holdout month."""
    backtest = intermittent.run_holdout_backtest(
        _load_catalogue_history(spark, data_dir, settings), settings.split
    )
    return evaluation.explode_backtest(backtest, settings.split.test_months)


def item_model_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return accuracy metrics per article and model, computed from monthly forecast errors."""
    backtest = intermittent.run_holdout_backtest(
        _load_catalogue_history(spark, data_dir, settings), settings.split
    )
    return evaluation.with_monthly_metrics(backtest).select(
        "item_id",
        "model",
        "actual_total",
        "forecast_total",
        "bias",
        "abs_error",
        "mae",
        "mse",
        "rmse",
        "mape",
        "wape",
        "bias_pct",
        "demand_case",
    )


def horizon_total_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return catalogue-wide accuracy metrics per model, computed from holdout period totals."""
    backtest = intermittent.run_holdout_backtest(
        _load_catalogue_history(spark, data_dir, settings), settings.split
    )
    return evaluation.compute_horizon_total_metrics(
        evaluation.with_horizon_totals(backtest)
    )


def winner_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the number of forecastable items for which each model is best, and its accuracy on those items."""
    backtest = intermittent.run_holdout_backtest(
        _load_forecastable_history(spark, data_dir, settings), settings.split
    )
    return evaluation.winner_summary(
        materialize(evaluation.best_model_per_item(backtest)), settings.split.horizon
    )


def forecast_purchase_needs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast upcoming demand with each forecastable item's best model and compare it with available stock."""
    passthrough_cols = ["available", "history"]
    items = with_available_stock(
        _load_forecastable_history(spark, data_dir, settings)
    ).selectExpr("*", "series AS history")
    best_models = evaluation.best_model_per_item(
        intermittent.run_holdout_backtest(items, settings.split, passthrough_cols),
        passthrough_cols,
    )
    forecast_months = settings.calendar.coming_months(settings.horizon)
    return intermittent.compute_purchase_needs(
        best_models.withColumnRenamed("history", "series"), forecast_months
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest six models per forecastable item, refitting before each holdout month, and flag systematic bias."""
    return backtests.run_walk_forward(
        create_planning(spark, data_dir, settings), create_scratch_store(spark)
    ).table("forecasts")


def forecast_stock_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate the stockouts and excess stock from buying exactly each model's forecast in the holdout period."""
    return backtests.run_stock_impact(
        create_planning(spark, data_dir, settings), create_scratch_store(spark)
    ).table("impact")


def balanced_model_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each forecastable item the best model for its cluster by accuracy, bias and stock impact."""
    return backtests.run_balanced_selection(
        create_planning(spark, data_dir, settings), create_scratch_store(spark)
    ).table("selection")


def seasonal_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each article's holdout months using seasonal naive and seasonal exponential smoothing models."""
    return backtests.run_seasonal_backtest(
        create_planning(spark, data_dir, settings), create_scratch_store(spark)
    ).table("forecasts")


def _load_catalogue_history(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return clip_negative_demand(
        create_planning(spark, data_dir, settings).catalogue_history()
    )


def _load_forecastable_history(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return clip_negative_demand(
        create_planning(spark, data_dir, settings).forecastable()
    )


def _load_training_history(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return intermittent.split_holdout(
        _load_catalogue_history(spark, data_dir, settings), settings.split
    )
