"""Intermittent demand forecasting models.

Each `with_*` function trains on the entire input `series`, which must be non-negative, and adds a monthly
demand rate that is constant over the forecast horizon. Items with no sales get 0.

References: Croston (1972); Syntetos and Boylan (2005) for SBA; Teunter, Syntetos and Babai (2011) for TSB;
Petropoulos and Kourentzes (2015) for IMAPA.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, map_from_arrays

from sparecast.functions import series
from sparecast.functions.numbers import whole_units
from sparecast.functions.smoothing import mean_block_rate, tuned_levels
from sparecast.operators.demand import month_at
from sparecast.periods import WINDOW_MONTHS, HoldoutSplit

MODELS = (
    "croston",
    "croston_optimized",
    "croston_sba",
    "dummy_mean_24",
    "imapa",
    "tsb",
)


def split_holdout(history: DataFrame, split: HoldoutSplit) -> DataFrame:
    """Move the test months from `series` to `actual` to prevent data leakage."""
    return history.withColumns(
        {
            "actual": expr(series.last("series", split.horizon)),
            "series": expr(series.first("series", split.train_length)),
        }
    )


def _with_sizes_and_gaps(history: DataFrame) -> DataFrame:
    """Add the demand `sizes` and inter-demand intervals (`gaps`) shared by the models, unless already present."""
    if {"sizes", "gaps"} <= set(history.columns):
        return history
    return (
        history.withColumn("positions", expr(series.sale_positions("series")))
        .withColumns(
            {
                "sizes": expr(series.positives("series")),
                "gaps": expr(series.steps("positions")),
            }
        )
        .drop("positions")
    )


def with_croston(history: DataFrame, weight: float = 0.1) -> DataFrame:
    """Add `croston` (smoothed demand size / smoothed interval) and the bias-corrected `croston_sba`."""
    return (
        _with_sizes_and_gaps(history)
        .withColumn("size_level", expr(series.exp_smoothing_level("sizes", weight)))
        .withColumn("gap_level", expr(series.exp_smoothing_level("gaps", weight)))
        .withColumn("croston", expr("coalesce(size_level / gap_level, 0d)"))
        .withColumn("croston_sba", col("croston") * (1 - weight / 2))
    )


def with_optimized_croston(history: DataFrame) -> DataFrame:
    """Add `croston_optimized`, with the smoothing parameters `size_alpha` and `gap_alpha` tuned per item."""
    return (
        _with_sizes_and_gaps(history)
        .withColumn("fits", tuned_levels(array("sizes", "gaps")))
        .withColumns(
            {
                "size_alpha": expr("fits[0].weight"),
                "gap_alpha": expr("fits[1].weight"),
                "croston_optimized": expr(
                    "coalesce(fits[0].level / fits[1].level, 0d)"
                ),
            }
        )
        .drop("fits")
    )


def with_tsb(
    history: DataFrame, size_weight: float = 0.1, probability_weight: float = 0.1
) -> DataFrame:
    """Add `tsb`, the smoothed demand size times the smoothed demand `probability`, which decays without sales."""
    demand_indicator = "transform(series, y -> if(y > 0, 1d, 0d))"
    return (
        _with_sizes_and_gaps(history)
        .withColumn(
            "size_level", expr(series.exp_smoothing_level("sizes", size_weight))
        )
        .withColumn(
            "probability",
            expr(series.exp_smoothing_level(demand_indicator, probability_weight)),
        )
        .withColumn("tsb", expr("coalesce(size_level * probability, 0d)"))
    )


def with_imapa(history: DataFrame) -> DataFrame:
    """Add `imapa`, the mean rate across aggregation levels from 1 to `levels` months (the rounded mean interval)."""
    return (
        _with_sizes_and_gaps(history)
        .withColumn("levels", expr(f"int(coalesce(rint({series.mean('gaps')}), 0))"))
        .withColumn("imapa", mean_block_rate("series", "levels"))
    )


def with_trailing_mean(history: DataFrame) -> DataFrame:
    """Add `dummy_mean_24`, the trailing 24-month mean, as a baseline for the other models."""
    return history.withColumn(
        "dummy_mean_24", expr(series.mean(series.last("series", WINDOW_MONTHS)))
    )


def with_forecasts(history: DataFrame) -> DataFrame:
    """Add `forecasts`, a map from each of the `MODELS` to its monthly rate in whole units."""
    rates = history
    for model_fn in (
        with_imapa,
        with_optimized_croston,
        with_croston,
        with_tsb,
        with_trailing_mean,
    ):
        rates = model_fn(rates)
    forecasts = map_from_arrays(lit(list(MODELS)), array(*map(whole_units, MODELS)))
    return rates.select(*history.columns, forecasts.alias("forecasts"))


def run_holdout_backtest(
    history: DataFrame, split: HoldoutSplit, keep: Sequence[str] = ()
) -> DataFrame:
    """Fit all `MODELS` on the training months and pair their forecasts with the holdout actuals (see `evaluation`)."""
    return (
        with_forecasts(split_holdout(history.select("item_id", *keep, "series"), split))
        .selectExpr(
            "item_id", *keep, "actual", "explode_outer(forecasts) AS (model, units)"
        )
        .selectExpr(
            "item_id",
            *keep,
            "model",
            "actual",
            f"array_repeat(units, {split.horizon}) AS forecast",
        )
    )


def walk_forward(history: DataFrame, split: HoldoutSplit) -> DataFrame:
    """Refit all `MODELS` for each test month on an expanding window. Return one row per item, model and month."""
    origins = f"explode(sequence({split.train_length}, {len(split.months) - 1})) AS train_months"
    folds = history.selectExpr("item_id", "series", origins).withColumns(
        {
            "actual": expr("series[train_months]"),
            "series": expr(series.first("series", "train_months")),
        }
    )
    return (
        with_forecasts(folds)
        .selectExpr("*", "explode_outer(forecasts) AS (model, forecast)")
        .withColumn("month", month_at("train_months", split.months))
        .select("item_id", "model", "month", "train_months", "actual", "forecast")
    )


def compute_purchase_needs(
    items: DataFrame, forecast_months: Sequence[date]
) -> DataFrame:
    """Compute each item's shortfall and stockout month from `available` stock, fitting its `model` on all of `series`."""
    horizon = len(forecast_months)
    stockout_index = f"array_min(filter(sequence(0, {horizon - 1}), i -> (i + 1) * monthly_forecast > available))"
    return (
        with_forecasts(items.select("item_id", "model", "available", "series"))
        .selectExpr(
            "item_id", "model", "forecasts[model] AS monthly_forecast", "available"
        )
        .withColumns(
            {
                "shortfall": expr(
                    f"greatest({horizon} * monthly_forecast - available, 0d)"
                ),
                "stockout_month": month_at(stockout_index, forecast_months),
            }
        )
    )
