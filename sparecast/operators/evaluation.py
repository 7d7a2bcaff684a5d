"""Forecast evaluation on a holdout period.

A *backtest* has one row per item and `model`, with `actual` and `forecast` as arrays over the test months.
Error is actual minus forecast, so a positive error indicates under-forecasting.

Monthly errors can cancel out in metrics on horizon totals, so those are not comparable with monthly metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    row_number,
    sqrt,
    try_divide,
)

from sparecast.frames import broadcast_if_small, union_all
from sparecast.functions import series
from sparecast.functions.numbers import (
    snap_to_zero,
    finite_or_null,
    first_match,
    percent,
    round_half_even,
)
from sparecast.operators.baselines import FAMILIES
from sparecast.operators.demand import month_at
from sparecast.operators.quantiles import compute_exact_quantiles
from sparecast.operators.ranking import top_n_per_group

BEST_MODEL_COLUMNS = (
    "item_id",
    "model",
    "actual_total",
    "forecast_total",
    "abs_error",
    "rmse",
    "wape",
)


def explode_backtest(
    backtest: DataFrame, test_months: Sequence[date], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode a backtest into one row per item, month and model."""
    exploded = backtest.selectExpr(
        "item_id",
        "model",
        "forecast",
        *keep,
        "posexplode_outer(actual) AS (position, actual)",
    )
    return exploded.select(
        "item_id",
        month_at("position", test_months).alias("month"),
        "model",
        "actual",
        expr("forecast[position] AS forecast"),
        *keep,
    )


def filter_forecasts(
    monthly_forecasts: DataFrame, item_ids: Sequence[str], models: Sequence[str] = ()
) -> DataFrame:
    """Filter `explode_backtest` output by item and optionally by model, sorted by item, month and model."""
    filtered = monthly_forecasts.where(col("item_id").isin(*item_ids))
    if models:
        filtered = filtered.where(col("model").isin(*models))
    return filtered.orderBy("item_id", "month", "model")


def with_tracking_signal(monthly_forecasts: DataFrame) -> DataFrame:
    """Add `cumulative_error` and `tracking_signal` (cumulative error / running MAE) to `explode_backtest` output.

    A signal far from 0 indicates persistent bias. It is null until the first nonzero error.
    """
    running_window = (
        Window.partitionBy("item_id", "model")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    error = expr("actual - forecast")
    cumulative_error = snap_to_zero(F.sum(error).over(running_window))
    signal = try_divide(cumulative_error, avg(F.abs(error)).over(running_window))
    return monthly_forecasts.withColumns(
        {"cumulative_error": cumulative_error, "tracking_signal": signal}
    )


def score_monthly_forecasts(monthly_forecasts: DataFrame) -> DataFrame:
    """Compute WAPE, MAE, RMSE and bias per model from `explode_backtest` output."""
    return (
        monthly_forecasts.withColumn("error", expr("actual - forecast"))
        .groupBy("model")
        .agg(
            percent(F.sum(F.abs("error")), F.sum("actual")).alias("wape"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            avg("error").alias("bias"),
        )
    )


def with_horizon_totals(backtest: DataFrame) -> DataFrame:
    """Add the actual and forecast totals over the horizon, their `error` and its `direction`."""
    forecast_type = backtest.schema["forecast"].dataType.elementType
    return (
        backtest.withColumns(
            {
                "actual_total": expr(series.sum_of("actual")),
                "forecast_total": expr(series.sum_of("forecast")).try_cast(
                    forecast_type
                ),
            }
        )
        .withColumn("error", snap_to_zero(expr("actual_total - forecast_total")))
        .withColumn("direction", _error_direction(col("error")))
    )


def _error_direction(error: Column) -> Column:
    return first_match([(error > 0, "under"), (error < 0, "over")], otherwise="exact")


def with_monthly_metrics(backtest: DataFrame) -> DataFrame:
    """Add metrics based on monthly errors for each item and model. Ratios are null when there is no demand."""
    relative_errors = (
        "array_compact(zip_with(errors, actual, (e, y) -> if(y > 0, abs(e) / y, NULL)))"
    )
    demand_case = first_match(
        [
            (expr("actual_total > 0"), "demand"),
            (expr("forecast_total > 0"), "none_over"),
        ],
        otherwise="none_exact",
    )
    return (
        with_horizon_totals(backtest)
        .withColumnRenamed("error", "bias")
        .withColumn("errors", expr("zip_with(actual, forecast, (y, f) -> y - f)"))
        .withColumns(
            {
                "abs_error": expr(series.sum_of("errors", "abs(y)")),
                "mse": expr(f"{series.sum_of('errors', 'y * y')} / size(errors)"),
                "mape": expr(f"100 * {series.mean(relative_errors)}"),
            }
        )
        .withColumns(
            {
                "mae": expr("abs_error / size(errors)"),
                "rmse": sqrt("mse"),
                "wape": percent("abs_error", "actual_total"),
                "bias_pct": percent("bias", "actual_total"),
                "demand_case": demand_case,
            }
        )
        .drop("errors", "direction")
    )


def best_model_per_item(backtest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the model with the lowest absolute error per item, breaking ties by lowest RMSE, then lowest forecast.

    Absolute error gives the same ranking as WAPE within an item, and remains defined when there is no demand.
    """
    scored = with_monthly_metrics(backtest).select(*BEST_MODEL_COLUMNS, *keep)
    order_by = [
        round_half_even("abs_error", 8),
        round_half_even("rmse", 9),
        "forecast_total",
        "model",
    ]
    return top_n_per_group(scored, ["item_id"], order_by, 1).drop("place")


def winner_summary(best_models: DataFrame, horizon: int) -> DataFrame:
    """Summarize item counts and error metrics per selected model. Scans `best_models` several times.

    For the median, an item without demand gets a WAPE of 0 if its forecast is also 0, and infinity otherwise.
    """
    ranking_wape = expr("coalesce(wape, if(forecast_total = 0, 0d, double('inf')))")
    scored = best_models.withColumn("value", ranking_wape)
    summary = scored.groupBy("model").agg(
        count("*").alias("items"),
        percent(count("*"), lit(best_models.count())).alias("pct"),
        expr("count_if(value = double('inf')) AS infinite_items"),
        avg(finite_or_null("value")).alias("mean_wape"),
        expr(f"avg(abs_error / {horizon}) AS mean_mae"),
        avg("rmse").alias("mean_rmse"),
        *[
            F.sum(name).alias(name)
            for name in ("actual_total", "forecast_total", "abs_error")
        ],
    )
    return summary.join(
        compute_exact_quantiles(scored, ["model"], {"median": 0.5}), "model"
    ).select(
        "model",
        "items",
        "pct",
        "infinite_items",
        "mean_wape",
        finite_or_null("median").alias("median_wape"),
        "mean_mae",
        "mean_rmse",
        "actual_total",
        "forecast_total",
        "abs_error",
    )


def score_models(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Score models per group on `with_horizon_totals` output, flagging each group's lowest WAPE as `is_best`."""
    scores = totals.groupBy(*group_cols, "model").agg(
        count("*").alias("items"),
        F.sum("actual_total").alias("actual_total"),
        F.sum("forecast_total").alias("forecast_total"),
        expr("avg(abs(error)) AS mae"),
        expr("sqrt(avg(error * error)) AS rmse"),
        avg("error").alias("bias"),
        percent(F.sum(F.abs("error")), F.sum("actual_total")).alias("wape"),
        percent(F.sum("error"), F.sum("actual_total")).alias("bias_pct"),
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        round_half_even("wape", 2).asc_nulls_last(), "model"
    )
    return scores.withColumn("is_best", row_number().over(rank_window) == 1)


def build_leaderboard(totals: DataFrame, group_col: str) -> DataFrame:
    """Run `score_models` per family for scope 'all' and every '<group_col>:<value>' scope in a single pass."""
    scopes = expr(f"explode(array('all', concat('{group_col}:', {group_col})))")
    return score_models(
        totals.withColumn("scope", scopes).where("scope IS NOT NULL"),
        ["family", "scope"],
    )


def select_best_group_model(totals: DataFrame, group_col: str) -> DataFrame:
    """For each item and family, keep the best model for the item's group and add its `<group_col>_wape`."""
    join_keys = ["family", group_col, "model"]
    best_models = (
        score_models(totals, ["family", group_col])
        .where("is_best")
        .select(*join_keys, col("wape").alias(f"{group_col}_wape"))
    )
    return totals.join(broadcast_if_small(best_models), join_keys)


def compute_horizon_total_metrics(totals: DataFrame) -> DataFrame:
    """Compute regression metrics (MAE, RMSE, MAPE, R2) per model from the items' actual and forecast totals."""
    unexplained_variance_ratio = "try_divide(avg(error * error), var_pop(actual_total))"
    return totals.groupBy("model").agg(
        count("*").alias("items"),
        expr("avg(abs(error)) AS mae"),
        expr("sqrt(avg(error * error)) AS rmse"),
        expr("avg(if(actual_total > 0, abs(error) / actual_total, NULL)) AS mape"),
        expr(
            f"if(min(actual_total) < max(actual_total), 1 - {unexplained_variance_ratio}, NULL) AS r2"
        ),
    )


def get_largest_errors(
    totals: DataFrame, families: Sequence[str] = FAMILIES, n: int = 30
) -> DataFrame:
    """Return each family's top `n` item-model pairs by absolute error. Per-family limits use a heap, not a full sort."""
    error = round_half_even("error", 6)
    order_by = [F.abs(error).desc(), "item_id", "model"]
    errors = totals.select(
        "family", "item_id", "model", "actual_total", "forecast_total", "error"
    )
    top_errors = union_all(
        errors.where(col("family") == family).orderBy(*order_by).limit(n)
        for family in families
    )
    ranked = top_n_per_group(top_errors, ["family"], order_by, n)
    return ranked.select(
        "family",
        "place",
        *errors.columns[1:],
        _error_direction(error).alias("direction"),
    )
