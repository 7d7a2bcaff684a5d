"""Select each group's forecast model by combining accuracy, bias and inventory impact.

The most accurate model can still be a poor basis for purchasing if it consistently under-forecasts or causes excess
stock. The metrics have different units, so models are ranked on each metric and the ranks are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, rank, row_number

from sparecast.frames import broadcast_if_small
from sparecast.functions.numbers import percent, round_half_even
from sparecast.operators.evaluation import with_monthly_metrics
from sparecast.operators.stock_impact import with_stock_simulation

SELECTION_METRICS = (
    "wape",
    "mae",
    "rmse",
    "bias",
    "tracking_signal",
    "stockout_risk",
    "excess_units",
)

_RANKING_DECIMALS = 6


def compute_item_metrics(backtest: DataFrame, group_col: str) -> DataFrame:
    """Compute forecast errors, stockouts and excess stock per item and model, using only that item's backtest row."""
    return with_stock_simulation(with_monthly_metrics(backtest)).selectExpr(
        "item_id",
        group_col,
        "model",
        "size(actual) AS months",
        "actual_total",
        "forecast_total",
        "abs_error",
        "mse",
        "bias",
        "coalesce(abs(try_divide(bias, mae)), 0) AS tracking_signal",
        "replay.months AS stockout_months",
        "replay.stock AS excess_units",
    )


def balanced_scores(item_metrics: DataFrame, group_col: str) -> DataFrame:
    """Compute the `SELECTION_METRICS`, a `<metric>_rank` for each, `rank_sum` and `is_best` per group and model.

    Smaller absolute values rank first, and ties share the lowest rank. Ties on `rank_sum` are broken by `mae_rank`,
    then by model name.
    """
    scores = item_metrics.groupBy(group_col, "model").agg(
        count("*").alias("items"),
        percent(F.sum("abs_error"), F.sum("actual_total")).alias("wape"),
        expr("sum(abs_error) / sum(months) AS mae"),
        expr("sqrt(avg(mse)) AS rmse"),
        expr("sum(bias) / sum(months) AS bias"),
        avg("tracking_signal").alias("tracking_signal"),
        expr("sum(stockout_months) / sum(months) AS stockout_risk"),
        F.sum("excess_units").alias("excess_units"),
    )
    # Each window partition has one row per model, regardless of the number of items in the group.
    window = Window.partitionBy(group_col)
    ranks = {
        f"{metric}_rank": rank().over(
            window.orderBy(round_half_even(F.abs(metric), _RANKING_DECIMALS))
        )
        for metric in SELECTION_METRICS
    }
    return (
        scores.withColumns(ranks)
        .withColumn("rank_sum", expr(" + ".join(ranks)))
        .withColumn(
            "is_best",
            row_number().over(window.orderBy("rank_sum", "mae_rank", "model")) == 1,
        )
    )


def select_balanced_model(
    item_metrics: DataFrame, scores: DataFrame, group_col: str
) -> DataFrame:
    """Return one row per item with its group's best model, the group metrics, and the item's totals for that model."""
    best_models = scores.where("is_best").select(
        group_col, "model", *SELECTION_METRICS, "rank_sum"
    )
    return (
        item_metrics.select(
            "item_id", group_col, "model", "actual_total", "forecast_total"
        )
        .join(broadcast_if_small(best_models), [group_col, "model"])
        .select("item_id", *best_models.columns, "actual_total", "forecast_total")
    )
