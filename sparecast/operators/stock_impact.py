"""Evaluate forecasts by simulating the stock levels that result from buying exactly the forecast quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from sparecast.config import StockPolicy
from sparecast.functions import series
from sparecast.functions.numbers import TOLERANCE

_IMPACT_METRICS = (
    "stockout_months",
    "lost_units",
    "excess_units",
    "lost_value",
    "excess_value",
)


def with_stock_simulation(backtest: DataFrame) -> DataFrame:
    """Simulate the test months and add a `replay` struct of closing `stock`, `lost` units and stockout `months`.

    Stock starts at 0, and each month's forecast quantity arrives first. Unmet demand is lost; surplus carries over.
    """
    balance_sql = "(so_far.stock + surplus)"
    simulation_sql = f"""aggregate(
        zip_with(forecast, actual, (bought, wanted) -> bought - wanted),
        struct(0d AS stock, 0d AS lost, 0 AS months),
        (so_far, surplus) -> struct(
            if({balance_sql} >= {TOLERANCE}, {balance_sql}, 0d) AS stock,
            so_far.lost - if({balance_sql} <= -{TOLERANCE}, {balance_sql}, 0d) AS lost,
            so_far.months + int({balance_sql} <= -{TOLERANCE}) AS months
        )
    )"""
    return backtest.withColumn("replay", expr(simulation_sql))


def stock_impact(backtest: DataFrame, policy: StockPolicy = StockPolicy()) -> DataFrame:
    """Compute simulated stockouts and excess stock. `backtest` must include each item's `last_purchase_price`.

    Lost demand is valued at the selling price. Stock remaining after the last month is excess, valued at cost.
    """
    priced_df = with_stock_simulation(backtest).withColumn(
        "price", expr("double(coalesce(last_purchase_price, 0))")
    )
    return priced_df.selectExpr(
        "item_id",
        "model",
        "replay.months AS stockout_months",
        "replay.lost AS lost_units",
        f"1 - try_divide(replay.lost, {series.sum_of('actual')}) AS fill_rate",
        "replay.stock AS excess_units",
        f"replay.lost * {policy.markup}d * price AS lost_value",
        "replay.stock * price AS excess_value",
    )


def aggregate_impact_by_model(impact: DataFrame) -> DataFrame:
    """Sum the stockout and excess stock metrics across all items for each model."""
    return impact.groupBy("model").agg(
        count("*").alias("items"),
        *[F.sum(name).alias(name) for name in _IMPACT_METRICS],
    )
