"""Stock policy calculations: coverage, reorder points, purchase decisions and supply risk.

Item metrics use row-level arithmetic only. Differences below 1e-9 are treated as zero, so floating-point
error cannot change the decision for an item that is exactly at a threshold.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    negative,
    when,
)

from sparecast.config import StockPolicy
from sparecast.functions.numbers import (
    TOLERANCE,
    snap_to_zero,
    first_match,
    round_half_even,
)
from sparecast.operators.ranking import rank_globally
from sparecast.periods import WINDOW_MONTHS, months_before

URGENT_DECISIONS = ("urgent_no_stock", "urgent_minimum")
RISK_AMOUNTS = (
    "monthly_value",
    "value_in_review",
    "immediate_risk",
    "upcoming_risk",
    "score",
)

_MONTHLY_RATE = f"units_24m / {WINDOW_MONTHS}"


def with_coverage(
    items: DataFrame, run_date: date, policy: StockPolicy = StockPolicy()
) -> DataFrame:
    """Add `coverage` (months of supply on hand, null without positive net sales) and `coverage_class`.

    Stock without sales is 'infinite_new' if purchased recently and 'infinite' (dead stock) otherwise. Items
    with more returns than sales get an empty string as their class.
    """
    is_recent_purchase = col("last_purchase_date") >= months_before(
        run_date, policy.new_stock_months
    )
    coverage_class = first_match(
        [
            (expr("units_24m > 0"), "normal"),
            (expr("units_24m < 0"), ""),
            (is_recent_purchase, "infinite_new"),
        ],
        otherwise="infinite",
    )
    return items.fillna({"units_24m": 0.0}).withColumns(
        {
            "avg_monthly": expr(_MONTHLY_RATE),
            "coverage": expr(f"if(units_24m > 0, on_hand / ({_MONTHLY_RATE}), NULL)"),
            "coverage_class": coverage_class,
        }
    )


def with_available_stock(items: DataFrame) -> DataFrame:
    """Add `available`: stock on hand, minus the quantity committed to customers, plus the quantity on order."""
    return items.withColumn(
        "available", round_half_even(expr("on_hand - committed_qty + on_order"), 4)
    )


def with_reorder_point(
    items: DataFrame, policy: StockPolicy = StockPolicy()
) -> DataFrame:
    """Add `available` and `reorder_point`: lead-time demand (0 if the lead time is unknown) plus safety stock."""
    return (
        with_available_stock(items.fillna({"units_24m": 0.0}))
        .withColumn("avg_monthly", expr(_MONTHLY_RATE))
        .withColumns(
            {
                "safety_stock": col("avg_monthly") * policy.safety_months,
                "lead_stock": expr("avg_monthly * coalesce(lead_days, 0d)")
                / policy.days_per_month,
            }
        )
        .withColumn("reorder_point", expr("lead_stock + safety_stock"))
    )


def with_purchase_decision(
    items: DataFrame, policy: StockPolicy = StockPolicy()
) -> DataFrame:
    """Add `decision` and `order_qty` to items that have a reorder point and `target_months`.

    Orders replenish up to `target_stock`, which excludes lead-time demand. An urgent item whose lead time
    exceeds its coverage target may therefore get an order quantity of 0.
    """
    stock_levels = (
        items.withColumn(
            "target_months", expr("if(avg_monthly = 0, 0d, target_months)")
        )
        .withColumns(
            {
                "target_stock": col("avg_monthly")
                * (col("target_months") + policy.safety_months),
                "headroom": snap_to_zero(expr("available - reorder_point")),
            }
        )
        .withColumn(
            "months_to_reorder",
            expr("if(avg_monthly > 0, headroom / avg_monthly, NULL)"),
        )
    )
    replenishment_qty = greatest(
        snap_to_zero(expr("target_stock - available")), lit(0.0)
    )
    decision = first_match(
        [
            (expr("avg_monthly = 0"), "no_sales"),
            (expr("available <= 0"), "urgent_no_stock"),
            (expr("headroom <= 0"), "urgent_minimum"),
            (
                col("months_to_reorder") <= policy.evaluate_months + TOLERANCE,
                "evaluate",
            ),
            (
                expr(f"avg_monthly > 0 AND on_hand - target_stock > {TOLERANCE}"),
                "overstock",
            ),
        ],
        otherwise="not_yet",
    )
    return stock_levels.withColumns(
        {
            "order_qty": when(expr("headroom <= 0"), replenishment_qty).otherwise(0.0),
            "decision": decision,
        }
    )


def with_supply_risk(
    items: DataFrame, policy: StockPolicy = StockPolicy()
) -> DataFrame:
    """Value current and projected shortages at selling price, for items that have a purchase decision.

    `immediate_risk` is the value of the shortfall below the reorder point. `upcoming_risk` is one month of
    sales, weighted more heavily as the reorder point approaches. `score` is their sum.
    """
    selling_price = expr("double(coalesce(last_purchase_price, 0))") * policy.markup
    monthly_value = col("avg_monthly") * selling_price
    months_left = col("months_to_reorder")
    is_due_soon = (months_left > TOLERANCE) & (
        months_left <= policy.risk_months + TOLERANCE
    )
    is_in_review = col("decision").isin(*URGENT_DECISIONS, "evaluate")
    return items.withColumns(
        {
            "monthly_value": monthly_value,
            "immediate_risk": when(
                expr("headroom < 0"), negative("headroom") * selling_price
            ).otherwise(0.0),
            "upcoming_risk": when(
                is_due_soon, monthly_value * (policy.risk_months + 1 - months_left)
            ).otherwise(0.0),
            "value_in_review": when(is_in_review, monthly_value).otherwise(0.0),
        }
    ).withColumn("score", expr("immediate_risk + upcoming_risk"))


def with_advice(items: DataFrame, policy: StockPolicy = StockPolicy()) -> DataFrame:
    """Add the reorder point, purchase decision and supply risk to items with stock, sales and purchasing terms."""
    return with_supply_risk(
        with_purchase_decision(with_reorder_point(items, policy), policy), policy
    )


def rank_by_risk(items: DataFrame) -> DataFrame:
    """Rank all items by descending `score`, the order in which buyers review them."""
    return rank_globally(items, [round_half_even("score", 4).desc(), "item_id"])


def brand_priority(items: DataFrame, policy: StockPolicy = StockPolicy()) -> DataFrame:
    """Aggregate supply risk by brand and assign each brand a purchase review `priority`."""
    score = col("score")
    priority = first_match(
        [
            (score >= policy.high_priority - TOLERANCE, "high"),
            (score >= policy.medium_priority - TOLERANCE, "medium"),
            (score > policy.low_priority + TOLERANCE, "low"),
        ],
        otherwise="none",
    )
    return (
        items.groupBy("brand")
        .agg(
            count("*").alias("items"),
            count_if(col("decision").isin(*URGENT_DECISIONS)).alias("urgent_items"),
            expr("count_if(decision = 'evaluate') AS evaluate_items"),
            *[F.sum(amount).alias(amount) for amount in RISK_AMOUNTS],
        )
        .withColumn("priority", priority)
    )
