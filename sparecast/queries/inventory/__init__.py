"""Queries for planned items, stock coverage and purchase priorities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import negative
from pyspark.sql.types import DecimalType

from sparecast.config import Settings
from sparecast.operators import catalogue, classes, policy
from sparecast.operators.profiling import (
    compute_class_crosstab,
    compute_class_distribution,
)
from sparecast.queries.context import (
    DEFAULT_SETTINGS,
    create_scratch_store,
    create_planning,
)
from sparecast.scratch import materialize
from sparecast.sources.schemas import schema_of

TARGET_TYPES = schema_of(
    on_hand=DecimalType(5, 2),
    units_24m=DecimalType(18, 4),
    coverage=DecimalType(4, 2),
    est_revenue=DecimalType(6, 2),
)


def planned_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the active, in-stock items of stocked brands with their stock position."""
    items = create_planning(spark, data_dir, settings).planned_items()
    return items.select(
        "item_id",
        "brand",
        "warehouse",
        *catalogue.STOCK_QUANTITIES,
        *catalogue.STOCK_LIMITS,
    )


def brand_item_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the article count per brand, which planners use to choose the brands to stock."""
    erp = create_planning(spark, data_dir, settings).erp
    return catalogue.count_items_by_brand(erp.table("articles"), erp.table("brands"))


def abc_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all planned items by estimated revenue and assign ABC classes by cumulative revenue share."""
    revenue = classes.with_revenue(
        create_planning(spark, data_dir, settings).planned_history()
    )
    return classes.with_abc_class(
        revenue.select("item_id", "qty_24m", "est_revenue"), settings.classes
    )


def supply_types(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank items by revenue within each supply type: regular stock, occasional stock, project or special order."""
    items = _with_supply_type(
        create_planning(spark, data_dir, settings).planned_history(), settings
    )
    return classes.rank_by_supply_type(
        items.select(
            "item_id",
            "active_months",
            "active_pct",
            "est_revenue",
            "supply_type",
            "forecast_candidate",
        )
    )


def abc_by_supply_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a crosstab of items by supply type and ABC class."""
    items = _with_supply_type(
        create_planning(spark, data_dir, settings).planned_history(), settings
    )
    classified = classes.with_abc_class(
        items.select("item_id", "est_revenue", "supply_type"), settings.classes
    )
    return compute_class_crosstab(classified, "supply_type", "abc_class")


def inventory_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return months of stock coverage per item, distinguishing dead stock from recently purchased stock."""
    items = create_planning(spark, data_dir, settings).planned_sales()
    coverage = policy.with_coverage(items, settings.calendar.run_date, settings.policy)
    return coverage.select(
        "item_id", "on_hand", "units_24m", "avg_monthly", "coverage", "coverage_class"
    )


def reorder_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each item's safety stock and reorder point. Missing lead times default to 0."""
    recommendations = (
        create_planning(spark, data_dir, settings)
        .stock_advice()
        .fillna({"lead_days": 0.0})
    )
    return recommendations.select(
        "item_id",
        "available",
        "avg_monthly",
        "lead_days",
        "safety_stock",
        "lead_stock",
        "reorder_point",
    )


def purchase_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each item's purchase decision (buy now, buy soon or do not buy) and order quantity."""
    recommendations = create_planning(spark, data_dir, settings).stock_advice()
    return recommendations.select(
        "item_id",
        "target_months",
        "target_stock",
        "order_qty",
        "months_to_reorder",
        "decision",
    )


def item_risk_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all planned items by the monetary value at risk from a stockout."""
    recommendations = create_planning(spark, data_dir, settings).stock_advice()
    return policy.rank_by_risk(
        recommendations.select(
            "item_id",
            "brand",
            "monthly_value",
            "immediate_risk",
            "upcoming_risk",
            "score",
            "value_in_review",
        )
    )


def buyer_review_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the risk ranking with the stock and order details a buyer needs to act on each item."""
    recommendations = create_planning(spark, data_dir, settings).stock_advice()
    return policy.rank_by_risk(
        recommendations.select(
            "item_id",
            "description",
            "brand",
            "available",
            "reorder_point",
            "months_to_reorder",
            "avg_monthly",
            "monthly_value",
            negative("headroom").alias("deficit"),
            "immediate_risk",
            "upcoming_risk",
            "score",
            "decision",
            "order_qty",
        )
    )


def brand_priority(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Prioritize brands for purchase review by the monetary value at risk across their items."""
    return policy.brand_priority(
        create_planning(spark, data_dir, settings).stock_advice(), settings.policy
    )


def policy_class_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distribution of planned items by ABC class, supply type, decision and eligibility reason."""
    planning = create_planning(spark, data_dir, settings)
    recommendations = policy.with_advice(
        planning.with_buying_terms(planning.eligibility()), settings.policy
    )
    items = _with_supply_type(recommendations, settings).select(
        "item_id", "est_revenue", "supply_type", "decision", "reason"
    )
    classified = classes.with_abc_class(items, settings.classes)
    return compute_class_distribution(
        classified, ["abc_class", "supply_type", "decision", "reason"]
    )


def _with_supply_type(history: DataFrame, settings: Settings) -> DataFrame:
    return classes.with_supply_type(
        classes.with_sales_frequency(classes.with_revenue(history)), settings.classes
    )
