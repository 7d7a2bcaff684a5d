"""The item master: a denormalized table with one row per planned item."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from sparecast.frames import join_by_item
from sparecast.operators.catalogue import STOCK_LIMITS, STOCK_QUANTITIES
from sparecast.operators.demand import build_sales_series, fill_missing_series
from sparecast.operators.sales import (
    NUM_TOP_CUSTOMERS,
    NUM_TOP_SELLERS,
    compute_item_totals,
    get_top_sellers,
    seller_label,
    get_top_customers,
)
from sparecast.periods import Calendar

ITEM_ATTRIBUTES = (
    "description",
    "group_name",
    "category",
    "subcategory",
    "item_type",
    "brand",
    "uom",
)

# Planning fields missing from the ERP, populated by downstream stages or manual review.
REVIEW_FIELDS = {
    "lifecycle_months": "int",
    "criticality": "string",
    "origin_country": "string",
    "supply_type": "string",
    "reorder_point": "double",
    "replenishment_policy": "string",
    "forecast_candidate": "boolean",
    "forecast_model": "string",
    "demand_type": "string",
    "review_comment": "string",
    "review_date": "date",
    "reviewed_by": "string",
    "main_channel": "string",
    "project_sale": "string",
}

_PURCHASE_TERMS = ("last_purchase_date", "last_purchase_price", "min_order_qty")
_ITEM_COLUMNS = (
    *ITEM_ATTRIBUTES,
    *_PURCHASE_TERMS,
    "warehouse",
    *STOCK_QUANTITIES,
    *STOCK_LIMITS,
)
_SALES_METRICS = (
    "units_24m",
    "annual_units",
    "net_invoices",
    "customers",
    "sales_per_month",
)
_PURCHASE_METRICS = ("net_purchases", "suppliers", "purchases_per_month")
_SELLER_RANKS = range(1, NUM_TOP_SELLERS + 1)
_CUSTOMER_RANKS = range(1, NUM_TOP_CUSTOMERS + 1)


def build_sales_facts(totals: DataFrame, calendar: Calendar) -> DataFrame:
    """Build each item's `series` and its sales metrics, top sellers and top customers for the last 24 months.

    `totals` is the output of `compute_document_totals`. Every aggregation, window and join is keyed by item,
    so a table that is bucketed by item needs no shuffle.
    """
    recent = totals.where(col("last_date") >= calendar.window_start)
    sales_series = build_sales_series(
        totals.selectExpr("item_id", "last_date AS doc_date", "units AS net_qty"),
        calendar,
    )
    sellers = _pivot_by_rank(
        get_top_sellers(recent),
        _SELLER_RANKS,
        place="seller_{}",
        share="seller_{}_share",
        seller_id="seller_{}_id",
    )
    customers = _pivot_by_rank(
        get_top_customers(recent), _CUSTOMER_RANKS, label="customer_{}"
    )
    # A bucketed sort-merge join needs no shuffle, so it outperforms a broadcast even for small fact tables.
    facts = (
        fact.hint("merge") for fact in (compute_item_totals(recent), sellers, customers)
    )
    return join_by_item(sales_series.select("item_id", "series"), *facts)


def build_supply_facts(
    items: DataFrame,
    *,
    prices: DataFrame,
    purchases: DataFrame,
    lead_times: DataFrame,
    order_sizes: DataFrame,
) -> DataFrame:
    """Join the planned items' attributes and stock to their prices, purchase metrics, lead times and order sizes."""
    return join_by_item(
        items.select("item_id", *_ITEM_COLUMNS),
        prices,
        purchases.select("item_id", *_PURCHASE_METRICS, "months_between_purchases"),
        lead_times,
        order_sizes.select("item_id", "mean_order_qty"),
    )


def item_master(
    supply: DataFrame, sales: DataFrame, sellers: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Join the outputs of `build_supply_facts` and `build_sales_facts`, and add labels for the top sellers.

    An item without activity gets 0 for counts, quantities and shares; its durations, prices and names stay
    null. All facts are already aggregated to item grain, so joins by item have no skew or fan-out.
    """
    price_cols = [name for name in supply.columns if name.startswith("price_")]
    leading_cols = [
        "item_id",
        *_ITEM_COLUMNS,
        "series",
        *price_cols,
        *_SALES_METRICS,
        "last_sale_date",
    ]
    master = join_by_item(supply, _with_seller_labels(sales, sellers)).selectExpr(
        *leading_cols,
        *(name for name in supply.columns if name not in leading_cols),
        *(
            f"seller_{rank}{suffix}"
            for rank in _SELLER_RANKS
            for suffix in ("", "_share")
        ),
        *(f"customer_{rank}" for rank in _CUSTOMER_RANKS),
    )
    share_cols = [f"seller_{rank}_share" for rank in _SELLER_RANKS]
    double_casts = {
        name: col(name).cast("double")
        for name, dtype in master.dtypes
        if dtype.startswith("decimal")
    }
    return fill_missing_series(master.withColumns(double_casts), months).fillna(
        0,
        [
            *_SALES_METRICS,
            *_PURCHASE_METRICS,
            "receipts",
            "mean_order_qty",
            *share_cols,
        ],
    )


def _with_seller_labels(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Look up the seller label for each populated rank. Applied last because the join key is not `item_id`."""
    for rank in _SELLER_RANKS:
        label_col = f"seller_{rank}"
        id_col = f"seller_{rank}_id"
        joined = sales.join(
            sellers.selectExpr(f"seller_id AS {id_col}", "seller_name"), id_col, "left"
        )
        label = when(
            isnotnull(label_col), seller_label(col(id_col), col("seller_name"))
        )
        sales = joined.withColumn(label_col, label).drop(id_col, "seller_name")
    return sales


def _pivot_by_rank(
    ranked: DataFrame, ranks: range, **alias_templates: str
) -> DataFrame:
    return ranked.groupBy("item_id").agg(
        *[
            expr(
                f"max({column}) FILTER (WHERE place = {rank}) AS {template.format(rank)}"
            )
            for rank in ranks
            for column, template in alias_templates.items()
        ]
    )


def get_attribute_columns(items: DataFrame) -> list[str]:
    """Return the `ITEM_ATTRIBUTES` present in `items`. Stages pass them through so users can identify items."""
    existing_cols = set(items.columns)
    return [name for name in ITEM_ATTRIBUTES if name in existing_cols]


def with_review_fields(items: DataFrame) -> DataFrame:
    """Add any missing review fields as typed null columns."""
    existing_cols = set(items.columns)
    return items.withColumns(
        {
            name: lit(None).cast(dtype)
            for name, dtype in REVIEW_FIELDS.items()
            if name not in existing_cols
        }
    )
