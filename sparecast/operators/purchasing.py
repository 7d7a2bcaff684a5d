"""Purchasing metrics per item: purchase frequency, order sizes and supplier lead times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnull,
)

from sparecast.functions.numbers import first_match, quantity_sum
from sparecast.operators.ledger import (
    GOODS_RECEIPT,
    PURCHASE_ORDER,
    filter_posted_documents,
    aggregate_trade_activity,
)
from sparecast.operators.quantiles import compute_exact_quantiles
from sparecast.periods import WINDOW_MONTHS

ORDER_LINE_KEY = ["order_id", "order_line_no"]

# The ERP's `base_type` code for a line copied from a purchase order.
_PURCHASE_ORDER_BASE_TYPE = 22


def compute_purchase_metrics(recent_purchases: DataFrame) -> DataFrame:
    """Compute purchase frequency and distinct supplier count per item from the last 24 months of the ledger."""
    return (
        aggregate_trade_activity(recent_purchases)
        .withColumn("net_purchases", expr("invoices - credit_notes"))
        .selectExpr(
            "item_id",
            "net_qty",
            "invoices",
            "credit_notes",
            "invoices + credit_notes AS documents",
            "net_purchases",
            f"net_purchases / {WINDOW_MONTHS} AS purchases_per_month",
            f"if(net_purchases > 0, {WINDOW_MONTHS} / net_purchases, NULL) AS months_between_purchases",
            "partners AS suppliers",
        )
    )


def ordered(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the item lines of all posted purchase orders, regardless of age, with the order dates."""
    item_lines = _get_posted_lines(documents, lines, PURCHASE_ORDER).where(
        "item_id IS NOT NULL"
    )
    return item_lines.select(
        "doc_id", "line_no", "item_id", "qty", "doc_date", "created_date"
    )


def compute_mean_order_sizes(
    order_lines: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each item's mean order quantity from `ordered` output. Lines in the same order count as one order."""
    return (
        order_lines.where(col("doc_date").between(start, end))
        .groupBy("item_id")
        .agg(
            count_distinct("doc_id").alias("order_count"),
            quantity_sum("qty").alias("ordered_qty"),
        )
        .withColumn("mean_order_qty", expr("ordered_qty / order_count"))
    )


def select_order_lines(order_lines: DataFrame) -> DataFrame:
    """Select the join key used by receipts, the item and the order creation date from `ordered` output."""
    return order_lines.selectExpr(
        "doc_id AS order_id",
        "line_no AS order_line_no",
        "item_id",
        "created_date AS ordered_on",
    )


def get_order_lines_with_status(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every purchase order line with the columns of `select_order_lines` plus a `status`.

    Valid lines are 'standing'. Other statuses explain why no lead time can be computed: 'order_missing',
    'order_cancelled' or 'no_item'. Those lines are kept as tombstones with a null item and date.
    """
    is_order = col("doc_type") == PURCHASE_ORDER
    headers = documents.where(is_order).select("doc_id", "cancelled", "created_date")
    status = first_match(
        [
            (isnull("cancelled"), "order_missing"),
            (col("cancelled") != "N", "order_cancelled"),
            (isnull("item_id"), "no_item"),
        ],
        otherwise="standing",
    )
    return (
        lines.where(is_order)
        .join(headers, "doc_id", "left")
        .withColumn("status", status)
        .selectExpr(
            "doc_id AS order_id",
            "line_no AS order_line_no",
            "if(status = 'standing', item_id, NULL) AS item_id",
            "if(status = 'standing', created_date, NULL) AS ordered_on",
            "status",
        )
    )


def filter_order_linked_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that reference a source purchase order line."""
    return lines.where(
        f"base_type = {_PURCHASE_ORDER_BASE_TYPE} AND base_doc_id IS NOT NULL AND base_line_no IS NOT NULL"
    )


def get_receipt_lines(
    documents: DataFrame,
    lines: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the posted goods receipt lines that reference a purchase order line."""
    return _get_posted_lines(
        documents, filter_order_linked_lines(lines), GOODS_RECEIPT, start, end
    ).selectExpr(
        "base_doc_id AS order_id",
        "base_line_no AS order_line_no",
        "doc_id AS receipt_id",
        "line_no",
        "doc_date AS receipt_date",
    )


def deliveries(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Join the outputs of `get_receipt_lines` and `select_order_lines`, and compute each delivery's lead time."""
    return compute_lead_times(receipts.join(orders, ORDER_LINE_KEY))


def compute_lead_times(matched_receipts: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the `days` from order to receipt, dropping receipts dated before their order."""
    return (
        matched_receipts.withColumn("days", datediff("receipt_date", "ordered_on"))
        .where("days >= 0")
        .select(
            "receipt_id",
            "line_no",
            "order_id",
            "item_id",
            "receipt_date",
            "days",
            *extra_cols,
        )
    )


def find_unmatched_receipts(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the receipt lines excluded from `deliveries`, with a `reason` based on `get_order_lines_with_status`."""
    reason = """CASE WHEN status IS NULL THEN 'line_missing' WHEN status <> 'standing' THEN status
        WHEN ordered_on IS NULL THEN 'order_undated' WHEN receipt_date < ordered_on THEN 'before_order' END"""
    return (
        receipts.join(orders, ORDER_LINE_KEY, "left")
        .selectExpr(
            "receipt_id",
            "line_no",
            "receipt_date",
            *ORDER_LINE_KEY,
            f"{reason} AS reason",
        )
        .where("reason IS NOT NULL")
    )


def lead_times(delivery_lines: DataFrame) -> DataFrame:
    """Aggregate `deliveries` into lead times per item. Each partial delivery counts once, regardless of quantity."""
    return delivery_lines.groupBy("item_id").agg(
        count_distinct("receipt_id").alias("receipts"),
        avg("days").alias("lead_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.max("receipt_date").alias("last_receipt_date"),
    )


def compute_lead_time_percentiles(delivery_lines: DataFrame) -> DataFrame:
    """Compute each item's median, p90 and p95 lead time from `deliveries`, exposing delays that the mean hides."""
    lead_days = delivery_lines.selectExpr("item_id", "double(days) AS value")
    quantiles = {"median_days": 0.5, "p90_days": 0.9, "p95_days": 0.95}
    return compute_exact_quantiles(
        lead_days, ["item_id"], quantiles, beside=[count("*").alias("deliveries")]
    )


def _get_posted_lines(
    documents: DataFrame,
    lines: DataFrame,
    doc_type: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    headers = filter_posted_documents(documents, [doc_type], start, end).select(
        "doc_id", "doc_date", "created_date"
    )
    return lines.where(col("doc_type") == doc_type).join(headers, "doc_id")
