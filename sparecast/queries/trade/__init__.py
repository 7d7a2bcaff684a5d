"""Queries for the sales and purchase ledgers and the per-item metrics derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparecast.config import Settings
from sparecast.operators import purchasing, sales
from sparecast.operators.ledger import PURCHASES
from sparecast.operators.reach import estimate_reach
from sparecast.queries.context import DEFAULT_SETTINGS, create_planning
from sparecast.scratch import materialize

_LINE_COLUMNS = (
    "doc_type",
    "doc_id",
    "line_no",
    "item_id",
    "doc_date",
    "partner_id",
    "partner_name",
)


def sales_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the full history of non-cancelled sales lines, with credit note quantities negated."""
    planning = create_planning(spark, data_dir, settings)
    ledger = sales.with_seller_names(planning.ledger(), planning.erp.table("sellers"))
    return ledger.select(*_LINE_COLUMNS, "seller_id", "seller_name", "net_qty")


def purchase_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the full history of non-cancelled supplier invoice lines, with credit note quantities negated."""
    return (
        create_planning(spark, data_dir, settings)
        .ledger(PURCHASES)
        .select(*_LINE_COLUMNS, "net_qty")
    )


def sales_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return units sold, document counts and customer counts per item over the last 24 months."""
    return sales.compute_sales_metrics(
        create_planning(spark, data_dir, settings).recent_ledger()
    )


def purchase_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return purchase frequency and supplier count per item over the last 24 months."""
    return purchasing.compute_purchase_metrics(
        create_planning(spark, data_dir, settings).recent_ledger(PURCHASES)
    )


def purchase_order_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean purchase order quantity per item over the last 24 months."""
    return create_planning(spark, data_dir, settings).order_sizes()


def lead_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each item's lead time in days from order entry to goods receipt."""
    return create_planning(spark, data_dir, settings).lead_times()


def lead_time_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the exact median, 90th and 95th percentiles of each item's lead times."""
    return purchasing.compute_lead_time_percentiles(
        materialize(create_planning(spark, data_dir, settings).deliveries())
    )


def unmatched_receipts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the last 24 months' receipt lines that reference an order line but have no lead time, with reasons."""
    planning = create_planning(spark, data_dir, settings)
    orders = purchasing.get_order_lines_with_status(planning.documents, planning.lines)
    return purchasing.find_unmatched_receipts(planning.recent_receipts(), orders)


def top_sellers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each item's top two sellers and their share of units sold."""
    planning = create_planning(spark, data_dir, settings)
    totals = sales.compute_document_totals(planning.recent_ledger(), *sales.SELLER_KEY)
    return sales.get_labelled_top_sellers(totals, planning.erp.table("sellers"))


def top_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each item's top five customers."""
    return sales.get_top_customers(
        sales.compute_document_totals(
            create_planning(spark, data_dir, settings).recent_ledger(),
            *sales.CUSTOMER_KEY,
        )
    )


def approx_customer_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return approximate distinct customer and document counts per item and per brand over the last 24 months."""
    planning = create_planning(spark, data_dir, settings)
    return estimate_reach(planning.recent_ledger(), planning.branded_articles())
