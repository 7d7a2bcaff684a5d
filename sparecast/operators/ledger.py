"""Signed ledgers, in which invoice lines are added and credit-note lines are subtracted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from sparecast.functions.numbers import quantity_sum


class TradeDocTypes(NamedTuple):
    """The invoice and credit-note document types for either sales or purchases."""

    invoice: str
    credit_note: str


SALES = TradeDocTypes("sales_invoice", "sales_credit")
PURCHASES = TradeDocTypes("purchase_invoice", "purchase_credit")
PURCHASE_ORDER = "purchase_order"
GOODS_RECEIPT = "goods_receipt"


def filter_posted_documents(
    documents: DataFrame,
    doc_types: Sequence[str],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter to non-cancelled documents of the given types, dated from `start` to `end` inclusive.

    Only `cancelled = 'N'` is kept: 'Y' marks a cancelled document, and 'C' the reversal document that cancels it.
    """
    condition = col("doc_type").isin(*doc_types) & expr("cancelled = 'N'")
    if start:
        condition &= col("doc_date") >= start
    if end:
        condition &= col("doc_date") <= end
    return documents.where(condition)


def get_id_ranges(
    df: DataFrame, doc_types: Sequence[str]
) -> dict[str, tuple[int, int]]:
    """Return the minimum and maximum `doc_id` for each given document type in a DataFrame of headers or lines."""
    bounds = (
        df.where(col("doc_type").isin(*doc_types))
        .groupBy("doc_type")
        .agg(F.min("doc_id"), F.max("doc_id"))
    )
    return {doc_type: (min_id, max_id) for doc_type, min_id, max_id in bounds.collect()}


def filter_by_id_ranges(
    df: DataFrame, ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Filter headers or lines to the ranges from `get_id_ranges`.

    IDs increase in entry order, so a small load skips most files.
    """
    conditions = (
        (col("doc_type") == doc_type) & col("doc_id").between(*ids)
        for doc_type, ids in ranges.items()
    )
    return df.where(reduce(or_, conditions, lit(False)))


def build_signed_ledger(
    documents: DataFrame,
    lines: DataFrame,
    doc_types: TradeDocTypes,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Join sales or purchase lines to their posted document headers, adding `sign` (+1 or -1) and `net_qty`.

    Invoices and credit notes share one scan and one join. The sign replaces the document type in the
    join key, which keeps that string column out of the largest shuffle.
    """
    sign = f"if(doc_type = '{doc_types.invoice}', 1, -1) AS sign"
    headers = filter_posted_documents(documents, doc_types, start, end).selectExpr(
        "doc_id", sign, "doc_date", "partner_id", "partner_name", "seller_id"
    )
    details = lines.where(col("doc_type").isin(*doc_types)).selectExpr(
        "doc_id", sign, "line_no", "item_id", "qty"
    )
    return details.join(headers, ["doc_id", "sign"]).selectExpr(
        f"if(sign > 0, '{doc_types.invoice}', '{doc_types.credit_note}') AS doc_type",
        "doc_id",
        "line_no",
        "item_id",
        "doc_date",
        "partner_id",
        "partner_name",
        "seller_id",
        "sign",
        "if(sign > 0, qty, -qty) AS net_qty",
    )


def aggregate_item_documents(ledger: DataFrame, *header_cols: str) -> DataFrame:
    """Aggregate a ledger to one row per item and document, keeping the given header columns.

    At this grain, distinct document counts become plain counts and sums of `sign`, which Spark pre-aggregates.
    Multiple `countDistinct` calls would instead duplicate every line once per count.
    """
    return (
        ledger.where("item_id IS NOT NULL")
        .groupBy("doc_id", "sign", "item_id", *header_cols)
        .agg(quantity_sum("net_qty").alias("net_qty"))
    )


def aggregate_trade_activity(ledger: DataFrame) -> DataFrame:
    """Compute `net_qty` and distinct counts of `invoices`, `credit_notes` and non-null `partners` per item."""
    per_partner = (
        aggregate_item_documents(ledger, "partner_id")
        .groupBy("item_id", "partner_id")
        .agg(
            quantity_sum("net_qty").alias("net_qty"),
            expr("count_if(sign > 0) AS invoices"),
            expr("count_if(sign < 0) AS credit_notes"),
        )
    )
    return per_partner.groupBy("item_id").agg(
        quantity_sum("net_qty").alias("net_qty"),
        F.sum("invoices").alias("invoices"),
        F.sum("credit_notes").alias("credit_notes"),
        count("partner_id").alias("partners"),
    )
