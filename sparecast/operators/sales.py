"""Per-item aggregations of the sales ledger: volume, top sellers and top customers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from sparecast.functions.numbers import quantity_sum, ticks
from sparecast.functions.text import contains_ignoring_case, party_label
from sparecast.operators.ledger import (
    SALES,
    aggregate_item_documents,
    filter_posted_documents,
    aggregate_trade_activity,
)
from sparecast.operators.ranking import top_n_per_group
from sparecast.periods import WINDOW_MONTHS
from sparecast.sources.buckets import Bucketing

SELLER_KEY = ("seller_id",)
CUSTOMER_KEY = ("partner_id", "partner_name")
NUM_TOP_SELLERS = 2
NUM_TOP_CUSTOMERS = 5

_WINDOW_YEARS = WINDOW_MONTHS // 12


def with_seller_names(df: DataFrame, sellers: DataFrame) -> DataFrame:
    return df.join(sellers.select("seller_id", "seller_name"), "seller_id", "left")


def sum_units_sold(recent_sales: DataFrame) -> DataFrame:
    """Return net `units_24m` per item, given the ledger of the last 24 months."""
    return (
        recent_sales.where("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(quantity_sum("net_qty").alias("units_24m"))
    )


def count_distinct_customers(
    ledger: DataFrame, item_bucketing: Bucketing | None = None
) -> DataFrame:
    """Count the distinct non-null `customers` per item.

    Deduplicating customers keeps aggregation state for most lines. With `item_bucketing`, each task holds the state
    of only one bucket, and lines with a null `item_id` are dropped.
    """
    if item_bucketing is None:
        return ledger.groupBy("item_id").agg(
            count_distinct("partner_id").alias("customers")
        )

    def deduplicate_customers(lines: DataFrame, salt_col: str) -> DataFrame:
        return (
            lines.select("item_id", salt_col, "partner_id")
            .distinct()
            .withColumn("is_spread", isnotnull(salt_col))
        )

    # Only a skewed item's customers can appear in multiple buckets, so only those are shuffled again.
    customer_count = expr(
        "count(if(is_spread, NULL, partner_id)) + count(DISTINCT if(is_spread, partner_id, NULL))"
    )
    deduplicated_df = item_bucketing.deal(
        ledger.where("item_id IS NOT NULL"), "doc_id", deduplicate_customers
    )
    return deduplicated_df.groupBy("item_id").agg(customer_count.alias("customers"))


def compute_sales_metrics(recent_sales: DataFrame) -> DataFrame:
    """Compute units, distinct documents and distinct customers per item, given the ledger of the last 24 months."""
    return aggregate_trade_activity(recent_sales).selectExpr(
        "item_id",
        "net_qty AS units_24m",
        f"net_qty / {_WINDOW_YEARS} AS annual_units",
        "invoices",
        "credit_notes",
        "invoices + credit_notes AS documents",
        "invoices - credit_notes AS net_invoices",
        f"(invoices - credit_notes) / {WINDOW_MONTHS} AS sales_per_month",
        "partners AS customers",
    )


def compute_document_totals(ledger: DataFrame, *attributes: str) -> DataFrame:
    """Return net `units` per item and document, with its sign as `net_documents`, its `last_date` and `attributes`."""
    return aggregate_item_documents(ledger, "doc_date", *attributes).selectExpr(
        "item_id",
        *attributes,
        "net_qty AS units",
        "sign AS net_documents",
        "doc_date AS last_date",
    )


def compute_item_totals(document_totals: DataFrame) -> DataFrame:
    """Derive the main `compute_sales_metrics` columns and `last_sale_date` from the last 24 months' document totals."""
    units = quantity_sum("units")
    net_invoices = F.sum("net_documents")
    return (
        _aggregate_by_party(document_totals, ["partner_id"])
        .groupBy("item_id")
        .agg(
            units.alias("units_24m"),
            (units / _WINDOW_YEARS).alias("annual_units"),
            net_invoices.alias("net_invoices"),
            count("partner_id").alias("customers"),
            (net_invoices / WINDOW_MONTHS).alias("sales_per_month"),
            F.max("last_date").alias("last_sale_date"),
        )
    )


def get_labelled_top_sellers(
    document_totals: DataFrame, sellers: DataFrame, n: int = NUM_TOP_SELLERS
) -> DataFrame:
    """Return the result of `get_top_sellers` with a `label` built from the seller's id and name."""
    label = seller_label(col("seller_id"), col("seller_name"))
    return with_seller_names(get_top_sellers(document_totals, n), sellers).select(
        "item_id",
        "place",
        "seller_id",
        label.alias("label"),
        "units",
        "net_documents",
        "last_date",
        "share",
    )


def get_top_sellers(document_totals: DataFrame, n: int = NUM_TOP_SELLERS) -> DataFrame:
    """Return each item's top `n` sellers and their `share` of units. Sales with a null seller rank as one group.

    The aggregation by seller also produces a total row per item, which is ranked first. That row passes the top-N
    filter along with the top sellers, which avoids a second scan or a window over all sellers.
    """
    exploded_df = document_totals.withColumn("is_total", explode(lit([True, False])))
    aggregated_df = _aggregate_by_party(
        exploded_df.withColumn("seller_id", expr("if(is_total, NULL, seller_id)")),
        ["is_total", *SELLER_KEY],
    )
    top_df = top_n_per_group(
        aggregated_df,
        ["item_id"],
        [desc("is_total"), *_party_sort_order(SELLER_KEY)],
        n + 1,
    )
    item_total = F.max(when(col("is_total"), ticks("units"))).over(
        Window.partitionBy("item_id")
    )
    shares_df = top_df.withColumns(
        {"share": try_divide(ticks("units"), item_total), "place": col("place") - 1}
    )
    return shares_df.where("NOT is_total").drop("is_total")


def seller_label(seller_id: Column, name: Column) -> Column:
    return party_label(seller_id, coalesce(name, lit("no seller")))


def get_top_customers(
    document_totals: DataFrame, n: int = NUM_TOP_CUSTOMERS
) -> DataFrame:
    """Return each item's top `n` customers. Different spellings of a name are ranked as separate customers."""
    label = party_label(col("partner_id"), col("partner_name"))
    return top_n_per_group(
        _aggregate_by_party(document_totals, CUSTOMER_KEY),
        ["item_id"],
        _party_sort_order(CUSTOMER_KEY),
        n,
    ).select(
        "item_id",
        "place",
        "partner_id",
        label.alias("label"),
        "units",
        "net_documents",
        "last_date",
    )


def _aggregate_by_party(
    document_totals: DataFrame, party_cols: Sequence[str]
) -> DataFrame:
    return document_totals.groupBy("item_id", *party_cols).agg(
        quantity_sum("units").alias("units"),
        F.sum("net_documents").alias("net_documents"),
        F.max("last_date").alias("last_date"),
    )


def _party_sort_order(party_cols: Sequence[str]) -> list[Column]:
    return [
        desc("units"),
        desc("net_documents"),
        desc("last_date"),
        *map(asc_nulls_last, party_cols),
    ]


def seller_invoices(
    documents: DataFrame, sellers: DataFrame, name_substring: str, since: date
) -> DataFrame:
    """Return posted invoices dated on or after `since` for sellers whose name contains `name_substring`."""
    matching_sellers = sellers.where(
        contains_ignoring_case("seller_name", name_substring)
    )
    return (
        filter_posted_documents(documents, [SALES.invoice], since)
        .join(matching_sellers, "seller_id")
        .select(
            "doc_id",
            "doc_num",
            "doc_date",
            "partner_id",
            "partner_name",
            "seller_name",
            "total",
            "tax",
            "currency",
            "remarks",
        )
    )
