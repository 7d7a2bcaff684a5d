"""Query wrappers for the export jobs. Each writes its files to the shared folder and returns the exported rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparecast.config import Settings
from sparecast.jobs import exports
from sparecast.queries.context import (
    DEFAULT_SETTINGS,
    create_scratch_store,
    create_planning,
)
from sparecast.scratch import scratch_location
from sparecast.sources.delimited import read_delimited, write_delimited


def item_master_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the item master and return its main stock, price, sales, purchase, seller and customer columns."""
    calendar = settings.calendar
    return exports.export_item_master(
        create_planning(spark, data_dir, settings), create_scratch_store(spark)
    ).select(
        "item_id",
        "description",
        "group_name",
        "brand",
        "last_purchase_price",
        "on_hand",
        *[f"price_{price_list}" for price_list in settings.scope.price_lists],
        "units_24m",
        "net_invoices",
        "customers",
        "net_purchases",
        "suppliers",
        "months_between_purchases",
        "receipts",
        "lead_days",
        "mean_order_qty",
        "seller_1",
        "seller_1_share",
        "seller_2",
        "seller_2_share",
        *[f"customer_{rank}" for rank in range(1, 6)],
        *[
            f"qty_{year}"
            for year in range(calendar.history_start.year, calendar.run_date.year + 1)
        ],
    )


def warehouse_listing_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    brand_part: str = "QUELVORA",
) -> DataFrame:
    """Export one brand's stock by warehouse, with costs, stock limits and list prices."""
    return exports.export_warehouse_listing(
        create_planning(spark, data_dir, settings),
        create_scratch_store(spark),
        brand_part,
    )


def seller_invoice_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    name_part: str = "ORVANELQ",
    since: date = date(2026, 6, 1),
) -> DataFrame:
    """Export the non-cancelled invoices since the given date for a seller matched by name."""
    return exports.export_seller_invoices(
        create_planning(spark, data_dir, settings),
        create_scratch_store(spark),
        name_part,
        since,
    )


def brand_preview(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    brand: str | None = None,
) -> DataFrame:
    """Export the first ten planned items per brand, optionally filtered to a single brand."""
    return exports.export_brand_preview(
        create_planning(spark, data_dir, settings), create_scratch_store(spark), brand
    )


def lifecycle_template(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the template in which planners enter a lifecycle for each classification."""
    return exports.write_lifecycle_template(
        create_planning(spark, data_dir, settings).erp,
        scratch_location(spark, "sheets"),
    )


def lifecycle_assignment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export each article with the lifecycle that planners assigned to its classification."""
    return exports.export_lifecycles(
        create_planning(spark, data_dir, settings), create_scratch_store(spark)
    )


def demand_profile_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export each forecastable item's growth, recent sales, seasonal peak, attributes and clustering features."""
    return exports.export_demand_profiles(
        create_planning(spark, data_dir, settings), create_scratch_store(spark)
    )


def demand_matrix_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export each article's demand in wide format, one column per month, with negative values clipped to zero."""
    return exports.export_demand_matrix(
        create_planning(spark, data_dir, settings), create_scratch_store(spark)
    )


def delimited_round_trip(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the catalogue as semicolon-delimited text and read it back to show that the round trip is lossless."""
    articles = create_planning(spark, data_dir, settings).erp.table("articles")
    location = scratch_location(spark, "articles")
    write_delimited(articles, location)
    return read_delimited(spark, location, articles.schema).select(
        "item_id",
        "description",
        "brand_id",
        "category",
        "last_purchase_date",
        "last_purchase_price",
        "frozen",
    )
