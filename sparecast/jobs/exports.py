"""Exports for spreadsheet users. Each job writes sorted delimited text under the run date and returns its DataFrame."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparecast.guards import require_one_to_one
from sparecast.jobs.features import run_demand_profiles
from sparecast.jobs.replenishment import MASTER_TABLES
from sparecast.operators import catalogue, demand, parameters, sales
from sparecast.plans import Planning
from sparecast.scratch import materialize
from sparecast.sources.delimited import write_delimited
from sparecast.sources.erp import ErpSource
from sparecast.sources.folders import Folder
from sparecast.sources.snapshots import Export, SnapshotStore

logger = logging.getLogger(__name__)

LIFECYCLE_SHEET = "lifecycle_params.csv"


def export_item_master(planning: Planning, store: SnapshotStore) -> DataFrame:
    """Export the item master sorted by brand and item, with one demand column per month."""
    planning.erp.require(*MASTER_TABLES)
    master = materialize(planning.item_master())
    wide_master = master.select(
        "*", *demand.month_columns(planning.calendar.months)
    ).drop("series")
    store.save(
        "item_master",
        planning.calendar.run_date,
        export=Export(wide_master, ["brand", "item_id"]),
    )
    return wide_master


def export_warehouse_listing(
    planning: Planning, store: SnapshotStore, brand_substring: str
) -> DataFrame:
    """Export the stock of in-scope warehouses for brands whose name contains `brand_substring`."""
    erp = planning.erp
    active_items = catalogue.get_active_items(
        erp.table("articles"), erp.table("brands")
    )
    listing = catalogue.warehouse_listing(
        catalogue.with_group_names(active_items, erp.table("article_groups")),
        erp.table("warehouse_stock"),
        erp.table("list_prices"),
        brand_substring,
        planning.settings.scope,
    )
    return _export(
        listing,
        ["item_id", "warehouse"],
        store,
        "warehouse_listing",
        planning.calendar.run_date,
    )


def export_seller_invoices(
    planning: Planning, store: SnapshotStore, name_substring: str, since: date
) -> DataFrame:
    """Export posted invoices dated on or after `since` for sellers whose name contains `name_substring`."""
    invoices = sales.seller_invoices(
        planning.documents, planning.erp.table("sellers"), name_substring, since
    )
    return _export(
        invoices,
        ["doc_date", "doc_num"],
        store,
        "seller_invoices",
        planning.calendar.run_date,
    )


def export_brand_preview(
    planning: Planning, store: SnapshotStore, brand: str | None = None
) -> DataFrame:
    """Export the first ten planned items of one brand, or of every brand."""
    items = planning.planned_items().select(
        "brand", "item_id", "description", "on_hand"
    )
    preview = catalogue.brand_preview(items, brand).select(
        "brand", "place", "item_id", "description", "on_hand"
    )
    return _export(
        preview, ["brand", "place"], store, "brand_preview", planning.calendar.run_date
    )


def _export(
    df: DataFrame, order_by: list[str], store: SnapshotStore, name: str, run_date: date
) -> DataFrame:
    df = materialize(df)
    store.save(name, run_date, export=Export(df, order_by))
    return df


def export_lifecycles(planning: Planning, store: SnapshotStore) -> DataFrame:
    """Export each article's lifecycle, and write the count of articles without one to `gaps`."""
    erp = planning.erp
    erp.require("articles", "lifecycle_params")
    articles = erp.table("articles").select(
        "item_id", *parameters.CLASSIFICATION_COLUMNS
    )
    lifecycles = materialize(
        parameters.with_lifecycle(articles, erp.table("lifecycle_params"))
    )
    store.save(
        "lifecycles",
        planning.calendar.run_date,
        export=Export(lifecycles),
        gaps=lifecycles.agg(expr("count_if(lifecycle_months IS NULL) AS items")),
    )
    return lifecycles


def write_lifecycle_template(erp: ErpSource, folder: str) -> DataFrame:
    """Write a blank lifecycle template to `folder`. An existing file is kept because it may contain user edits."""
    template = materialize(parameters.lifecycle_template(erp.as_stored("articles")))
    if Folder(erp.spark, folder).holds(LIFECYCLE_SHEET):
        logger.warning("Keeping the existing %s in %s", LIFECYCLE_SHEET, folder)
    else:
        write_delimited(
            template, f"{folder}/{LIFECYCLE_SHEET}", parameters.CLASSIFICATION_COLUMNS
        )
    return template


def export_demand_profiles(planning: Planning, store: SnapshotStore) -> DataFrame:
    """Export the forecastable items' demand profiles, as Parquet so that clustering can also read them."""
    eligible = planning.identified_forecastable(planning.settings.clustering.features)
    return run_demand_profiles(eligible, store, planning.settings).table("profiles")


def export_demand_matrix(planning: Planning, store: SnapshotStore) -> DataFrame:
    """Export the item-by-month `matrix` of all articles, with negative demand clipped, and its `dates`."""
    months = planning.calendar.months
    attributes = planning.branded_articles().select("item_id", "brand", "category")
    history = demand.clip_negative_demand(planning.with_history(attributes))
    matrix = materialize(demand.to_matrix(history, months, keep=["brand", "category"]))
    require_one_to_one(attributes, matrix)
    dates = demand.build_matrix_dates(store.spark, months)
    store.save(
        "demand_matrix",
        planning.calendar.run_date,
        matrix=Export(matrix),
        dates=Export(dates, ["month"]),
    )
    return matrix
