"""Queries for manually maintained spreadsheets: import, forecasting and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.config import Settings
from sparecast.frames import union_all
from sparecast.operators import demand, labels, parameters, sheets
from sparecast.operators.behaviour import with_behaviour_classes
from sparecast.operators.classes import with_sales_frequency
from sparecast.operators.evaluation import best_model_per_item
from sparecast.operators.intermittent import run_holdout_backtest
from sparecast.periods import HoldoutSplit
from sparecast.queries.context import (
    DEFAULT_SETTINGS,
    create_scratch_store,
    create_planning,
)
from sparecast.scratch import materialize

AUDITED_TABLES = (
    "articles",
    "warehouse_stock",
    "erp_documents",
    "erp_lines",
    "demand_sheet",
)
REQUIRED_COLUMNS = {
    "articles": ("item_id", "category", "lifecycle_months"),
    "demand_sheet": ("item_id", "cluster"),
}


def demand_sheet_import(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unpivot the demand sheet to one row per sheet row and month, with cleaned numeric values."""
    return sheets.unpivot_sheet(_read_demand_sheet(spark, data_dir, settings))


def series_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one ordered time series per item in the demand sheet, flagging series with missing months."""
    sheet = _read_demand_sheet(spark, data_dir, settings)
    return demand.series_completeness(
        sheets.build_sheet_history(sheet), len(sheets.get_month_range(sheet))
    )


def sheet_model_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select each item's best forecast model using the history in the demand sheet."""
    sheet = _read_demand_sheet(spark, data_dir, settings)
    split = HoldoutSplit(sheets.get_month_range(sheet), settings.horizon)
    return best_model_per_item(
        run_holdout_backtest(
            demand.clip_negative_demand(sheets.build_sheet_history(sheet)), split
        )
    )


def sheet_segment_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each demand sheet row with its item's frequency class, and save the duplicate and unmatched codes."""
    planning = create_planning(spark, data_dir, settings)
    classified = with_behaviour_classes(
        with_sales_frequency(planning.catalogue_history()), ["frequency_class"]
    )
    sheet_rows = planning.erp.as_stored("demand_sheet").select("row_no", "item_id")
    labelled = materialize(
        labels.join_labels_on_trimmed_code(
            sheet_rows, classified.selectExpr("item_id", "frequency_class AS segment")
        )
    )
    create_scratch_store(spark).save(
        "sheet_labels",
        settings.calendar.run_date,
        ambiguous_codes=labels.find_duplicate_codes(classified),
        unlabelled_codes=labels.find_unmatched_codes(labelled),
    )
    return labelled.select("row_no", "item_id", "matched", "segment")


def _read_demand_sheet(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return create_planning(spark, data_dir, settings).erp.as_stored("demand_sheet")
