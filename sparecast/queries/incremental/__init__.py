"""Incremental load and streaming queries. Each starts from empty state and returns the final table."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparecast.config import Settings
from sparecast.jobs.demand_refresh import DemandTable, refresh_demand
from sparecast.jobs.visit_log import VisitLog
from sparecast.operators.visits import count_monthly_visits
from sparecast.queries.context import DEFAULT_SETTINGS, create_planning
from sparecast.scratch import scratch_location
from sparecast.streaming.alerts import AlertLog, start_reorder_alerts
from sparecast.streaming.batches import StreamOptions
from sparecast.streaming.demand import DemandLog, start_monthly_demand
from sparecast.streaming.lead_times import DeliveryLog, start_lead_times
from sparecast.streaming.visits import start_visit_log


def visit_log_append(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    first_load_at: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Load the forms submitted before `first_load_at`, then load all forms, and return the accepted visits."""
    forms = create_planning(spark, data_dir, settings).erp.table("visit_forms")
    visit_log = VisitLog(spark, scratch_location(spark, "visits"))
    visit_log.append(forms.where(col("submitted_at") < first_load_at))
    visit_log.append(forms)
    return visit_log.accepted.read()


def late_document_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    first_load_on: date = date(2026, 5, 31),
) -> DataFrame:
    """Return monthly demand as initially loaded and as revised by late-arriving documents."""
    planning = create_planning(spark, data_dir, settings)
    table = DemandTable(spark, scratch_location(spark, "demand"))
    for entry_cutoff in (first_load_on, None, None):
        refresh_demand(planning, table, entry_cutoff)
    return table.read().select("item_id", "month", "first_qty", "qty", "revised")


def stream_visit_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream all visit forms into the log and return accepted and rejected counts per seller and month."""
    forms = create_planning(spark, data_dir, settings).erp.stream("visit_forms")
    visit_log = VisitLog(spark, scratch_location(spark, "visits"))
    start_visit_log(forms, visit_log, _fresh_stream_options(spark)).awaitTermination()
    return count_monthly_visits(visit_log.accepted.read(), visit_log.rejected.read())


def stream_monthly_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream all document lines and return net units and line counts per item and month."""
    planning = create_planning(spark, data_dir, settings)
    demand_log = DemandLog(spark, scratch_location(spark, "demand"))
    start_monthly_demand(
        planning.erp.stream("erp_lines"),
        planning,
        demand_log,
        _fresh_stream_options(spark),
    ).awaitTermination()
    return demand_log.read()


def stream_lead_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stream all document lines and return each delivery with its lead time."""
    planning = create_planning(spark, data_dir, settings)
    delivery_log = DeliveryLog(spark, scratch_location(spark, "deliveries"))
    start_lead_times(
        planning.erp.stream("erp_lines"),
        planning,
        delivery_log,
        _fresh_stream_options(spark),
    ).awaitTermination()
    return delivery_log.read(settings.calendar)


def stream_reorder_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the items that need an urgent reorder after streaming all sales and returns."""
    planning = create_planning(spark, data_dir, settings)
    alert_log = AlertLog(spark, scratch_location(spark, "alerts"))
    start_reorder_alerts(
        planning.erp.stream("erp_lines"),
        planning,
        alert_log,
        _fresh_stream_options(spark),
    ).awaitTermination()
    return alert_log.read()


def _fresh_stream_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(checkpoint=scratch_location(spark, "progress"))
